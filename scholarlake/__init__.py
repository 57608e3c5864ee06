"""Scholarly-publication analytics on Spark.

The package turns nested work records into stored paper, author and
authorship tables, checks their quality and answers dashboard questions,
all as DataFrame operators that Catalyst plans and Spark executes.

Layout:
    functions/  column expressions shared by many operators
    sources/    table schemas, readers, writers and publishing
    operators/  DataFrame -> DataFrame operators (cleaning, merging, analytics, checks)
    plans/      whole jobs composed of operators, one function per named query
    streaming/  the landed-batch ingest as a Structured Streaming query
"""

__version__ = "0.1.0"
