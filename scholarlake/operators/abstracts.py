"""Readable abstracts from the word-to-positions maps that records carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import works as W
from .works_sql import bare


def placed_words(index: Column) -> Column:
    """(at, word) for every position of every word, in reading order; words that share a position go by name."""
    def places(entry):
        at = F.filter(F.coalesce(entry["value"], F.array().cast("array<int>")), lambda p: p.isNotNull())
        return F.transform(at, lambda p: F.struct(p.alias("at"), entry["key"].alias("word")))

    return F.sort_array(F.flatten(F.transform(F.map_entries(index), places)))


def restore_abstracts(works: DataFrame) -> DataFrame:
    """paper_id, abstract and word_count of every paper that ever came with a usable index.

    The text is built where the record lies; of several fetches only the text of
    the latest one travels on, so a later fetch without an abstract removes nothing."""
    words = (W.with_identifiers(works).where("paper_id is not null and abstract_inverted_index is not null")
             .select("paper_id", "batch_id", "ord", placed_words(F.col("abstract_inverted_index")).alias("words"))
             .where(F.size("words") > 0))
    text = F.struct(F.array_join(F.transform("words", lambda w: w["word"]), " ").alias("abstract"), F.size("words").alias("word_count"))
    return (words.select("paper_id", F.struct("batch_id", "ord").alias("at"), text.alias("text"))
            .groupBy("paper_id").agg(F.max_by("text", "at").alias("text"))
            .select("paper_id", "text.abstract", "text.word_count"))


# Reference SQL (DuckDB dialect): one row for each word and position, joined in order.
RESTORE_ABSTRACTS_SQL = f"""
WITH entries AS (
  SELECT {bare('id')} AS paper_id, batch_id, ord, unnest(map_entries(abstract_inverted_index)) AS e FROM works),
places AS (SELECT paper_id, batch_id, ord, e.key AS word, unnest(e.value) AS place FROM entries WHERE paper_id IS NOT NULL),
latest AS (SELECT *, dense_rank() OVER (PARTITION BY paper_id ORDER BY batch_id DESC, ord DESC) AS age
           FROM places WHERE place IS NOT NULL)
SELECT paper_id, string_agg(word, ' ' ORDER BY place, word) AS abstract, CAST(count(*) AS INT) AS word_count
FROM latest WHERE age = 1 GROUP BY paper_id
"""
