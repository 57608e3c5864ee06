"""Builders of small DataFrames with the declared schemas; absent fields are NULL."""

from scholarlake.sources import schemas


def _schema(spark, ddl):
    return spark.createDataFrame([], ddl).schema


def frame(spark, ddl, records):
    schema = _schema(spark, ddl)
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], schema)


def works(spark, records, batch_id=1):
    out = []
    for i, r in enumerate(records):
        r = dict(r)
        r.setdefault("batch_id", batch_id)
        r.setdefault("ord", i)
        out.append(r)
    return frame(spark, schemas.WORKS, out)


def papers(spark, records):
    return frame(spark, schemas.PAPERS, records)


def authors(spark, records):
    return frame(spark, schemas.AUTHORS, records)


def links(spark, records):
    return frame(spark, schemas.PAPER_AUTHORS, records)


def authorship(aid, position=None, name=None, corresponding=None, countries=None, institutions=None):
    return {"author_position": position, "is_corresponding": corresponding,
            "author": {"id": None if aid is None else f"https://example.org/{aid}", "display_name": name or aid,
                       "orcid": None},
            "institutions": institutions, "countries": countries, "raw_affiliation_strings": None}
