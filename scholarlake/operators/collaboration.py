"""Standing of authors in the collaboration network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .graph import coauthor_pairs

SHARE = 0.85  # of its co-authors' score that an author gets; the rest is the same for all
HOT = 1000
SPREAD = 64
LINKS = 500_000  # in a partition


def _dealt(links: DataFrame, key: str, other: str, total: int) -> tuple[DataFrame, DataFrame]:
    """`links` with the part that each belongs to, and the parts of the keys that have several.

    Keys with over a thousandth of all links, of which there are fewer than a
    thousand, are dealt over many parts by the other end of the link."""
    hot = links.groupBy(key).count().where(F.col("count") > total // HOT).select(key, F.lit(True).alias("_hot"))
    part = F.when(F.col("_hot"), F.pmod(F.xxhash64(other), F.lit(SPREAD))).otherwise(F.lit(0))
    parts = hot.select(key, F.explode(F.sequence(F.lit(1).cast("long"), F.lit(SPREAD - 1).cast("long"))).alias(f"{key}_part"))
    return links.join(F.broadcast(hot), key, "left").withColumn(f"{key}_part", part.cast("long")).drop("_hot"), parts


def _for_all_parts(values: DataFrame, key: str, parts: DataFrame) -> DataFrame:
    """One row for each key's part: all have part 0, hot keys the others too."""
    more = values.join(F.broadcast(parts), key)
    return values.withColumn(f"{key}_part", F.lit(0).cast("long")).unionByName(more)


def collaboration_scores(spark: SparkSession, paper_authors: DataFrame, folder: str, error: float = 5e-4) -> DataFrame:
    """author_id, coauthors and score of every linked author.

    score(a) = 0.15 + 0.85 * sum over co-authors b of score(b) * shared(a, b) / total(b),
    where total(b) adds up the papers that b shares with all co-authors.  Sums run
    over papers instead of pairs, so a turn costs two passes over the links
    however large the papers are.  Turns follow Chebyshev's scheme, which needs
    about a third of those of plain repetition, and end when every score is
    proven to lie within `error` of the exact one, relative to it:

    with a residual of at most 0.15 * bound * (1 + even) everywhere, `even` being
    the author's share of all totals times the number of authors, the error is at
    most bound * (score + even).  Each turn is written below `folder`."""

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    links = store(paper_authors.select("paper_id", "author_id").distinct(), "all-links")
    sizes = links.groupBy("paper_id").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    total = links.count()
    by_author, author_parts = _dealt(links, "author_id", "paper_id", total)
    both, paper_parts = _dealt(by_author, "paper_id", "author_id", total)
    both = store(both.join(_for_all_parts(sizes, "paper_id", paper_parts), ["paper_id", "paper_id_part"]), "links")
    author_parts, paper_parts = store(author_parts, "author-parts"), store(paper_parts, "paper-parts")

    # Every turn meets the links by author and by paper, so they are shuffled and sorted for both once.
    parts = max(spark.sparkContext.defaultParallelism, total // LINKS)
    of_author, of_paper = (both.repartition(parts, key, f"{key}_part").sortWithinPartitions(key, f"{key}_part").persist()
                           for key in ("author_id", "paper_id"))
    authors = store(of_author.groupBy("author_id").agg(F.count(F.lit(1)).alias("papers"), F.sum(F.col("size") - 1).alias("total")), "authors")
    n, everything = authors.agg(F.count(F.lit(1)), F.sum("total")).first()
    scores = None
    if n:
        even = F.col("total") * F.lit(n / everything)
        scores = store(authors.withColumns({"even": even, "score": 1 - SHARE + SHARE * even, "last": F.lit(0.0)}), "turn-0")
    weight, turn = 1.0, 0
    while scores is not None:
        given = scores.select("author_id", (F.col("score") / F.col("total")).alias("given"))
        per_paper = (of_author.join(_for_all_parts(given, "author_id", author_parts), ["author_id", "author_id_part"])
                     .groupBy("paper_id").agg(F.sum("given").alias("sum")))
        received = (of_paper.join(_for_all_parts(per_paper, "paper_id", paper_parts), ["paper_id", "paper_id_part"])
                    .groupBy("author_id").agg(F.sum("sum").alias("sum")))
        own = F.col("papers") * F.col("score") / F.col("total")
        applied = scores.join(received, "author_id").withColumn("next", 1 - SHARE + SHARE * (F.col("sum") - own))
        turn += 1
        new = F.col("next") if turn == 1 else F.lit(weight) * (F.col("next") - F.col("last")) + F.col("last")
        scores = store(applied.select(
            "author_id", "papers", "total", "even", new.alias("score"), F.col("score").alias("last"),
            (F.abs(F.col("next") - F.col("score")) / ((1 - SHARE) * (1 + F.col("even")))).alias("residual")), f"turn-{turn}")
        bound, ratio = scores.agg(F.max("residual"), F.max(F.col("even") / F.col("last"))).first()
        if bound * ratio < 0.5 and bound * (1 + ratio * (1 + bound) / (1 - bound * ratio)) <= error:
            break
        weight = 1 / (1 - SHARE**2 / 2) if turn == 1 else 1 / (1 - SHARE**2 * weight / 4)

    of_author.unpersist()
    of_paper.unpersist()

    pairs = coauthor_pairs(links)
    coauthors = (pairs.select(F.explode(F.array("author_a", "author_b")).alias("author_id"))
                 .groupBy("author_id").agg(F.count(F.lit(1)).alias("coauthors")))
    out = links.select("author_id").distinct().join(coauthors, "author_id", "left")
    # `last` is the score that the bound was proven for.
    out = out.join(scores.select("author_id", F.col("last").alias("score")), "author_id", "left") if scores is not None else (
        out.withColumn("score", F.lit(None).cast("double")))
    return out.select("author_id", F.coalesce("coauthors", F.lit(0)).cast("long").alias("coauthors"),
                      F.coalesce("score", F.lit(1 - SHARE)).alias("score"))
