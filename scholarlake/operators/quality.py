"""Data-quality checks over the stored tables.

Each check is a function returning the failing rows; a check passes when it
returns none.  The suite fuses all row-level checks on papers into one
aggregate over a single scan of papers joined once to per-paper link
statistics, instead of one scan per check.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_of_literal
from ..functions.rounding import ratio_half_away

DEFAULT_AS_OF = "2026-01-02 00:00:00"


@dataclass(frozen=True)
class CheckConfig:
    as_of: str = DEFAULT_AS_OF
    suspicious_threshold: int = 100_000
    retracted_window_days: int = 30
    sample_size: int = 10


DEFAULT_CONFIG = CheckConfig()

# Check name -> category, in suite order.
CATEGORIES = {
    "dq_missing_title": "Data Completeness",
    "dq_missing_publication_info": "Data Completeness",
    "dq_papers_without_authors": "Data Completeness",
    "dq_invalid_year": "Data Validity",
    "dq_negative_counts": "Data Validity",
    "dq_date_year_mismatch": "Data Validity",
    "dq_open_access_conflict": "Business Logic",
    "dq_invalid_percentile": "Business Logic",
    "dq_author_count_mismatch": "Business Logic",
    "dq_duplicate_dois": "Data Quality",
    "dq_suspicious_citations": "Data Quality",
    "dq_recently_updated_retracted": "Data Quality",
    "dq_orphan_links": "Referential Integrity",
    "dq_missing_first_author": "Referential Integrity",
    "dq_future_dated": "Timestamps & Metadata",
    "dq_ingested_before_created": "Timestamps & Metadata",
}

OPEN_STATUSES_CONFLICTING = ("closed", "null")
CLOSED_STATUSES_CONFLICTING = ("gold", "hybrid", "green", "bronze")


def link_stats(paper_authors: DataFrame) -> DataFrame:
    """Per paper: number of links and of links in 'first' position."""
    return paper_authors.groupBy("paper_id").agg(
        F.count(F.lit(1)).alias("link_count"),
        F.count_if(F.col("author_position") == "first").alias("first_links"))


def _with_links(papers: DataFrame, paper_authors: DataFrame) -> DataFrame:
    s = link_stats(paper_authors)
    return papers.join(s, "paper_id", "left").withColumns({
        "link_count": F.coalesce(F.col("link_count"), F.lit(0)).cast("long"),
        "first_links": F.coalesce(F.col("first_links"), F.lit(0)).cast("long"),
    })


def _as_of_date(cfg: CheckConfig) -> Column:
    return F.to_date(as_of_literal(cfg.as_of))


# Row predicates of the checks that read one paper (with its link statistics).
def paper_predicates(cfg: CheckConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    c = F.col
    year = c("publication_year")
    d = c("publication_date")
    oa = c("is_open_access")
    status = c("oa_status")
    cutoff = F.to_timestamp_ntz(F.date_sub(_as_of_date(cfg), cfg.retracted_window_days))
    return {
        "dq_missing_title": c("title").isNull() | (F.trim(c("title")) == ""),
        "dq_missing_publication_info": year.isNull() & d.isNull(),
        "dq_papers_without_authors": c("link_count") == 0,
        "dq_invalid_year": (year < 1900) | (year > 2100),
        "dq_negative_counts": (c("cited_by_count") < 0) | (c("referenced_works_count") < 0),
        "dq_date_year_mismatch": F.year(d) != year,
        "dq_open_access_conflict": ((oa == F.lit(True)) & status.isin(*OPEN_STATUSES_CONFLICTING))
        | ((oa == F.lit(False)) & status.isin(*CLOSED_STATUSES_CONFLICTING)),
        "dq_invalid_percentile": (c("citation_percentile") < 0) | (c("citation_percentile") > 100),
        "dq_author_count_mismatch": c("author_count") != c("link_count"),
        "dq_suspicious_citations": c("cited_by_count") > F.lit(cfg.suspicious_threshold),
        "dq_recently_updated_retracted": (c("is_retracted") == F.lit(True)) & (c("updated_date") > cutoff),
        "dq_missing_first_author": c("first_author_name").isNotNull() & (c("first_links") == 0),
        "dq_future_dated": d > _as_of_date(cfg),
        "dq_ingested_before_created": c("created_date").isNotNull() & (c("ingested_at") < c("created_date")),
    }


def _fails(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def _paper_check(name: str, papers: DataFrame, paper_authors: DataFrame, cfg: CheckConfig,
                 cols: list, needs_links: bool = False) -> DataFrame:
    base = _with_links(papers, paper_authors) if needs_links else papers
    return base.filter(_fails(paper_predicates(cfg)[name])).select(*cols)


def dq_missing_title(papers, paper_authors=None, cfg=DEFAULT_CONFIG):
    return _paper_check("dq_missing_title", papers, paper_authors, cfg,
                        ["paper_id", "doi", "title", "publication_year", "created_date"])


def dq_missing_publication_info(papers, paper_authors=None, cfg=DEFAULT_CONFIG):
    return _paper_check("dq_missing_publication_info", papers, paper_authors, cfg,
                        ["paper_id", "doi", "title", "publication_year", "publication_date", "journal_name",
                         "created_date"])


def dq_papers_without_authors(papers, paper_authors, cfg=DEFAULT_CONFIG):
    return papers.join(paper_authors.select("paper_id"), "paper_id", "left_anti").select(
        "paper_id", "doi", "title", "publication_year", "author_count", "first_author_name")


def dq_invalid_year(papers, paper_authors=None, cfg=DEFAULT_CONFIG):
    return _paper_check("dq_invalid_year", papers, paper_authors, cfg,
                        ["paper_id", "doi", "title", "publication_year", "publication_date", "created_date"])


def dq_negative_counts(papers, paper_authors=None, cfg=DEFAULT_CONFIG):
    return _paper_check("dq_negative_counts", papers, paper_authors, cfg,
                        ["paper_id", "doi", "title", "cited_by_count", "referenced_works_count",
                         "publication_year"])


def dq_date_year_mismatch(papers, paper_authors=None, cfg=DEFAULT_CONFIG):
    dy = F.year("publication_date")
    return _paper_check("dq_date_year_mismatch", papers, paper_authors, cfg,
                        ["paper_id", "doi", "title", "publication_year", "publication_date",
                         dy.alias("date_year"), (F.col("publication_year") - dy).alias("year_difference")])


def dq_open_access_conflict(papers, paper_authors=None, cfg=DEFAULT_CONFIG):
    return _paper_check("dq_open_access_conflict", papers, paper_authors, cfg,
                        ["paper_id", "doi", "title", "is_open_access", "oa_status", "pdf_url", "license"])


def dq_invalid_percentile(papers, paper_authors=None, cfg=DEFAULT_CONFIG):
    return _paper_check("dq_invalid_percentile", papers, paper_authors, cfg,
                        ["paper_id", "doi", "title", "citation_percentile", "cited_by_count",
                         "publication_year"])


def dq_author_count_mismatch(papers, paper_authors, cfg=DEFAULT_CONFIG):
    return _paper_check("dq_author_count_mismatch", papers, paper_authors, cfg,
                        ["paper_id", "title", "author_count", "link_count"], needs_links=True)


def dq_duplicate_dois(papers, paper_authors=None, cfg=DEFAULT_CONFIG):
    """DOIs on more than one paper.  Group sizes come from a partial aggregate;
    only the failing groups are gathered into their id and title lists."""
    with_doi = papers.filter(F.col("doi").isNotNull()).select("doi", "paper_id", "title")
    sizes = with_doi.groupBy("doi").agg(F.count(F.lit(1)).alias("paper_count")).filter("paper_count > 1")
    members = with_doi.join(sizes, "doi", "left_semi")
    g = members.groupBy("doi").agg(
        F.array_sort(F.collect_list(F.struct("paper_id", "title"))).alias("m"))
    titles = F.filter(F.transform("m", lambda x: x["title"]), lambda t: t.isNotNull())
    return g.join(sizes, "doi").select(
        "doi", "paper_count",
        F.array_join(F.transform("m", lambda x: x["paper_id"]), ", ").alias("paper_ids"),
        F.when(F.size(titles) > 0, F.array_join(titles, " | ")).alias("titles"))


def dq_suspicious_citations(papers, paper_authors=None, cfg=DEFAULT_CONFIG):
    return _paper_check("dq_suspicious_citations", papers, paper_authors, cfg,
                        ["paper_id", "doi", "title", "cited_by_count", "publication_year", "journal_name",
                         "fwci", "citation_percentile"])


def dq_recently_updated_retracted(papers, paper_authors=None, cfg=DEFAULT_CONFIG):
    return _paper_check("dq_recently_updated_retracted", papers, paper_authors, cfg,
                        ["paper_id", "doi", "title", "is_retracted", "updated_date", "publication_year",
                         "journal_name", "cited_by_count"])


def dq_orphan_links(papers, paper_authors, cfg=DEFAULT_CONFIG):
    return paper_authors.join(papers.select("paper_id"), "paper_id", "left_anti").select(
        "paper_id", "author_id", "author_position", "author_sequence", "is_corresponding", "created_at")


def dq_missing_first_author(papers, paper_authors, cfg=DEFAULT_CONFIG):
    return _paper_check("dq_missing_first_author", papers, paper_authors, cfg,
                        ["paper_id", "doi", "title", "first_author_name", "author_count",
                         F.col("link_count").alias("actual_author_count")], needs_links=True)


def dq_future_dated(papers, paper_authors=None, cfg=DEFAULT_CONFIG):
    return _paper_check("dq_future_dated", papers, paper_authors, cfg,
                        ["paper_id", "doi", "title", "publication_date", "publication_year", "created_date",
                         F.datediff(F.col("publication_date"), _as_of_date(cfg)).alias("days_in_future")])


def dq_ingested_before_created(papers, paper_authors=None, cfg=DEFAULT_CONFIG):
    gap = F.timestamp_diff("SECOND", F.col("ingested_at"), F.col("created_date"))
    return _paper_check("dq_ingested_before_created", papers, paper_authors, cfg,
                        ["paper_id", "doi", "title", "created_date", "ingested_at",
                         gap.cast("long").alias("gap_seconds"), "publication_year"])


CHECKS = {
    "dq_missing_title": dq_missing_title,
    "dq_missing_publication_info": dq_missing_publication_info,
    "dq_papers_without_authors": dq_papers_without_authors,
    "dq_invalid_year": dq_invalid_year,
    "dq_negative_counts": dq_negative_counts,
    "dq_date_year_mismatch": dq_date_year_mismatch,
    "dq_open_access_conflict": dq_open_access_conflict,
    "dq_invalid_percentile": dq_invalid_percentile,
    "dq_author_count_mismatch": dq_author_count_mismatch,
    "dq_duplicate_dois": dq_duplicate_dois,
    "dq_suspicious_citations": dq_suspicious_citations,
    "dq_recently_updated_retracted": dq_recently_updated_retracted,
    "dq_orphan_links": dq_orphan_links,
    "dq_missing_first_author": dq_missing_first_author,
    "dq_future_dated": dq_future_dated,
    "dq_ingested_before_created": dq_ingested_before_created,
}


def _measured(counts: Callable[[], DataFrame], names: list[str]) -> dict[str, int | None]:
    """The one row that `counts` gives, by check name; None for a check that cannot be planned or run."""
    try:
        row = counts().select(*names).first()
        return {n: int(row[n]) for n in names}
    except (PySparkException, Py4JJavaError):
        return dict.fromkeys(names)


def run_quality_suite(papers: DataFrame, paper_authors: DataFrame, cfg: CheckConfig = DEFAULT_CONFIG,
                      extra_checks: dict | None = None, continue_on_failure: bool = True) -> DataFrame:
    """One row per check: check_name, category, passed, failure_count.

    Row-level checks are one pass of count_if over papers with link
    statistics; the group check (DOIs) and the link check (orphans) are
    their own small aggregates.  The counts (one number per check) are taken
    at once, so that a check that cannot run, whether in planning or in
    execution, fails alone with a NULL count: if the common pass breaks, its
    checks run one by one.  `extra_checks` maps
    a name to (category, function(papers, paper_authors, cfg) -> failing rows).
    With continue_on_failure=False a category reports its checks only up to
    and including its first failure, as a runner that stops there would."""
    spark = papers.sparkSession
    preds = paper_predicates(cfg)

    def row_level(names: list[str]) -> dict[str, int | None]:
        return _measured(lambda: _with_links(papers, paper_authors).agg(
            *[F.count_if(_fails(preds[n])).alias(n) for n in names]), names)

    counts = row_level(list(preds))
    if None in counts.values():
        counts = {n: row_level([n])[n] for n in preds}
    categories = dict(CATEGORIES)
    others = {"dq_duplicate_dois": dq_duplicate_dois, "dq_orphan_links": dq_orphan_links}
    for name, (category, fn) in (extra_checks or {}).items():
        categories[name], others[name] = category, fn
    for name, fn in others.items():
        counts |= _measured(lambda: fn(papers, paper_authors, cfg).agg(F.count(F.lit(1)).alias(name)), [name])
    out = spark.createDataFrame(list(counts.items()), "check_name string, failure_count bigint")
    cat_map = F.create_map(*[F.lit(x) for kv in categories.items() for x in kv])
    order_map = F.create_map(*[F.lit(x) for i, n in enumerate(categories) for x in (n, i)])
    res = out.select(
        "check_name",
        cat_map[F.col("check_name")].alias("category"),
        F.coalesce(F.col("failure_count") == 0, F.lit(False)).alias("passed"),
        "failure_count",
        order_map[F.col("check_name")].alias("_pos"),
    )
    if not continue_on_failure:
        # One row per check: the window spans at most the suite's own checks.
        w = Window.partitionBy("category").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
        earlier = F.coalesce(F.sum(F.when(~F.col("passed"), 1).otherwise(0)).over(w), F.lit(0))
        res = res.withColumn("_failed_before", earlier).filter(F.col("_failed_before") == 0).drop("_failed_before")
    return res.orderBy("_pos").drop("_pos")


def quality_by_version(papers: DataFrame, paper_authors: DataFrame, versions: list[int], cfg: CheckConfig = DEFAULT_CONFIG) -> DataFrame:
    """The suite's results for each of the successive versions, with the column `version`.

    Both tables hold states (see `merge.merge_versions`).  A state counts from
    its first version on and no longer once it ends, so each check is a sum of
    such changes up to the version, and a table that changes little from one
    version to the next is not checked all over again."""
    spark, start = papers.sparkSession, F.greatest(F.col("since"), F.lit(versions[0])).alias("version")
    end, ended = F.col("until").alias("version"), F.col("until").isNotNull()

    def changes(states: DataFrame, *keys: str, **counts) -> DataFrame:
        """What each version adds to the counts and takes away from them."""
        gone = states.where(ended).select(*keys, end, *[(-c).alias(n) for n, c in counts.items()])
        return states.select(*keys, start, *[c.alias(n) for n, c in counts.items()]).unionByName(gone).groupBy(
            *keys, "version").agg(*[F.sum(n).alias(n) for n in counts])

    one = F.lit(1).cast("long")
    links = changes(paper_authors, "paper_id", link_count=one,
                    first_links=F.when(F.col("author_position") == "first", 1).otherwise(0).cast("long"))
    by_paper = Window.partitionBy("paper_id").orderBy("version")
    # The link counts at the version where a paper's state starts; without a paper, the links are orphans.
    met = papers.select("*", start, F.lit(True).alias("_paper")).unionByName(links, allowMissingColumns=True).withColumns({
        "link_count": F.coalesce(F.sum("link_count").over(by_paper), F.lit(0)),
        "first_links": F.coalesce(F.sum("first_links").over(by_paper), F.lit(0)),
        "_new_links": F.coalesce(F.col("link_count"), F.lit(0)),
        "_present": F.min(F.when(F.col("_paper"), F.col("version"))).over(Window.partitionBy("paper_id"))})
    checks = paper_predicates(cfg)
    rows = changes(met.where("_paper").drop("version"), **{n: _fails(p).cast("long") for n, p in checks.items()})
    orphans = changes(met.where("_paper is null and (_present is null or version < _present)").select(
        F.col("version").alias("since"), F.col("_present").alias("until"), "_new_links"), dq_orphan_links=F.col("_new_links"))
    by_doi = Window.partitionBy("doi").orderBy("version")
    shared = changes(papers.where("doi is not null"), "doi", n=one).withColumn(
        "shared", (F.sum("n").over(by_doi) > 1).cast("long"))
    dois = shared.select("version", (F.col("shared") - F.coalesce(F.lag("shared").over(by_doi), F.lit(0))).alias("dq_duplicate_dois"))
    found = reduce(DataFrame.unionByName, [df.unpivot("version", names, "check_name", "n") for df, names in (
        (rows, list(checks)), (orphans, ["dq_orphan_links"]), (dois, ["dq_duplicate_dois"]))])
    every = spark.createDataFrame([(v,) for v in versions], "version bigint").crossJoin(
        spark.createDataFrame(list(CATEGORIES.items()), "check_name string, category string"))
    per = every.join(found.groupBy("version", "check_name").agg(F.sum("n").alias("n")), ["version", "check_name"], "left")
    count = F.coalesce(F.sum("n").over(Window.partitionBy("check_name").orderBy("version")), F.lit(0))
    return per.withColumn("failure_count", count).select(
        "version", "check_name", "category", (F.col("failure_count") == 0).alias("passed"), "failure_count")


# What makes a failing row telling: rows with the most (or least) of it are shown first.
_NEWEST_FIRST = {
    "dq_missing_publication_info": ["created_date"],
    "dq_papers_without_authors": ["created_date"],
    "dq_date_year_mismatch": ["year_difference"],
    "dq_open_access_conflict": ["publication_year"],
    "dq_missing_first_author": ["publication_year"],
    "dq_invalid_percentile": ["citation_percentile"],
    "dq_duplicate_dois": ["paper_count"],
    "dq_suspicious_citations": ["cited_by_count"],
    "dq_recently_updated_retracted": ["updated_date"],
    "dq_orphan_links": ["created_at"],
    "dq_future_dated": ["publication_date"],
    "dq_ingested_before_created": ["gap_seconds"],
}
_LEAST_FIRST = {
    "dq_invalid_year": ["publication_year"],
    "dq_negative_counts": ["cited_by_count", "referenced_works_count"],
}


def sample_quality_failures(papers: DataFrame, paper_authors: DataFrame, cfg: CheckConfig = DEFAULT_CONFIG) -> DataFrame:
    """check_name, position, record: the first `sample_size` failing records of each check, most telling first.

    Ties go by record.  A null counts as the largest value.  Passing checks add
    nothing.  Each check is a top-k, so no failing rows are sorted in full."""
    parts = []
    for name, fn in CHECKS.items():
        rows = fn(papers, paper_authors, cfg)
        absent = [c for c in _NEWEST_FIRST.get(name, []) if c not in rows.columns]
        if absent:
            rows = rows.join(papers.select("paper_id", *absent), "paper_id")
        record = {"dq_duplicate_dois": F.col("doi"),
                  "dq_orphan_links": F.concat_ws("/", "paper_id", "author_id")}.get(name, F.col("paper_id"))
        size = {"year_difference": F.abs}
        order = [size.get(c, lambda x: x)(F.col(c)).desc_nulls_first() for c in _NEWEST_FIRST.get(name, [])]
        order += [F.col(c).asc_nulls_last() for c in _LEAST_FIRST.get(name, [])]
        top = rows.withColumn("record", record).orderBy(*order, "record").limit(cfg.sample_size)
        # At most `sample_size` rows, so one task can number them.
        position = F.row_number().over(Window.partitionBy("check_name").orderBy(*order, "record"))
        parts.append(top.withColumn("check_name", F.lit(name)).select("check_name", position.alias("position"), "record"))
    return reduce(DataFrame.unionByName, parts)


def quality_report(results: DataFrame) -> DataFrame:
    """Per category and overall ('ALL'): checks, passed, issues, pass_rate and PASS/FAIL."""
    g = results.rollup("category").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("passed")).alias("passed"),
        F.coalesce(F.sum("failure_count"), F.lit(0)).cast("long").alias("issues"),
        F.grouping("category").alias("_g"),
    )
    return g.select(
        F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("category")).alias("category"),
        F.col("checks").cast("long"),
        F.col("passed").cast("long"),
        "issues",
        ratio_half_away(F.col("passed"), F.col("checks"), 1, scale=100).alias("pass_rate"),
        F.when(F.col("passed") == F.col("checks"), "PASS").otherwise("FAIL").alias("status"),
    )


def gate_passes(report: DataFrame) -> bool:
    """The overall verdict: True when the 'ALL' row says PASS (one-row read)."""
    row = report.filter(F.col("category") == "ALL").select("status").first()
    return row is not None and row["status"] == "PASS"


# Reference SQL of each check (DuckDB dialect), over tables named papers and paper_authors.
_AS_OF_DATE = "DATE '2026-01-02'"
_LINKS = "(SELECT paper_id, count(*) AS n, count(*) FILTER (WHERE author_position = 'first') AS n_first FROM paper_authors GROUP BY paper_id)"

CHECK_SQL = {
    "dq_missing_title": "SELECT paper_id, doi, title, publication_year, created_date FROM papers "
                        "WHERE title IS NULL OR trim(title) = ''",
    "dq_missing_publication_info": "SELECT paper_id, doi, title, publication_year, publication_date, journal_name, "
                                   "created_date FROM papers WHERE publication_year IS NULL AND publication_date IS NULL",
    "dq_papers_without_authors": "SELECT paper_id, doi, title, publication_year, author_count, first_author_name "
                                 "FROM papers p WHERE NOT EXISTS (SELECT 1 FROM paper_authors l WHERE l.paper_id = p.paper_id)",
    "dq_invalid_year": "SELECT paper_id, doi, title, publication_year, publication_date, created_date FROM papers "
                       "WHERE publication_year < 1900 OR publication_year > 2100",
    "dq_negative_counts": "SELECT paper_id, doi, title, cited_by_count, referenced_works_count, publication_year "
                          "FROM papers WHERE cited_by_count < 0 OR referenced_works_count < 0",
    "dq_date_year_mismatch": "SELECT paper_id, doi, title, publication_year, publication_date, "
                             "CAST(year(publication_date) AS INT) AS date_year, "
                             "CAST(publication_year - year(publication_date) AS INT) AS year_difference FROM papers "
                             "WHERE publication_year IS NOT NULL AND publication_date IS NOT NULL "
                             "AND year(publication_date) <> publication_year",
    "dq_open_access_conflict": "SELECT paper_id, doi, title, is_open_access, oa_status, pdf_url, license FROM papers "
                               "WHERE (is_open_access AND oa_status IN ('closed', 'null')) "
                               "OR (NOT is_open_access AND oa_status IN ('gold', 'hybrid', 'green', 'bronze'))",
    "dq_invalid_percentile": "SELECT paper_id, doi, title, citation_percentile, cited_by_count, publication_year "
                             "FROM papers WHERE citation_percentile < 0 OR citation_percentile > 100",
    "dq_author_count_mismatch": f"SELECT p.paper_id, p.title, p.author_count, CAST(coalesce(l.n, 0) AS BIGINT) AS link_count "
                                f"FROM papers p LEFT JOIN {_LINKS} l ON l.paper_id = p.paper_id "
                                f"WHERE p.author_count IS NOT NULL AND p.author_count <> coalesce(l.n, 0)",
    "dq_duplicate_dois": "SELECT doi, CAST(count(*) AS BIGINT) AS paper_count, "
                         "string_agg(paper_id, ', ' ORDER BY paper_id) AS paper_ids, "
                         "string_agg(title, ' | ' ORDER BY paper_id) AS titles "
                         "FROM papers WHERE doi IS NOT NULL GROUP BY doi HAVING count(*) > 1",
    "dq_suspicious_citations": "SELECT paper_id, doi, title, cited_by_count, publication_year, journal_name, fwci, "
                               "citation_percentile FROM papers WHERE cited_by_count > 100000",
    "dq_recently_updated_retracted": f"SELECT paper_id, doi, title, is_retracted, updated_date, publication_year, "
                                     f"journal_name, cited_by_count FROM papers WHERE is_retracted "
                                     f"AND updated_date > CAST({_AS_OF_DATE} - INTERVAL 30 DAY AS TIMESTAMP)",
    "dq_orphan_links": "SELECT paper_id, author_id, author_position, author_sequence, is_corresponding, created_at "
                       "FROM paper_authors l WHERE NOT EXISTS (SELECT 1 FROM papers p WHERE p.paper_id = l.paper_id)",
    "dq_missing_first_author": f"SELECT p.paper_id, p.doi, p.title, p.first_author_name, p.author_count, "
                               f"CAST(coalesce(l.n, 0) AS BIGINT) AS actual_author_count "
                               f"FROM papers p LEFT JOIN {_LINKS} l ON l.paper_id = p.paper_id "
                               f"WHERE p.first_author_name IS NOT NULL AND coalesce(l.n_first, 0) = 0",
    "dq_future_dated": f"SELECT paper_id, doi, title, publication_date, publication_year, created_date, "
                       f"CAST(publication_date - {_AS_OF_DATE} AS INT) AS days_in_future FROM papers "
                       f"WHERE publication_date > {_AS_OF_DATE}",
    "dq_ingested_before_created": "SELECT paper_id, doi, title, created_date, ingested_at, "
                                  "CAST((epoch_us(created_date) - epoch_us(ingested_at)) // 1000000 AS BIGINT) AS gap_seconds, "
                                  "publication_year FROM papers "
                                  "WHERE created_date IS NOT NULL AND ingested_at < created_date",
}

QUALITY_SUITE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, '{CATEGORIES[name]}' AS category, count(*) = 0 AS passed, "
    f"CAST(count(*) AS BIGINT) AS failure_count FROM ({CHECK_SQL[name]})"
    for name in CATEGORIES)

QUALITY_REPORT_SQL = (
    f"WITH s AS ({QUALITY_SUITE_SQL}), g AS ("
    "SELECT category, count(*) AS checks, count(*) FILTER (WHERE passed) AS passed, "
    "coalesce(sum(failure_count), 0) AS issues FROM s GROUP BY category UNION ALL "
    "SELECT 'ALL', count(*), count(*) FILTER (WHERE passed), coalesce(sum(failure_count), 0) FROM s) "
    "SELECT category, CAST(checks AS BIGINT) AS checks, CAST(passed AS BIGINT) AS passed, "
    "CAST(issues AS BIGINT) AS issues, "
    "CAST((2000 * passed + checks) // (2 * checks) AS DOUBLE) / 10.0 AS pass_rate, "
    "CASE WHEN passed = checks THEN 'PASS' ELSE 'FAIL' END AS status FROM g")
