"""Cleaning of raw work records.

Every function adds derived columns to the raw works DataFrame and keeps the
row grain (one row per landed record), so each stage is a narrow
projection that Spark fuses into one pass.  Only duplicate detection needs
a shuffle.  Record order inside a batch is carried by an explicit column
(`ord` by default) because several rules are first-wins or last-wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import dates, ids
from ..functions import relevance as rel

DEFAULT_CAP = 100_000

# Length limits of the stored text columns, in characters.
TEXT_LIMITS = {
    "paper_id": 255,
    "doi": 255,
    "paper_type": 50,
    "language": 10,
    "journal_name": 500,
    "publisher": 500,
    "journal_issn": 20,
    "oa_status": 50,
    "license": 100,
    "first_author_name": 255,
    "corresponding_author_name": 255,
    "first_institution": 500,
    "first_country": 5,
    "primary_topic": 500,
    "top_concept_1": 255,
    "top_concept_2": 255,
    "top_concept_3": 255,
}

UNKNOWN_AUTHOR = "Unknown Author"


def _arr(c: str) -> Column:
    return F.coalesce(F.col(c), F.array())


def _nonempty(x: Column) -> Column:
    return x.isNotNull() & (x != "")


# --- identifiers -----------------------------------------------------------

def with_identifiers(works: DataFrame) -> DataFrame:
    """paper_id, stored doi (`doi_norm`), doi_key, author_ids and orcids."""
    auth = F.col("authorships")
    return works.withColumns({
        "paper_id": ids.bare_id("id"),
        "doi_norm": ids.stored_doi("doi"),
        "doi_key": ids.doi_key("doi"),
        "author_ids": F.transform(auth, lambda a: ids.bare_id(a["author"]["id"])),
        "orcids": F.transform(auth, lambda a: ids.orcid_id(a["author"]["orcid"])),
    })


# --- dates and counts ------------------------------------------------------

def with_dates(works: DataFrame) -> DataFrame:
    """pub_date, pub_year and year_fixed: the date's year wins; a year of 0 is missing."""
    d = dates.iso_date("publication_date")
    raw_year = F.nullif(F.col("publication_year"), F.lit(0))
    return works.withColumns({
        "pub_date": d,
        "pub_year": F.when(d.isNotNull(), F.year(d)).otherwise(raw_year),
        "year_fixed": F.coalesce(d.isNotNull() & raw_year.isNotNull() & (F.year(d) != raw_year), F.lit(False)),
        "bad_date": F.col("publication_date").isNotNull() & d.isNull(),
    })


def with_counts(works: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Citation and reference counts capped from above, missing as 0, negatives kept."""
    ref_cap = cap // 10
    cit = F.col("cited_by_count")
    ref = F.col("referenced_works_count")
    return works.withColumns({
        "citations": F.least(F.coalesce(cit, F.lit(0)), F.lit(cap)).cast("long"),
        "references": F.least(F.coalesce(ref, F.lit(0)), F.lit(ref_cap)).cast("long"),
        "citations_capped": F.coalesce(cit > cap, F.lit(False)),
        "references_capped": F.coalesce(ref > ref_cap, F.lit(False)),
    })


# --- concepts --------------------------------------------------------------

def with_top_concepts(works: DataFrame, k: int = 3) -> DataFrame:
    """Names of the k highest-scored concepts; a missing score is 0; ties keep array order."""
    ranked = F.array_sort(F.transform(
        _arr("concepts"),
        lambda c, i: F.struct((-F.coalesce(c["score"], F.lit(0.0))).alias("s"), i.alias("i"),
                              c["display_name"].alias("n"))))
    return works.withColumns({f"top_concept_{j + 1}": F.get(ranked, j)["n"] for j in range(k)})


# --- authorships -----------------------------------------------------------

def _valid_authorships() -> Column:
    """Authorships with an author id, numbered from 1 in array order."""
    kept = F.filter(_arr("authorships"), lambda a: ids.bare_id(a["author"]["id"]).isNotNull())
    return F.transform(kept, lambda a, i: F.struct(
        (i + 1).alias("seq"),
        ids.bare_id(a["author"]["id"]).alias("author_id"),
        a["author_position"].alias("author_position"),
        a["is_corresponding"].alias("is_corresponding"),
        a["author"]["display_name"].alias("display_name"),
        a["author"]["orcid"].alias("orcid"),
        a["institutions"].alias("institutions"),
        a["countries"].alias("countries"),
        a["raw_affiliation_strings"].alias("raw_affiliation_strings"),
    ))


def with_valid_authorships(works: DataFrame) -> DataFrame:
    """`valid` (numbered authorships with an id) and `declared_count` (all authorships)."""
    return works.withColumns({
        "valid": _valid_authorships(),
        "declared_count": F.size(_arr("authorships")),
    })


def with_authorship_summary(works: DataFrame) -> DataFrame:
    """First and corresponding author names and institution and country summaries.

    Reads every authorship, including those without an author id."""
    auths = _arr("authorships")
    inst = F.filter(F.flatten(F.transform(
        auths, lambda a: F.coalesce(F.transform(a["institutions"], lambda i: i["display_name"]), F.array().cast("array<string>")))),
        _nonempty)
    ctry = F.filter(F.flatten(F.transform(
        auths, lambda a: F.coalesce(a["countries"], F.array().cast("array<string>")))), _nonempty)
    return works.withColumns({
        "first_author_name": F.get(F.filter(auths, lambda a: a["author_position"] == "first"), 0)["author"]["display_name"],
        "corresponding_author_name": F.get(F.filter(auths, lambda a: a["is_corresponding"]), 0)["author"]["display_name"],
        "institution_count": F.size(F.array_distinct(inst)),
        "country_count": F.size(F.array_distinct(ctry)),
        "first_institution": F.get(inst, 0),
        "first_country": F.get(ctry, 0),
    })


def with_repair(works: DataFrame) -> DataFrame:
    """Reject records without a valid author; correct author_count and first_author_name.

    Needs with_valid_authorships and with_authorship_summary.  Adds rejected,
    author_count, repaired_first_author and promoted."""
    valid = F.col("valid")
    n_valid = F.size(valid)

    def is_first(a):
        return F.coalesce(a["author_position"] == "first", F.lit(False))

    has_first = F.exists(valid, is_first)
    picked = F.when(has_first, F.get(F.filter(valid, is_first), 0)["display_name"]).otherwise(
        F.get(valid, 0)["display_name"])
    name = F.when(F.col("declared_count") != n_valid, picked).otherwise(F.col("first_author_name"))
    rejected = n_valid == 0
    return works.withColumns({
        "rejected": rejected,
        "author_count": F.when(~rejected, n_valid),
        "repaired_first_author": F.when(~rejected, name),
        "promoted": F.when(~rejected, _nonempty(name) & ~has_first),
    })


def dedup_authors(arr: Column, last: bool) -> Column:
    """One element per author_id: the first (or last) occurrence, in author_id order, without a shuffle.

    Sorting the record's own array by author and place puts repeats side by
    side, so a paper with thousands of authors stays cheap and no exploded
    rows cross the network."""
    ranked = F.sort_array(F.transform(arr, lambda x: F.struct(
        x["author_id"].alias("id"), (-x["seq"] if last else x["seq"]).alias("at"), x.alias("author"))))

    def leaders(s):
        return F.filter(s, lambda x, i: ~F.get(s, i - 1)["id"].eqNullSafe(x["id"]))

    # Passed through a lambda, the sorted array is built once and not again for every element.
    return F.transform(F.flatten(F.transform(F.array(ranked), leaders)), lambda x: x["author"])


# --- relevance -------------------------------------------------------------

def with_relevance(works: DataFrame, rules: rel.RelevanceRules = rel.DEFAULT_RULES) -> DataFrame:
    """relevance_score and in_field (the weighted score and the field flag)."""
    return works.withColumns({"relevance_score": rel.relevance_score(rules), "in_field": rel.in_field(rules)})


def with_stored_flag(works: DataFrame, rules: rel.RelevanceRules = rel.DEFAULT_RULES) -> DataFrame:
    """has_ai_field and ai_relevance_score, the stored relevance flag."""
    flag = rel.stored_flag(rules)
    return works.withColumns({"has_ai_field": flag}).withColumn(
        "ai_relevance_score", rel.stored_score(F.col("has_ai_field")))


def store_weighted_score(prepared: DataFrame) -> DataFrame:
    """Store the weighted score and field flag instead of the 0.5/0 keyword flag.

    Needs with_relevance; by default the stored relevance is the keyword flag."""
    return prepared.withColumns({
        "ai_relevance_score": F.col("relevance_score").cast("decimal(5,4)"),
        "has_ai_field": F.col("in_field"),
    })


# --- constraints -----------------------------------------------------------

def stored_text_columns() -> dict[str, Column]:
    """Stored text values of a record, as checked against TEXT_LIMITS."""
    src = F.col("primary_location")["source"]
    return {
        "paper_id": F.col("paper_id"),
        "doi": F.col("doi_norm"),
        "paper_type": F.col("type"),
        "language": F.col("language"),
        "journal_name": src["display_name"],
        "publisher": src["host_organization_name"],
        "journal_issn": src["issn_l"],
        "oa_status": F.col("open_access")["oa_status"],
        "license": F.col("primary_location")["license"],
        "first_author_name": F.when(F.col("rejected"), F.col("first_author_name")).otherwise(F.col("repaired_first_author")),
        "corresponding_author_name": F.col("corresponding_author_name"),
        "first_institution": F.col("first_institution"),
        "first_country": F.col("first_country"),
        "primary_topic": F.get(F.col("topics"), 0)["display_name"],
        "top_concept_1": F.col("top_concept_1"),
        "top_concept_2": F.col("top_concept_2"),
        "top_concept_3": F.col("top_concept_3"),
    }


def with_constraint_reasons(works: DataFrame) -> DataFrame:
    """`reasons`: broken storage rules (bad_date, negative_count, too_long, year_range).

    Needs identifiers, dates, counts, top concepts, summary and repair."""
    texts = stored_text_columns()
    too_long = None
    for name, expr in texts.items():
        c = F.coalesce(F.length(expr) > TEXT_LIMITS[name], F.lit(False))
        too_long = c if too_long is None else (too_long | c)
    year = F.col("pub_year")
    checks = [
        ("bad_date", F.col("bad_date")),
        ("negative_count", (F.col("citations") < 0) | (F.col("references") < 0)),
        ("too_long", too_long),
        ("year_range", F.coalesce((year < 1900) | (year > 2100), F.lit(False))),
    ]
    return works.withColumn("reasons", F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks])))


# --- duplicates and outcomes -------------------------------------------------

def with_doi_duplicates(works: DataFrame, order_col: str = "ord", group_col: str = "batch_id") -> DataFrame:
    """`duplicate`: a later record of the same batch and DOI key; first arrival wins.

    Records without an id claim nothing; records without a key never clash.
    The first arrival per repeated key is a partial aggregate (one row per key
    and map task even for a hot DOI), joined back on the key; keyless rows get
    a unique join key so they do not pile up in one partition."""
    claims = works.filter(F.col("paper_id").isNotNull() & F.col("doi_key").isNotNull())
    first = (claims.groupBy(group_col, "doi_key")
             .agg(F.min(order_col).alias("_first_arrival"), F.count(F.lit(1)).alias("_claims"))
             .where("_claims > 1").drop("_claims"))
    key = F.when(F.col("paper_id").isNotNull(), F.col("doi_key"))
    probe = works.withColumn("_dk", F.coalesce(key, F.concat(F.lit("\u0000"), F.col(order_col).cast("string"))))
    joined = probe.join(first.withColumnRenamed("doi_key", "_dk"), [group_col, "_dk"], "left")
    dup = F.coalesce(F.col(order_col) > F.col("_first_arrival"), F.lit(False))
    return joined.withColumn("duplicate", dup).drop("_dk", "_first_arrival")


def missing_title() -> Column:
    def empty(c):
        return F.col(c).isNull() | (F.col(c) == "")
    return empty("title") & empty("display_name")


def with_outcome(works: DataFrame) -> DataFrame:
    """`outcome`: the first of missing_id, duplicate_doi, missing_title,
    no_valid_authors, constraint that applies, else stored."""
    return works.withColumn(
        "outcome",
        F.when(F.col("paper_id").isNull(), "missing_id")
        .when(F.col("duplicate"), "duplicate_doi")
        .when(missing_title(), "missing_title")
        .when(F.col("rejected"), "no_valid_authors")
        .when(F.size("reasons") > 0, "constraint")
        .otherwise("stored"))


def prepare(works: DataFrame, cap: int = DEFAULT_CAP, order_col: str = "ord",
            rules: rel.RelevanceRules = rel.DEFAULT_RULES) -> DataFrame:
    """All cleaning stages and the record outcome, one row per landed record.

    Duplicates are found first, so that only raw columns cross the network.
    Where a few columns of the result will do, use `clean` and add duplicates to those."""
    return with_outcome(_with_stages(with_doi_duplicates(with_identifiers(works), order_col), cap, rules))


def clean(works: DataFrame, cap: int = DEFAULT_CAP, rules: rel.RelevanceRules = rel.DEFAULT_RULES) -> DataFrame:
    """All cleaning stages in one pass, with the `outcome` that each record has apart from the others."""
    return with_outcome(_with_stages(with_identifiers(works).withColumn("duplicate", F.lit(False)), cap, rules)).drop("duplicate")


def with_duplicate_outcomes(cleaned: DataFrame, order_col: str = "ord") -> DataFrame:
    """Mark duplicates in the `outcome` of cleaned records.

    All columns cross the network, so choose those needed first; batch_id,
    paper_id, doi_key and the order are needed here."""
    found = with_doi_duplicates(cleaned, order_col)
    return found.withColumn("outcome", F.when(F.col("duplicate"), "duplicate_doi").otherwise(F.col("outcome"))).select(cleaned.columns)


def _with_stages(df: DataFrame, cap: int, rules: rel.RelevanceRules) -> DataFrame:
    df = with_dates(df)
    df = with_counts(df, cap)
    df = with_top_concepts(df)
    df = with_valid_authorships(df)
    df = with_authorship_summary(df)
    df = with_repair(df)
    df = with_constraint_reasons(df)
    return with_stored_flag(df, rules)


# --- projections to stored rows -----------------------------------------------

def paper_rows(prepared: DataFrame, as_of, carry: tuple = ()) -> DataFrame:
    """The 40-column stored paper row of each prepared record (plus `carry` columns)."""
    loc = F.col("primary_location")
    src = loc["source"]
    oa = F.col("open_access")
    kw_names = F.transform(F.col("keywords"), lambda k: k["display_name"])
    title = F.when(_nonempty(F.col("title")), F.col("title")).otherwise(F.col("display_name"))
    abstract = F.col("abstract_inverted_index")
    return prepared.select(
        F.col("paper_id"),
        F.col("doi_norm").alias("doi"),
        title.alias("title"),
        F.col("pub_year").alias("publication_year"),
        F.col("pub_date").alias("publication_date"),
        F.col("type").alias("paper_type"),
        F.col("language"),
        src["display_name"].alias("journal_name"),
        src["host_organization_name"].alias("publisher"),
        src["issn_l"].alias("journal_issn"),
        src["is_core"].alias("is_core_journal"),
        oa["is_oa"].alias("is_open_access"),
        oa["oa_status"].alias("oa_status"),
        F.coalesce(F.nullif(loc["pdf_url"], F.lit("")), oa["oa_url"]).alias("pdf_url"),
        loc["landing_page_url"].alias("landing_page_url"),
        loc["license"].alias("license"),
        F.col("author_count").cast("int"),
        F.col("repaired_first_author").alias("first_author_name"),
        F.col("corresponding_author_name"),
        F.col("institution_count").cast("int"),
        F.col("country_count").cast("int"),
        F.col("first_institution"),
        F.col("first_country"),
        F.col("citations").try_cast("int").alias("cited_by_count"),
        F.col("references").try_cast("int").alias("referenced_works_count"),
        F.col("fwci").try_cast("decimal(10,4)").alias("fwci"),
        F.col("citation_percentile").try_cast("decimal(5,2)").alias("citation_percentile"),
        F.get(F.col("topics"), 0)["display_name"].alias("primary_topic"),
        F.col("top_concept_1"), F.col("top_concept_2"), F.col("top_concept_3"),
        F.when(F.size(kw_names) > 0, kw_names).alias("keywords"),
        F.coalesce(F.col("is_retracted"), F.lit(False)).alias("is_retracted"),
        F.coalesce(F.col("is_paratext"), F.lit(False)).alias("is_paratext"),
        F.coalesce(F.size(F.map_keys(abstract)) > 0, F.lit(False)).alias("has_abstract"),
        F.col("ai_relevance_score"),
        F.col("has_ai_field"),
        dates.iso_timestamp("created_date").alias("created_date"),
        dates.iso_timestamp("updated_date").alias("updated_date"),
        dates.as_of_literal(as_of).alias("ingested_at"),
        *carry,
    )


def author_rows(prepared: DataFrame, carry: tuple = ()) -> DataFrame:
    """One author row per record and distinct valid author id; the last occurrence wins."""
    per = prepared.select("batch_id", "ord", *carry, F.explode(dedup_authors(F.col("valid"), last=True)).alias("a"))
    a = F.col("a")
    return per.select(
        "batch_id", "ord",
        a["author_id"].alias("author_id"),
        F.when(_nonempty(a["display_name"]), a["display_name"]).otherwise(F.lit(UNKNOWN_AUTHOR)).alias("display_name"),
        ids.orcid_id(a["orcid"]).alias("orcid"),
        F.get(a["institutions"], 0)["display_name"].alias("primary_institution"),
        F.get(a["countries"], 0).alias("primary_country"),
        *carry,
    )


def _null_if_empty(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, arr)


def link_rows(prepared: DataFrame, carry: tuple = ()) -> DataFrame:
    """One authorship link per kept record and distinct valid author; the first occurrence wins.

    Records without an id or rejected by repair give no links."""
    kept = prepared.filter(F.col("paper_id").isNotNull() & ~F.col("rejected"))
    per = kept.select("batch_id", "ord", "paper_id", "promoted", *carry,
                      F.explode(dedup_authors(F.col("valid"), last=False)).alias("a"))
    a = F.col("a")
    inst_names = F.filter(F.transform(a["institutions"], lambda i: i["display_name"]), _nonempty)
    inst_ids = F.transform(F.filter(a["institutions"], lambda i: _nonempty(i["id"])), lambda i: F.substring_index(i["id"], "/", -1))
    return per.select(
        "batch_id", "ord", "paper_id",
        a["author_id"].alias("author_id"),
        F.when(F.col("promoted") & (a["seq"] == 1), F.lit("first")).otherwise(a["author_position"]).alias("author_position"),
        a["seq"].cast("int").alias("author_sequence"),
        F.coalesce(a["is_corresponding"], F.lit(False)).alias("is_corresponding"),
        _null_if_empty(inst_names).alias("institution_names"),
        _null_if_empty(inst_ids).alias("institution_ids"),
        _null_if_empty(a["countries"]).alias("countries"),
        _null_if_empty(a["raw_affiliation_strings"]).alias("raw_affiliation_strings"),
        *carry,
    )
