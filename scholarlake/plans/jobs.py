"""One job per named query: each takes (spark, root) and returns a DataFrame.

`root` is a folder of Parquet tables (works, landings, concepts, papers,
authors, paper_authors).  Jobs that publish or stage files write into a
fresh run folder under the session's shared checkpoint folder
(spark.checkpoint.dir) and never touch `root`.  Parameters take their
documented defaults; the library functions they call take them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import relevance as rel
from ..functions.dates import as_of_literal
from ..operators import abstracts as AB
from ..operators import affiliations as AF
from ..operators import analytics as AN
from ..operators import authors as AU
from ..operators import collaboration as CO
from ..operators import documented as D
from ..operators import duplicates as DU
from ..operators import graph as G
from ..operators import institutions as IN
from ..operators import quality as Q
from ..operators import search as S
from ..operators import works as W
from ..session import run_folder, stored
from ..sources import database, publish, sql, staging
from ..sources.tables import Tables, spread
from . import fetch, ingest

AS_OF = "2026-01-02 00:00:00"


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# --- raw records -----------------------------------------------------------------

def normalize_identifiers(spark, root):
    """Bare work and author ids, stored DOI, DOI match key and ORCIDs of every landed record."""
    return W.with_identifiers(_t(spark, root).works).select(
        "batch_id", "ord", "paper_id", F.col("doi_norm").alias("doi"), "doi_key", "author_ids", "orcids")


def reconcile_dates(spark, root):
    """Parsed publication date and reconciled year of every landed record, and whether the year was fixed."""
    return W.with_dates(_t(spark, root).works).select(
        "batch_id", "ord", F.col("pub_date").alias("publication_date"), F.col("pub_year").alias("publication_year"),
        "year_fixed")


def cap_counts(spark, root):
    """Citation and reference counts capped from above, missing as zero, with capped flags."""
    return W.with_counts(_t(spark, root).works).select(
        "batch_id", "ord", F.col("citations").alias("cited_by_count"),
        F.col("references").alias("referenced_works_count"), "citations_capped", "references_capped")


def top_concepts(spark, root):
    """The three highest-scored concept names of every landed record."""
    return W.with_top_concepts(_t(spark, root).works).select(
        "batch_id", "ord", "top_concept_1", "top_concept_2", "top_concept_3")


def summarize_authorships(spark, root):
    """First and corresponding author names and institution and country summaries per record."""
    return W.with_authorship_summary(_t(spark, root).works).select(
        "batch_id", "ord", "first_author_name", "corresponding_author_name",
        F.col("institution_count").cast("int"), F.col("country_count").cast("int"),
        "first_institution", "first_country")


def clean_authorships(spark, root):
    """Authorships that carry an author id, numbered from 1 within their record."""
    v = W.with_valid_authorships(_t(spark, root).works)
    return v.select("batch_id", "ord", F.explode("valid").alias("a")).select(
        "batch_id", "ord", F.col("a.seq").cast("int").alias("author_sequence"), F.col("a.author_id"),
        F.col("a.author_position"))


def repair_authorships(spark, root):
    """Records without a valid author are rejected; author count and first author corrected."""
    df = W.with_repair(W.with_authorship_summary(W.with_valid_authorships(_t(spark, root).works)))
    return df.select("batch_id", "ord", "rejected", F.col("author_count").cast("int"),
                     F.col("repaired_first_author").alias("first_author_name"), "promoted")


def _cleaned(works: DataFrame) -> DataFrame:
    df = W.with_identifiers(works)
    df = W.with_dates(df)
    df = W.with_counts(df)
    df = W.with_top_concepts(df)
    df = W.with_valid_authorships(df)
    df = W.with_authorship_summary(df)
    return W.with_repair(df)


def extract_authors(spark, root):
    """One author row per record and author, the last occurrence in the record winning."""
    return W.author_rows(W.with_valid_authorships(_t(spark, root).works))


def extract_paper_authors(spark, root):
    """One authorship link per kept record and author, the first occurrence winning."""
    return W.link_rows(_cleaned(_t(spark, root).works))


def enforce_constraints(spark, root):
    """Records that break a storage rule (range, sign, length, date), with every broken rule."""
    df = W.with_constraint_reasons(_cleaned(_t(spark, root).works))
    return df.filter(F.size("reasons") > 0).select("batch_id", "ord", "reasons")


def dedup_by_doi(spark, root):
    """Per batch, the first record per DOI key passes and later ones are duplicates."""
    df = W.with_doi_duplicates(W.with_identifiers(_t(spark, root).works))
    return df.filter(F.col("paper_id").isNotNull()).select("batch_id", "ord", "paper_id", "doi_key", "duplicate")


def record_outcomes(spark, root):
    """Outcome of every landed record (stored, duplicate or a rejection); rejects go to a quarantine."""
    outcomes = stored(ingest.record_outcomes(_t(spark, root).works), "outcomes")
    ingest.quarantine(outcomes).write.parquet(run_folder(spark, "quarantine"))
    return outcomes.select("batch_id", "ord", "paper_id", "outcome")


def flatten_papers(spark, root):
    """Stored paper rows of every landed record, stamped with its batch clock, with its outcome."""
    t = _t(spark, root)
    clock = t.landings.select("batch_id", F.col("as_of").alias("_clock")).distinct()
    rows = W.paper_rows(W.clean(t.works), F.lit(None), carry=("batch_id", "ord", "outcome", "doi_key"))
    stamped = W.with_duplicate_outcomes(rows).join(clock, "batch_id", "left").withColumn("ingested_at", as_of_literal(F.col("_clock")))
    return stamped.select([c for c in rows.columns if c != "doi_key"])


def score_relevance(spark, root):
    """Weighted AI relevance of every landed record from keywords, concepts and topics."""
    return _t(spark, root).works.select("batch_id", "ord", rel.relevance_score().alias("relevance_score"))


def flag_field(spark, root):
    """Whether a record's primary topic or any topic sits in an AI field or subfield."""
    return _t(spark, root).works.select("batch_id", "ord", rel.in_field().alias("in_field"))


def filter_relevant(spark, root):
    """Relevant records (score at least 0.7 or in an AI field), ranked per batch."""
    return fetch.filter_relevant(_t(spark, root).works).select(
        "batch_id", "ord", "relevance_score", "in_field", "rank")


def flag_keywords(spark, root):
    """The stored relevance flag (0.5 or 0) from AI terms in title, concepts and keywords."""
    return W.with_stored_flag(_t(spark, root).works).select("batch_id", "ord", "has_ai_field", "ai_relevance_score")


# --- fetch -----------------------------------------------------------------------

def resolve_concept(spark, root):
    """The most cited concept whose name contains the search term."""
    return fetch.resolve_concept(_t(spark, root).concepts)


def select_recent_works(spark, root):
    """Per landed batch, records tagged with its concept and dated inside its window."""
    t = _t(spark, root)
    return fetch.select_recent_works(t.works, t.concepts, t.landings).select("batch_id", "ord", "id")


def fetch_recent_ai_works(spark, root):
    """Per landed batch, relevant records of its concept and window, ranked; staged as JSON arrays."""
    t = _t(spark, root)
    kept = stored(fetch.fetch_recent_ai_works(t.works, t.concepts, t.landings), "kept")
    staging.write_batches(kept, run_folder(spark, "staged"), ingest.RECORD_FIELDS + ["relevance_score", "in_field"])
    return kept.select("batch_id", "ord", "id", "relevance_score", "in_field", "rank")


def relevance_summary(spark, root):
    """Per landed batch, how many fetched records were kept and the spread of kept scores."""
    t = _t(spark, root)
    return fetch.relevance_summary(t.works, t.concepts, t.landings)


def ingest_dry_run(spark, root):
    """The outcome each fetched record would get, without touching stored tables; still stages files."""
    t = _t(spark, root)
    prepared = stored(ingest.dry_run(t.works, t.concepts, t.landings), "prepared")
    staging.write_batches(prepared, run_folder(spark, "staged"), ingest.RECORD_FIELDS + ["relevance_score", "in_field"])
    return prepared.select("batch_id", "ord", "paper_id", "outcome")


# --- merges ----------------------------------------------------------------------------

def _merge_one(spark, root):
    """The first landed batch merged into the three stored tables."""
    t = _t(spark, root)
    return ingest.merge_batch(t.works, t.landings, t.papers, t.authors, t.paper_authors)


def _write_merged(spark, df: DataFrame, name: str) -> DataFrame:
    """Write a merged table (with its change column) as a new snapshot and read it back."""
    path = run_folder(spark, f"merged-{name}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def upsert_papers(spark, root):
    """The first landed batch merged into the stored papers; written as a new table."""
    m = _write_merged(spark, _merge_one(spark, root).papers, "papers")
    return m.select("paper_id", "title", "journal_name", "cited_by_count", "publication_year", "updated_date",
                    "ingested_at", "change")


def upsert_authors(spark, root):
    """The first landed batch's authors merged into the stored authors; written as a new table."""
    m = _write_merged(spark, _merge_one(spark, root).authors, "authors")
    return m.select("author_id", "display_name", "orcid", "primary_institution", "primary_country", "total_papers",
                    "created_at", "updated_at", "change")


def upsert_paper_authors(spark, root):
    """The first landed batch's links merged into the stored links; written as a new table."""
    m = _write_merged(spark, _merge_one(spark, root).paper_authors, "paper_authors")
    return m.select("paper_id", "author_id", "author_position", "author_sequence", "is_corresponding",
                    "institution_names", "countries", "created_at", "change")


def import_stats(spark, root):
    """Import counters of the first landed batch: outcomes, inserts, updates and fixes."""
    t = _t(spark, root)
    return ingest.import_stats(t.works, t.landings, t.papers, t.authors, t.paper_authors)


def import_works_file(spark, root):
    """Import the first landed file: publish merged tables, report counters and an exit code.

    Array elements that are no records count as processed and failed; a file
    that is no JSON array counts as one such element."""
    t = _t(spark, root)
    files = t.read("landed_files")
    file_id, as_of = files.select("file_id", "as_of").orderBy("file_id").first() or (None, None)
    records = stored(staging.parse_works(files.filter(F.col("file_id") == F.lit(file_id)).select(
        F.col("file_name").alias("file"), F.col("content").alias("value"))), "records")
    malformed = records.filter("parse_error").count()
    works = records.filter("not parse_error").withColumns(
        {"batch_id": F.lit(file_id).cast("long"), "ord": F.col("position")})
    prepared = stored(W.prepare(works), "prepared")
    folder = run_folder(spark, "import")
    version = publish.new_version()
    current = {"papers": t.papers, "authors": t.authors, "paper_authors": t.paper_authors}
    ingest.write_ingested(prepared, current, f"{folder}/v={version}", "ord", as_of=as_of_literal(as_of))
    ingest.commit(spark, folder, version)
    stats = ingest.import_stats(t.works, t.landings, t.papers, t.authors, t.paper_authors, prepared=prepared)
    stats = stats.withColumns({"processed": F.col("processed") + malformed, "failed": F.col("failed") + malformed,
                               "malformed": F.lit(malformed).cast("long")})
    return stats.withColumn("exit_code", F.when(F.col("failed") > 0, 1).otherwise(0))


def ingest_batch(spark, root):
    """The whole job over every landed batch: fetch, stage, clean, merge, refresh, check, publish on PASS."""
    t = _t(spark, root)
    return ingest.run_ingest(spark, t.works, t.concepts, t.landings, t.papers, t.authors, t.paper_authors,
                             run_folder(spark, "ingest"), force_store=False)


def ingest_stream(spark, root):
    """Landed batches as a stream, each micro-batch merged and published as one snapshot."""
    from ..streaming import ingest_stream as stream

    t = _t(spark, root)
    return stream.run_to_completion(spark, t, run_folder(spark, "stream"))


# --- stored tables: metrics and views ----------------------------------------------------

def refresh_author_metrics(spark, root):
    """Every author's paper count, citations and first and last dates; written into a new authors table."""
    t = _t(spark, root)
    m = AU.refresh_author_metrics(t.authors, t.paper_authors, t.papers)
    path = run_folder(spark, "authors-refreshed")
    publish.write_table("authors", AU.apply_author_metrics(t.authors, m), path)
    return m


def cascade_delete(spark, root):
    """Links left after deleting retracted papers and unknown authors; the three tables are republished."""
    t = _t(spark, root)
    out = AU.cascade_delete(t.papers, t.authors, t.paper_authors,
                            t.papers.filter(F.col("is_retracted") == F.lit(True)).select("paper_id"),
                            t.authors.filter(F.col("display_name") == "Unknown Author").select("author_id"))
    publish.write_snapshot(out, run_folder(spark, "cascade"))
    return out["paper_authors"].select("paper_id", "author_id")


def author_h_index(spark, root):
    """Every linked author's h-index; written into a new authors table."""
    t = _t(spark, root)
    h = stored(AU.author_h_index(t.paper_authors, t.papers), "h-index")
    publish.write_table("authors", AU.fill_h_index(t.authors, h), run_folder(spark, "authors-h-index"))
    return h


def modal_affiliation(spark, root):
    """Each linked author's most frequent institution and country."""
    return AU.modal_affiliation(_t(spark, root).paper_authors)


def first_authors(spark, root):
    """View: first-position authors of each paper with name, ORCID and affiliations."""
    t = _t(spark, root)
    return AU.first_authors(t.paper_authors, t.authors)


def corresponding_authors(spark, root):
    """View: corresponding authors of each paper with name, ORCID and affiliations."""
    t = _t(spark, root)
    return AU.corresponding_authors(t.paper_authors, t.authors)


def author_productivity(spark, root):
    """View: authors with papers, citations per paper and years active."""
    return AU.author_productivity(_t(spark, root).authors)


# --- dashboard ---------------------------------------------------------------------------

def overview_metrics(spark, root):
    """Dashboard headline figures."""
    t = _t(spark, root)
    return AN.overview_metrics(t.papers, t.authors, AS_OF)


def publication_trends(spark, root):
    """Monthly counts, mean citations and open-access share over the last year."""
    return AN.publication_trends(_t(spark, root).papers, AS_OF, 365)


def top_journals(spark, root):
    """Journals with the most papers, with mean citations and open-access share."""
    return AN.top_journals(_t(spark, root).papers)


def top_authors(spark, root):
    """Most cited authors with their stored totals, h-index and affiliation."""
    return AN.top_authors(_t(spark, root).authors)


def research_topics(spark, root):
    """Most frequent primary topics with mean citations and AI share."""
    return AN.research_topics(_t(spark, root).papers)


def geographic_distribution(spark, root):
    """Papers per first-author country with distinct first authors."""
    t = _t(spark, root)
    return AN.geographic_distribution(t.papers, t.paper_authors)


def recent_papers(spark, root):
    """The latest dated papers."""
    return AN.recent_papers(_t(spark, root).papers)


def search_papers(spark, root):
    """Title search by stems or substring, most cited first."""
    return S.search_papers(spread(_t(spark, root).papers))


def build_title_index(spark, root):
    """Postings of title stems per paper."""
    return S.build_title_index(spread(_t(spark, root).papers))


def ai_focus_share(spark, root):
    """AI-flagged share among the papers of the eight leading topics."""
    return AN.ai_focus_share(AN.research_topics(_t(spark, root).papers, limit=8))


def top_institutions(spark, root):
    """Institutions of the 30 most cited authors, by summed citations."""
    return AN.top_institutions(AN.top_authors(_t(spark, root).authors, limit=30))


def ai_focused_topics(spark, root):
    """Leading topics where most papers are AI-flagged."""
    return AN.ai_focused_topics(AN.research_topics(_t(spark, root).papers, limit=25))


def rank_topics(spark, root):
    """The 25 leading topics re-ranked by mean citations."""
    return AN.rank_topics(AN.research_topics(_t(spark, root).papers, limit=25), by="avg_citations", limit=10)


def open_access_by_country(spark, root):
    """Open-access share for the leading first-author countries."""
    t = _t(spark, root)
    return AN.open_access_by_country(AN.geographic_distribution(t.papers, t.paper_authors))


def coauthor_pairs(spark, root):
    """The co-author graph: every author pair with their number of shared papers."""
    return G.coauthor_pairs(_t(spark, root).paper_authors)


def country_collaborations(spark, root):
    """Which countries publish together, how often and with how many citations."""
    t = _t(spark, root)
    return G.country_collaborations(t.papers, t.paper_authors)


def merge_duplicate_papers(spark, root):
    """Merge papers that share a DOI, write the new papers and links, and summarise each paper left."""
    t = _t(spark, root)
    merged = stored(DU.merged_into(t.papers), "merged")
    papers = stored(DU.without_merged(t.papers, merged), "papers")
    links = stored(DU.moved_links(t.paper_authors, merged), "links")
    return DU.merge_summary(papers, links, merged)


def approx_unique_authors_by_country(spark, root):
    """Approximate distinct first authors for every first-author country."""
    t = _t(spark, root)
    return AN.approx_unique_authors_by_country(t.papers, t.paper_authors)


# --- relational questions --------------------------------------------------------------------

def top_cited_in_year(spark, root):
    """The most cited papers of 2025."""
    return D.top_cited_in_year(_t(spark, root).papers)


def oa_status_by_year(spark, root):
    """Paper counts per year and open-access status."""
    return D.oa_status_by_year(_t(spark, root).papers)


def journal_volume(spark, root):
    """Paper count and mean citations per journal, unnamed and small journals included."""
    return D.journal_volume(_t(spark, root).papers)


def high_impact_papers(spark, root):
    """Papers with field-weighted impact of at least 1.5."""
    return D.high_impact_papers(_t(spark, root).papers)


def prolific_authors(spark, root):
    """Authors with the most papers."""
    return D.prolific_authors(_t(spark, root).authors)


def most_cited_authors(spark, root):
    """Authors with the most citations, with citations per paper."""
    return D.most_cited_authors(_t(spark, root).authors)


def papers_by_author(spark, root):
    """One author's papers with position and corresponding flag."""
    t = _t(spark, root)
    return D.papers_by_author(t.paper_authors, t.papers)


def coauthors(spark, root):
    """One author's co-authors by shared papers, grouped by name."""
    t = _t(spark, root)
    return D.coauthors(t.paper_authors, t.authors)


def first_author_papers(spark, root):
    """The most cited papers with their first author."""
    t = _t(spark, root)
    return D.first_author_papers(t.papers, t.paper_authors, t.authors)


def international_authors(spark, root):
    """Authors whose affiliations span more than one country."""
    t = _t(spark, root)
    return D.international_authors(t.paper_authors, t.authors)


def top_corresponding_authors(spark, root):
    """Authors most often marked corresponding."""
    t = _t(spark, root)
    return D.top_corresponding_authors(t.paper_authors, t.authors)


def affiliation_lookup(spark, root):
    """Links whose country or institution arrays hold given values."""
    return D.affiliation_lookup(_t(spark, root).paper_authors)


# --- quality -----------------------------------------------------------------------------------

def _check(name):
    def job(spark, root):
        t = _t(spark, root)
        return Q.CHECKS[name](t.papers, t.paper_authors, Q.DEFAULT_CONFIG)
    job.__name__ = name
    job.__doc__ = f"Failing rows of the {name} check over the stored tables."
    return job


dq_missing_title = _check("dq_missing_title")
dq_missing_publication_info = _check("dq_missing_publication_info")
dq_papers_without_authors = _check("dq_papers_without_authors")
dq_invalid_year = _check("dq_invalid_year")
dq_negative_counts = _check("dq_negative_counts")
dq_date_year_mismatch = _check("dq_date_year_mismatch")
dq_open_access_conflict = _check("dq_open_access_conflict")
dq_invalid_percentile = _check("dq_invalid_percentile")
dq_author_count_mismatch = _check("dq_author_count_mismatch")
dq_duplicate_dois = _check("dq_duplicate_dois")
dq_suspicious_citations = _check("dq_suspicious_citations")
dq_recently_updated_retracted = _check("dq_recently_updated_retracted")
dq_orphan_links = _check("dq_orphan_links")
dq_missing_first_author = _check("dq_missing_first_author")
dq_future_dated = _check("dq_future_dated")
dq_ingested_before_created = _check("dq_ingested_before_created")


def run_quality_suite(spark, root):
    """The sixteen checks with category, pass flag and failure count; failing samples are written."""
    t = _t(spark, root)
    results = Q.run_quality_suite(t.papers, t.paper_authors, Q.DEFAULT_CONFIG)
    Q.sample_quality_failures(t.papers, t.paper_authors, Q.DEFAULT_CONFIG).write.json(run_folder(spark, "quality-samples"))
    return results


def sample_quality_failures(spark, root):
    """The first ten failing records of each failed check, in the order that puts the telling ones first."""
    t = _t(spark, root)
    return Q.sample_quality_failures(t.papers, t.paper_authors, Q.DEFAULT_CONFIG)


def quality_report(spark, root):
    """The check suite summarised per category and overall, with the publishing verdict."""
    t = _t(spark, root)
    return Q.quality_report(Q.run_quality_suite(t.papers, t.paper_authors, Q.DEFAULT_CONFIG))


# --- publishing and exchange ----------------------------------------------------------------------

def publish_tables(spark, root):
    """Publish the three tables with defaults into a new snapshot, register the views, list the objects."""
    t = _t(spark, root)
    folder = run_folder(spark, "published")
    version = publish.publish_tables({"papers": t.papers, "authors": t.authors, "paper_authors": t.paper_authors},
                                     folder, reset=False)
    snap = publish.read_snapshot(spark, folder, version)
    objects = {
        "papers": ("table", snap["papers"]),
        "authors": ("table", snap["authors"]),
        "paper_authors": ("table", snap["paper_authors"]),
        "first_authors": ("view", AU.first_authors(snap["paper_authors"], snap["authors"])),
        "corresponding_authors": ("view", AU.corresponding_authors(snap["paper_authors"], snap["authors"])),
        "author_productivity": ("view", AU.author_productivity(snap["authors"])),
    }
    parts = []
    for name, (kind, df) in objects.items():
        if kind == "view":
            df.createOrReplaceTempView(name)
        parts.append(df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("name"), F.lit(kind).alias("kind"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def database_roundtrip(spark, root):
    """The stored tables written to a private in-memory database and read back in parallel."""
    t = _t(spark, root)
    url = database.embedded_url()
    database.write_table(t.papers, url, "papers", ["paper_id"])
    database.write_table(t.authors, url, "authors", ["author_id"])
    database.write_table(t.paper_authors, url, "paper_authors", ["paper_id", "author_id"])
    back = database.read_table(spark, url, "papers")
    return back.select("paper_id", "title", "publication_date", F.col("cited_by_count").cast("int"), "fwci",
                       "keywords_json", "updated_date")


def relevance_threshold_scan(spark, root):
    """Parameterised SQL: papers whose stored relevance score exceeds a bound."""
    return sql.relevance_threshold_scan(_t(spark, root).papers, 0.4)


# --- history, institutions and standing ------------------------------------------------

def restore_abstracts(spark, root):
    """The readable abstract of every paper, restored from its word index."""
    return AB.restore_abstracts(_t(spark, root).works)


def build_institutions(spark, root):
    """Institutions with their papers, authors and citations, written as a table."""
    return stored(IN.build_institutions(_t(spark, root).works), "institutions")


def affiliation_history(spark, root):
    """Where each author worked over time, as periods, written as a table."""
    return stored(AF.affiliation_history(_t(spark, root).works), "affiliations")


def collaboration_scores(spark, root):
    """Every author's standing in the network of co-authors."""
    return CO.collaboration_scores(spark, _t(spark, root).paper_authors, run_folder(spark, "standing"))


def citation_history(spark, root):
    """Each paper's citations over time, kept from the landed records as a stream."""
    from ..streaming import citation_history as history

    folder = run_folder(spark, "citations")
    store = history.history_store(spark, f"{folder}/state")
    history.start(spark, store, f"{root.rstrip('/')}/works.parquet", f"{folder}/checkpoint").awaitTermination()
    return history.read_history(store)
