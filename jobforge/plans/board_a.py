"""Board A: search-API captures -> cards -> posting records -> store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobforge import schema as S
from jobforge.config import store_dir, work_dir
from jobforge.functions.jsonfields import clean_text, field, pick_first, raw_text
from jobforge.functions.skills import SEPARATORS_A, skills_json, split_skills
from jobforge.functions.urls import job_url_a
from jobforge.functions.salary import parse_salary
from jobforge.operators.cards import POSTINGS_A_COLUMNS, explode_cards, posting_urls_a, project_postings_a, with_card_objects
from jobforge.operators.dedupe import first_per_key
from jobforge.operators.store import JobStore, batch_winners, merge_postings, new_key_ids, upsert, url_key
from jobforge.sources import captures as C
from jobforge.sources.tables import Tables

# Board A batch order for last-wins per store key.
A_BATCH_ORDER = ["captured_at", "seq", "ord"]
# Run-wide first-wins order.
A_RUN_ORDER = ["page_no", "seq", "ord"]


def cards_of(t: Tables) -> DataFrame:
    return explode_cards(C.decode_bodies(C.api_responses(t.captures)))


def postings_of(t: Tables) -> DataFrame:
    """All board A posting records (no dedupe) with their batch-order columns."""
    return project_postings_a(cards_of(t))


def urls_of(t: Tables) -> DataFrame:
    """Where and when each board A posting URL was captured, for jobs that need no other field."""
    return posting_urls_a(cards_of(t))


def run_kept(postings: DataFrame) -> DataFrame:
    """The first posting per (run_id, exact job_url) in page order, with its count ``n``."""
    return first_per_key(postings, ["run_id", "job_url"], A_RUN_ORDER, count_col="n")


def api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board A search-API responses of the event log."""
    return C.api_responses(Tables(spark, tables_dir).captures).select("run_id", "page_no", "seq", "url")


def decode_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded response bodies; ``parsed`` false marks the quarantine."""
    t = Tables(spark, tables_dir)
    both = C.api_responses(t.captures).unionByName(C.relevant_responses(t.captures)).dropDuplicates(["seq"])
    return C.decode_bodies(both).select("seq", "text", "parsed")


def api_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per job card of every decodable search response, in list order."""
    return cards_of(Tables(spark, tables_dir))


def clean_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned text of the title/jobName/dq/city fields of each card's job object."""
    cards = with_card_objects(cards_of(Tables(spark, tables_dir)))
    names = ["title", "jobName", "dq", "city"]
    entries = F.array(*[F.struct(F.lit(n).alias("field"), field(F.col("j"), n).alias("v")) for n in names])
    return (cards.select("seq", "ord", F.explode(entries).alias("e"))
            .filter(F.col("e.v").isNotNull())
            .select("seq", "ord", F.col("e.field").alias("field"), clean_text(F.col("e.v")).alias("cleaned")))


def pick_first_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which location key each card uses, and its raw value."""
    cards = with_card_objects(cards_of(Tables(spark, tables_dir)))
    v = cards.select("seq", "ord", pick_first(F.col("j"), S.A_JOB_KEYS["location"]).alias("v"))
    return v.select("seq", "ord", F.col("v.key").alias("picked_key"), raw_text(F.col("v")).alias("location_raw"))


def job_url_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting URL of each card, from link fields or the posting id."""
    cards = with_card_objects(cards_of(Tables(spark, tables_dir)))
    return cards.select("seq", "ord", job_url_a(F.col("j")).alias("job_url"))


def skills_split_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised skill list of each card."""
    cards = with_card_objects(cards_of(Tables(spark, tables_dir)))
    v = cards.select("seq", "ord", pick_first(F.col("j"), S.A_SKILL_KEYS).alias("v"))
    return v.select("seq", "ord", split_skills(F.col("v"), SEPARATORS_A).alias("skills"))


def salary_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed monthly salary of each distinct salary text of the cards."""
    texts = postings_of(Tables(spark, tables_dir)).select("salary").distinct()
    p = parse_salary(F.col("salary"))
    return texts.select("salary", p["min"].alias("salary_min"), p["max"].alias("salary_max"),
                        p["avg"].alias("salary_avg"))


def postings_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posting record of every card with a posting URL."""
    return postings_of(Tables(spark, tables_dir)).select(*POSTINGS_A_COLUMNS)


def dedupe_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First posting per exact URL within each run."""
    return run_kept_keys(Tables(spark, tables_dir)).select("run_id", "job_url", "page_no", "seq", "ord", "n")


def distinct_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each posting's skills without repeats, first occurrences kept."""
    p = postings_of(Tables(spark, tables_dir))
    d = F.array_distinct(F.col("skills"))
    return p.select("seq", "ord", d.alias("skills"),
                    (F.size("skills") - F.size(d)).cast("int").alias("n_removed"))


def skills_json_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored JSON text of each posting's skill list."""
    p = postings_of(Tables(spark, tables_dir))
    return p.select("seq", "ord", skills_json(F.col("skills")).alias("skills_text"))


def new_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured posting URL keys not yet in the store, with counts and first crawl time."""
    t = Tables(spark, tables_dir)
    p = urls_of(t).withColumn("url_key", url_key(F.col("job_url")))
    stored = t.jobs.select(url_key(F.col("job_url")).alias("url_key"))
    return (p.groupBy("url_key").agg(F.count(F.lit(1)).alias("n"), F.min("crawl_date").alias("first_seen"))
            .join(stored, "url_key", "left_anti"))


def hot_postings(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` posting keys captured by the most crawl runs."""
    p = urls_of(Tables(spark, tables_dir))
    per_key = (p.withColumn("url_key", url_key(F.col("job_url")))
               .groupBy("url_key").agg(F.count_distinct("run_id").alias("runs"), F.count(F.lit(1)).alias("cards")))
    ranked = per_key.orderBy(F.desc("runs"), F.desc("cards"), F.asc("url_key")).limit(top)
    w = Window.orderBy(F.desc("runs"), F.desc("cards"), F.asc("url_key"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "url_key", "runs", "cards")


def url_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store keys spelled in several ways (case, trailing spaces) by store and captures."""
    t = Tables(spark, tables_dir)
    stored = t.jobs.select("job_url", F.lit(True).alias("stored"))
    captured = urls_of(t).select("job_url", F.lit(False).alias("stored"))
    spell = stored.unionByName(captured).withColumn("url_key", url_key(F.col("job_url")))
    return (spell.groupBy("url_key")
            .agg(F.array_sort(F.collect_set("job_url")).alias("spellings"), F.max("stored").alias("in_store"))
            .filter(F.size("spellings") >= 2))


def jobs_assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh ids for captured posting keys the store does not hold yet."""
    t = Tables(spark, tables_dir)
    keys = urls_of(t).select(url_key(F.col("job_url")).alias("url_key"))
    return new_key_ids(t.jobs, keys).select("url_key", "id", F.lit("active").alias("status"))


def jobs_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all captured board A postings into a new store version."""
    t = Tables(spark, tables_dir)
    store = JobStore(spark, work_dir(spark, "jobs-store"), seed=t.jobs)
    return upsert(store, postings_of(t), A_BATCH_ORDER)


def run_deduped_postings(t: Tables) -> DataFrame:
    """Board A postings reduced to the first occurrence of each exact URL per run.

    One aggregate carries the whole row, so the extraction runs once and is
    combined map-side before the shuffle.
    """
    p = postings_of(t)
    return first_per_key(p, ["run_id", "job_url"], A_RUN_ORDER).select(*p.columns)


def run_kept_keys(t: Tables) -> DataFrame:
    """(run_id, job_url, page_no, seq, ord, n) of the postings kept by the run dedupe, without their payload."""
    return run_kept(urls_of(t).select("run_id", "job_url", *A_RUN_ORDER))


def ingest(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Batch ingest of board A captures: (new jobs snapshot, page counts).

    The deduplicated postings are checkpointed to shared storage: id
    allocation, the merge and the page counts all read them, and a lost
    executor then recomputes from the checkpoint, not from the raw captures.
    """
    t = Tables(spark, tables_dir)
    store = JobStore(spark, store_root or store_dir(spark), seed=t.jobs)
    kept = run_deduped_postings(t).checkpoint(eager=True)
    snapshot = upsert(store, kept, A_BATCH_ORDER)
    from jobforge.plans.quality import page_counts_a
    bad = C.decode_bodies(C.api_responses(t.captures)).filter(~F.col("parsed"))
    store.write_report("quarantine", bad.select("run_id", "page_no", "seq", "url", "body", "is_base64"))
    return snapshot, store.write_report("page_counts", page_counts_a(t, kept))


def ingest_source_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured board A responses to a new jobs snapshot (run dedupe, then upsert)."""
    snapshot, _ = ingest(spark, tables_dir)
    return snapshot


def contract_check(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check postings against the store's column limits; write accepted and quarantined rows."""
    t = Tables(spark, tables_dir)
    p = postings_of(t)
    reasons = []
    for cols, limit in S.TEXT_LIMITS:
        for c in cols:
            reasons.append(F.when(F.length(F.col(c)) > limit, F.lit(c)))
    reasons.append(F.when(F.col("job_url") == "", F.lit("job_url")))
    for c, part in (("salary_min", "min"), ("salary_max", "max"), ("salary_avg", "avg")):
        reasons.append(F.when(F.abs(F.col(f"salary_exact.{part}")) >= F.lit(10 ** 8), F.lit(c)))
    checked = p.withColumn("reasons", F.array_sort(F.array_distinct(F.filter(F.array(*reasons), lambda x: x.isNotNull()))))
    checked = checked.withColumn("accepted", F.size("reasons") == 0).checkpoint(eager=True)
    out = out_dir or work_dir(spark, "contract-check")
    checked.filter("accepted").select(*POSTINGS_A_COLUMNS).write.mode("errorifexists").parquet(os.path.join(out, "accepted"))
    checked.filter(~F.col("accepted")).select(*POSTINGS_A_COLUMNS, "reasons").write.mode("errorifexists").parquet(
        os.path.join(out, "quarantine"))
    return checked.select("seq", "ord", "accepted", "reasons")


def export_distinct(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run-deduped postings without fully identical rows, written as CSV and Parquet."""
    t = Tables(spark, tables_dir)
    rows = (run_deduped_postings(t).withColumn("skills", skills_json(F.col("skills")))
            .select(*S.POSTING_COLUMNS).dropDuplicates())
    out = out_dir or work_dir(spark, "export")
    rows.write.mode("errorifexists").option("header", True).csv(os.path.join(out, "csv"))
    rows.write.mode("errorifexists").parquet(os.path.join(out, "parquet"))
    return spark.read.schema(rows.schema).parquet(os.path.join(out, "parquet"))


def posting_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stored fields the captured batch would change, per store key in both."""
    t = Tables(spark, tables_dir)
    b = batch_winners(postings_of(t), A_BATCH_ORDER)
    s = t.jobs.withColumn("url_key", url_key(F.col("job_url")))
    joined = s.alias("s").join(b.alias("b"), "url_key")
    compared = [c for c in S.POSTING_COLUMNS if c not in ("job_url", "crawl_date")]
    from jobforge.functions.jsonfields import parse_array
    changes = []
    for c in compared:
        if c == "skills":
            stored = F.from_json(F.col("s.skills"), "array<string>")
            is_arr = F.col("s.skills").isNotNull() & parse_array(F.col("s.skills")).isNotNull()
            same = is_arr & F.coalesce(stored == F.from_json(F.col("b.skills"), "array<string>"), F.lit(False))
            changes.append(F.when(~same, F.lit(c)))
        else:
            changes.append(F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)))
    return joined.select("url_key", F.array_sort(F.filter(F.array(*changes), lambda x: x.isNotNull())).alias("changed"))


# What a version of a posting consists of.
DETAILS = ["title", "company", "salary", "salary_min", "salary_max", "salary_avg", "location", "experience",
           "education", "industry", "job_type", "company_nature", "company_size", "skills", "company_logo"]


def versions_of(postings: DataFrame) -> DataFrame:
    """Every stretch of captures in which a posting's details stayed the same, per store key.

    ``changed`` names the details that differ from the version before.  One
    shuffle on the key serves both windows and the grouping between them.
    """
    p = postings.select(url_key(F.col("job_url")).alias("url_key"), *A_BATCH_ORDER, F.struct(*DETAILS).alias("now"))
    in_order = Window.partitionBy("url_key").orderBy(*A_BATCH_ORDER)
    p = p.withColumn("before", F.lag("now").over(in_order))
    differing = F.array(*[F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in sorted(DETAILS)])
    p = p.withColumn("changed", F.when(F.col("before").isNull(), F.array().cast("array<string>"))
                     .otherwise(F.array_compact(differing)))
    starts = F.col("before").isNull() | (F.size("changed") > 0)
    p = p.withColumn("changed", F.when(starts, F.col("changed"))).drop("before")
    p = p.withColumn("version", F.count("changed").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    v = p.groupBy("url_key", "version").agg(
        F.min("captured_at").alias("valid_from"), F.count(F.lit(1)).alias("seen"), F.max("changed").alias("changed"),
        F.first("now").alias("now"))
    until = F.lead("valid_from").over(Window.partitionBy("url_key").orderBy("version"))
    return v.select("url_key", "version", "valid_from", until.alias("valid_to"), "seen", "changed",
                    *[F.col(f"now.{c}").alias(c) for c in DETAILS])


def posting_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of each captured board A posting, which the store overwrites, with the time each was valid."""
    return versions_of(postings_of(Tables(spark, tables_dir)))


# Equivalent SQL (DuckDB dialect) over ``captures``: the board A search-API responses.
API_RESPONSES_SQL = f"""
SELECT DISTINCT run_id, page_no, seq, url FROM captures
WHERE method = '{S.RESPONSE_METHOD}' AND contains(url, '{S.A_SEARCH_API}')
  AND request_id IS NOT NULL AND request_id <> ''
"""
