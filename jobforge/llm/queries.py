"""Reports of the corpus operators over a folder of tables.

Each takes ``(spark, tables_dir)``, runs its operator over whole tables and
gives one row per document or page.  Kept texts are told by their SHA-256, so
that a report stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforge.llm import contamination, lines, mixing, quality, simhash, substrings, suffixes, toxicity, url_rules

# Tokens that the training mixture should have from each domain.
TARGETS = {"clean": 0.95, "poor": 0.04, "toxic": 0.01}

URL_RULES = [  # host, path, verdict
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left after removing windows of 20 words that an earlier place has."""
    done = substrings.drop_repeated_windows(_documents(spark, tables_dir), window=20)
    return done.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "spans")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document; links are at most 3 of 64 bits apart."""
    found = simhash.near_duplicates(_documents(spark, tables_dir), shingle=3, distance=3)
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of ten words of a benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = contamination.find_items(_documents(spark, tables_dir), benchmark, window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "places",
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, compression ratio and verdict of every document, by the ratios of those labelled clean."""
    documents = _documents(spark, tables_dir)
    bands, chunk_band = quality.fit_bands(documents, clean_documents(spark, tables_dir))
    return quality.judge(documents, bands=bands, chunk_band=chunk_band).drop("text")


def string_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes left after removing every string of 400 bytes that occurs twice, all copies alike."""
    done = suffixes.drop_repeated_strings(_documents(spark, tables_dir), length=400, keep_first=False)
    return done.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines left after dropping those that three documents or more share, but for the last such document."""
    done = lines.drop_shared_lines(_documents(spark, tables_dir), min_chars=20, min_docs=3)
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def labelled_domains(labels: DataFrame) -> DataFrame:
    """Domain of each judged document; one without a judgement has none."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain"))


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents labelled clean."""
    return labelled_domains(spark.read.parquet(f"{tables_dir}/labels.parquet")).where("domain = 'clean'").select("doc_id")


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to take each document so that the domains' tokens meet their targets."""
    documents = _documents(spark, tables_dir)
    model = mixing.fit_domains(documents, labelled_domains(spark.read.parquet(f"{tables_dir}/labels.parquet")))
    scored = mixing.score_domains(documents, model).drop("text")
    return mixing.with_copies(mixing.fit_rates(scored, model.domains, TARGETS))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule that decides on each page's URL, and its verdict."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.apply_rules(pages, rules).drop("url")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic; a quarter of all, told by their ids, is kept from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    documents = _documents(spark, tables_dir)
    scored = toxicity.score(documents, toxicity.fit(documents, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
