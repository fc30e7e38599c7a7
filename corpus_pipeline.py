"""A training corpus from raw documents: filter, deduplicate, decontaminate and mix.

``STAGES`` run in order, each over what the one before it kept, written as
Parquet in between.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforge.config import work_dir
from jobforge.llm import contamination, lines, mixing, quality, queries, simhash

BENCHMARK_WORDS = 5


def _packed(docs: DataFrame) -> DataFrame:
    """Id, text and the other columns in ``doc``, where no added column can replace one."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc"), "doc_id", "text")


def _unpacked(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with ``n_chars`` counted anew where it is there."""
    n_chars = F.coalesce(F.char_length("text"), F.lit(0)).cast("long")
    return result.select(
        *[(F.col(c) if c == "text" else n_chars if c == "n_chars" else F.col("doc").getField(c)).alias(c) for c in docs.columns]
    )


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    bands, chunk_band = quality.fit_bands(docs, queries.clean_documents(spark, tables_dir))
    return _unpacked(quality.judge(_packed(docs), bands=bands, chunk_band=chunk_band).where("kept"), docs)


def shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that three or more share but for the last of them."""
    return _unpacked(lines.drop_shared_lines(_packed(docs)), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document of the smallest id in each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which no passage of a benchmark item occurs; an item of a few words, such as "yes", tells nothing."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _unpacked(contamination.find_items(_packed(docs), benchmark, min_words=BENCHMARK_WORDS).where("n_hit = 0"), docs)


def mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the mixture takes, with ``copies``, how often, and the rate behind it."""
    labels = queries.labelled_domains(spark.read.parquet(f"{tables_dir}/labels.parquet"))
    model = mixing.fit_domains(docs, labels)
    rated = mixing.fit_rates(mixing.score_domains(docs, model), model.domains, queries.TARGETS)
    return mixing.with_copies(rated).where("copies > 0")


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", shared_lines),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("mixing to target weights", mixture),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the last one's rows."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
