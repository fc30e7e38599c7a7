"""Token counts of flat token files, which hold documents one after the other and no index.

Each block of a file is searched for the end-of-document id on its own.
Documents go across blocks, so the blocks' totals are summed along the file
in two steps, over groups of blocks and then within each group; that tells
every block where it begins and which document is open there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobforge.config import checkpoint_dir

BLOCKS_PER_GROUP = 1024
# About how much of the files one task reads.
TASK_BYTES = 1 << 26


def file_at(path: str) -> tuple[FileSystem, str]:
    """The file system of a path as Spark names it, and the path in there."""
    return FileSystem.from_uri(quote(path, safe="/:@"))


def read_blocks(spark: SparkSession, path: str, block_bytes: int = 1 << 21) -> DataFrame:
    """``file``, ``block`` and ``tokens`` (bytes) of the token files at ``path``.

    ``block_bytes`` must be a multiple of the size of a token.  An empty file has one empty block.
    Files are listed without their content; then each task reads only its own byte ranges, so files
    can have any size.  The executors must reach ``path`` through a file system that Arrow knows.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    n_bytes = files.agg(F.sum("length")).first()[0] or 0
    n_tasks = max(spark.sparkContext.defaultParallelism, math.ceil(n_bytes / TASK_BYTES))
    last = F.greatest(F.lit(0), F.floor((F.col("length") - 1) / block_bytes)).cast("long")
    ranges = files.select(F.col("path").alias("file"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                system, name = file_at(batch["file"][i].as_py())
                with system.open_input_file(name) as file:
                    tokens = file.read_at(block_bytes, batch["block"][i].as_py() * block_bytes)
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, pa.array([tokens], pa.binary())], ["file", "block", "tokens"])

    return ranges.repartition(n_tasks, "file", "block").mapInArrow(read, "file string, block long, tokens binary")


def count_tokens(blocks: DataFrame, end_id: int, token_type: str = "<u2") -> DataFrame:
    """One row per document: ``file``, ``doc_no`` in it, ``start`` and ``n_tokens`` without the end id.

    ``blocks`` has ``file``, ``block`` (numbers that grow along the file;
    gaps don't matter) and ``tokens``, the block's bytes.  Two end ids in a
    row enclose an empty document, which counts.  What follows the last end id
    of a file is a document if there is anything.  Null or empty blocks hold
    nothing.  Repeated rows of one block are read once.
    """
    width = np.dtype(token_type).itemsize

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [np.frombuffer(t.as_py() or b"", np.uint8) for t in batch["tokens"]]
            tokens = [t[: len(t) // width * width].view(token_type) for t in tokens]
            ends = [np.flatnonzero(t == end_id) for t in tokens]
            yield pa.RecordBatch.from_arrays(
                [batch["file"], batch["block"], pa.array([len(t) for t in tokens], pa.int64()), pa.array(ends, pa.list_(pa.int64()))],
                ["file", "block", "size", "ends"],
            )

    checkpoint_dir(blocks.sparkSession)
    rows = blocks.select(F.coalesce(F.col("file").cast("string"), F.lit("")).alias("file"), F.col("block").cast("long").alias("block"), "tokens")
    found = rows.mapInArrow(search, "file string, block long, size long, ends array<long>").dropDuplicates(["file", "block"])
    found = found.withColumns(
        {"group": F.floor(F.col("block") / BLOCKS_PER_GROUP), "n_ends": F.size("ends").cast("long"), "last_end": F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1)}
    ).checkpoint()

    def scanned(frame: DataFrame, along: Window) -> DataFrame:
        """Tokens and end ids before each row, and the place behind the last of those end ids."""
        before = along.rowsBetween(Window.unboundedPreceding, -1)
        frame = frame.withColumn("begin", F.coalesce(F.sum("size").over(before), F.lit(0)))
        return frame.withColumns(
            {"docs": F.coalesce(F.sum("n_ends").over(before), F.lit(0)), "open": F.coalesce(F.max(F.col("begin") + F.col("last_end") + 1).over(before), F.lit(0))}
        )

    within = scanned(found, Window.partitionBy("file", "group").orderBy("block"))
    groups = within.groupBy("file", "group").agg(
        F.sum("size").alias("size"), F.sum("n_ends").alias("n_ends"), F.max(F.col("begin") + F.col("last_end")).alias("last_end")
    )
    along = scanned(groups, Window.partitionBy("file").orderBy("group"))
    before = along.select("file", "group", *[F.col(c).alias(f"group_{c}") for c in ("begin", "docs", "open")])
    begin = F.col("group_begin") + F.col("begin")
    # What is open is behind the last end id in this group, or else in those before it.
    opened = F.when(F.col("open") > 0, F.col("group_begin") + F.col("open")).otherwise(F.col("group_open"))
    ended = (
        within.where("n_ends > 0").join(before, ["file", "group"])
        .select("file", begin.alias("begin"), (F.col("group_docs") + F.col("docs")).alias("docs"), opened.alias("opened"), "ends")
        .select("file", "begin", "docs", "opened", "ends", F.posexplode("ends").alias("i", "end"))
        .select(
            "file", (F.col("docs") + F.col("i")).alias("doc_no"),
            F.when(F.col("i") == 0, F.col("opened")).otherwise(F.col("begin") + F.get("ends", F.col("i") - 1) + 1).alias("start"),
            (F.col("begin") + F.col("end")).alias("stop"),
        )
    )
    rest = along.groupBy("file").agg(
        F.sum("n_ends").alias("doc_no"), F.coalesce(F.max(F.col("begin") + F.col("last_end") + 1), F.lit(0)).alias("start"), F.sum("size").alias("stop")
    ).where("stop > start")
    return ended.unionByName(rest).select("file", F.col("doc_no").cast("long").alias("doc_no"), F.col("start").cast("long").alias("start"), (F.col("stop") - F.col("start")).cast("long").alias("n_tokens"))
