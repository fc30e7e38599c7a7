"""Line deduplication: boilerplate lines that many documents share stay in one of them.

Lines are exploded and normalised, and only their hashes, document ids and
positions are shuffled; the texts move once, to be put together again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobforge.config import checkpoint_dir
from jobforge.llm.texts import WHITE_SPACE, numbered, unwrapped, with_row

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def shared_lines(rows: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """``key`` and ``drop``: the positions of each document's lines that a later document holds for it."""
    lines = (
        rows.select("key", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("pos", "line"))
        .withColumn("line", F.translate(F.btrim("line", F.lit(WHITE_SPACE)), UPPER, UPPER.lower()))
        .where(F.char_length("line") >= min_chars)
        # Two hashes with unlike seeds: 128 bits tell all lines of any corpus apart.
        .select("key", "pos", F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("g"))
    )
    checkpoint_dir(rows.sparkSession)
    common = (  # written out, so that Spark sees its size and can split a very common line in the join
        lines.groupBy("h", "g", "key").agg(F.lit(1).alias("one"))
        .groupBy("h", "g").agg(F.count("one").alias("n_docs"), F.max("key").alias("last"))
        .where(F.col("n_docs") >= min_docs).select("h", "g", "last").checkpoint()
    )
    return (
        lines.join(common, ["h", "g"]).where(F.col("key") < F.col("last"))
        .groupBy("key").agg(F.collect_list("pos").alias("drop"))
    )


def drop_shared_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Every input row with its text less shared lines, ``n_lines`` before and ``n_dropped``.

    Two lines are the same if they are equal without white space at both ends
    and with A-Z in lower case.  A line of ``min_chars`` code points or more
    in ``min_docs`` documents or more stays only in the one of the largest id,
    there as often as it stood.  A null or empty text is one empty line and
    comes back empty.  Rows without an id come last, and those with the same id
    in the order of their texts' hashes; each is a document of its own.
    """
    rows = numbered(docs, id_column, text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_lines, n_dropped = [], [], []
            for text, drop in zip(batch["text"], batch["drop"], strict=True):
                text = text.as_py() or ""
                lines, gone = text.split("\n"), set(drop.as_py() or ())
                gone = {i for i in gone if i < len(lines)}
                kept.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text)
                n_lines.append(len(lines))
                n_dropped.append(len(gone))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                ["row", "kept", "n_lines", "n_dropped"],
            )

    joined = rows.join(shared_lines(rows, min_chars, min_docs), "key", "left").select("row", "text", "drop")
    done = joined.mapInArrow(run, with_row(rows, "kept string, n_lines long, n_dropped long"))
    return unwrapped(done, docs, text_column, {text_column: F.col("kept"), "n_lines": F.col("n_lines"), "n_dropped": F.col("n_dropped")})
