"""Reports on crawls that have ended, from a stream of captured events that may run for ever.

A crawl is a stretch of events of one run without a pause of ``PAUSE`` or more.
Each run has its open crawls in Spark's own state: their counts, and what they
have counted, in maps that the state store keeps on disk, so a crawl may be
larger than memory.  Once the watermark shows that no event can continue a
crawl, its report leaves and its state is freed.  Events behind the watermark
change no report and go to a side table.

A run's events meet in one task, as narrow rows without their bodies.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from jobforge.config import work_dir
from jobforge.functions.jsonfields import child, parse_object
from jobforge.functions.urls import job_url_a
from jobforge.operators.cards import card_lists
from jobforge.operators.fence import fence
from jobforge.sources import captures as C
from jobforge.streaming.jobs import _captures, _create, _run

MAX_DELAY = "24 hours"
PAUSE = 12 * 3600 * 1_000_000  # microseconds
COUNTED = ["events", "pages", "postings"]
CRAWL = "started long, ended long, events long, pages long, postings long"
# kind: a crawl that is 'closed' or still 'open', or a 'late' event with its seq.
OUTPUT = f"kind string, run_id string, {CRAWL}, seq long"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class CrawlTracker(StatefulProcessor):
    """Open crawls of one run: ``crawls`` by number, and in ``seen`` what each has counted."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.crawls = handle.getMapState("crawls", "number long", CRAWL)
        self.seen = handle.getMapState("seen", "number long, what int, value string", "counted boolean")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs() * 1000
        crawls = self._load()
        for part in rows:
            late = part[part["at"] < watermark]
            if len(late):
                events = late.drop_duplicates("seq")
                yield self._output(key, "late", [(at, at, 1, 0, 0, seq) for at, seq in zip(events["at"], events["seq"])])
            self._take(crawls, part[part["at"] >= watermark].sort_values("at"))
        for number, crawl in crawls.items():
            self.crawls.updateValue((number,), tuple(crawl))
            self.handle.registerTimer(self._end_of_wait(crawl))
        yield self._open(key, crawls)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs()
        crawls = self._load()
        ended = {n: crawls.pop(n) for n in list(crawls) if self._end_of_wait(crawls[n]) <= watermark}
        if ended:
            for number in ended if crawls else ():
                self._forget(number)
            if not crawls:
                self.seen.clear()
                self.crawls.clear()
            yield self._output(key, "closed", [(*c, None) for c in ended.values()])
            yield self._open(key, crawls)

    @staticmethod
    def _end_of_wait(crawl: list[int]) -> int:
        """The watermark, in milliseconds, from which on no event can continue the crawl."""
        return -(-(crawl[1] + PAUSE) // 1000)

    def _load(self) -> dict[int, list[int]]:
        return {number: list(crawl) for (number,), crawl in self.crawls.iterator()}

    def _take(self, crawls: dict[int, list[int]], events: pd.DataFrame) -> None:
        """Count events, given in order of time."""
        stretch = (events["at"].diff() >= PAUSE).cumsum()
        for _, at in events["at"].groupby(stretch):
            self._extend(crawls, int(at.iloc[0]), int(at.iloc[-1]))
        for number, (first, last, *_) in list(crawls.items()):
            own = events[events["at"].between(first, last)]
            for what, column in enumerate(("seq", "page_no", "job_url")):
                for value in own[column].dropna().unique():
                    self._count(crawls, number, what, str(value))

    def _extend(self, crawls: dict[int, list[int]], first: int, last: int) -> None:
        """Make room for a stretch of events: in a new crawl, or in all that it touches, which become one."""
        near = [n for n, c in crawls.items() if c[0] - PAUSE < last and first < c[1] + PAUSE]
        if not near:
            crawls[max(crawls, default=0) + 1] = [first, last, 0, 0, 0]
            return
        number, *others = sorted(near, key=lambda n: -crawls[n][2])
        for other in others:
            for _, what, value in self._seen_by(other):
                self._count(crawls, number, what, value)
            self._forget(other)
        merged = [crawls[n] for n in near]
        crawls[number][:2] = [min(first, *(c[0] for c in merged)), max(last, *(c[1] for c in merged))]
        for other in others:
            del crawls[other]

    def _count(self, crawls: dict[int, list[int]], number: int, what: int, value: str) -> None:
        if not self.seen.containsKey((number, what, value)):
            self.seen.updateValue((number, what, value), (True,))
            crawls[number][2 + what] += 1

    def _seen_by(self, number: int) -> Iterator[tuple]:
        return (k for k in self.seen.keys() if k[0] == number)

    def _forget(self, number: int) -> None:
        for k in self._seen_by(number):
            self.seen.removeKey(tuple(k))
        if self.crawls.containsKey((number,)):
            self.crawls.removeKey((number,))

    def _open(self, key, crawls: dict[int, list[int]]) -> pd.DataFrame:
        return self._output(key, "open", [(*c, None) for c in crawls.values()])

    @staticmethod
    def _output(key, kind: str, rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["started", "ended", *COUNTED, "seq"]).astype("Int64")
        out.insert(0, "run_id", key[0])
        out.insert(0, "kind", kind)
        return out


def sightings(events: DataFrame) -> DataFrame:
    """(run_id, at, seq, page_no, job_url): a row per posting that an event shows, or one without a URL."""
    keep = ["run_id", "page_no", "seq", "at"]
    # The time goes on as a number: Spark drops late rows only where it sees a time with a watermark.
    bodies = events.select("run_id", "page_no", "seq", F.unix_micros("captured_at").alias("at"),
                           F.when(C.is_api_response(), C.decoded_text(F.col("body"), F.col("is_base64"))).alias("text"))
    texts = bodies.withColumn("text", F.when(C.is_one_json_value(F.col("text")), F.col("text")))
    cards = card_lists(texts, keep).select(*keep, F.explode_outer("items").alias("card"))
    jobs = fence(cards.select(*keep, child(parse_object(F.col("card.text")), "job").alias("job")))
    return jobs.select(*keep, job_url_a(F.col("job")).alias("job_url")).withColumn(
        "job_url", F.when(F.col("job_url") != "", F.col("job_url"))).withColumn("page_no", F.col("page_no").cast("string"))


def follow_crawls(spark: SparkSession, tables_dir: str, captures: str | None = None, root: str | None = None,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Take in every captured file not yet processed; all output so far, with the ``batch`` it came from.

    A micro-batch that runs again writes equal rows, which readers fold.
    """
    root = root or work_dir(spark, "crawl-reports")
    table = f"{root}/output"
    events = _captures(spark, tables_dir, captures, files_per_trigger).withWatermark("captured_at", MAX_DELAY)
    _create(spark, table, f"{OUTPUT}, batch long")
    changes = sightings(events).groupBy("run_id").transformWithStateInPandas(
        statefulProcessor=CrawlTracker(), outputStructType=OUTPUT, outputMode="Update", timeMode="EventTime")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        _run(changes, lambda rows, batch: rows.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(table),
             f"{root}/checkpoint")
    finally:
        spark.conf.set(STATE_STORE, before)
    return spark.read.schema(f"{OUTPUT}, batch long").parquet(table)


def crawl_reports(output: DataFrame) -> DataFrame:
    """One row per crawl: every closed one, and those that were open when their run was last heard of."""
    closed = output.filter("kind = 'closed'").drop("batch").distinct()
    last = output.filter("kind <> 'late'").withColumn("last", F.max("batch").over(Window.partitionBy("run_id")))
    still_open = (last.filter("kind = 'open' and batch = last").drop("batch", "last").distinct()
                  .join(closed, ["run_id", "started"], "left_anti"))
    return closed.unionByName(still_open).select(
        "run_id", F.timestamp_micros("started").alias("started"), F.timestamp_micros("ended").alias("ended"), *COUNTED)


def late_events(output: DataFrame) -> DataFrame:
    """Events that came too late to be counted: (run_id, seq, captured_at)."""
    return output.filter("kind = 'late'").select("run_id", "seq", F.timestamp_micros("started").alias("captured_at")).distinct()


def stream_run_reports(spark: SparkSession, tables_dir: str, **stream) -> DataFrame:
    """Streaming report of every crawl: its time, events, pages and distinct postings."""
    return crawl_reports(follow_crawls(spark, tables_dir, **stream))
