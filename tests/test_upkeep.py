"""Upkeep of the store on small made-up tables: status, salaries, history, aliases and the daily run."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from jobforge import schema as S
from jobforge.operators.store import JobStore
from jobforge.plans import board_a
from jobforge.plans.store_reports import company_aliases

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def jobs_of(spark, rows):
    """Store rows with the given fields; the others are filled alike."""
    base = {c: "" for c in S.JOBS_COLUMNS} | {"salary_min": Decimal(0), "salary_max": Decimal(0), "salary_avg": Decimal(0),
                                             "crawl_date": DAY, "created_at": DAY, "updated_at": DAY, "status": "active"}
    filled = [base | {"id": i, "job_url": f"https://jobs.example/{i}"} | r for i, r in enumerate(rows, 1)]
    return spark.createDataFrame([tuple(r[c] for c in S.JOBS_COLUMNS) for r in filled], S.JOBS)


def test_history_keeps_every_version(spark):
    def posting(seq, title, url="https://jobs.example/a", skills=("x",)):
        row = {c: "" for c in board_a.DETAILS} | {"title": title, "skills": list(skills), "salary_min": Decimal(0),
                                                 "salary_max": Decimal(0), "salary_avg": Decimal(0)}
        return (url, DAY + dt.timedelta(hours=seq), seq, 0, *[row[c] for c in board_a.DETAILS])
    types = {"skills": "array<string>"} | {c: "decimal(10,2)" for c in ("salary_min", "salary_max", "salary_avg")}
    schema = "job_url string, captured_at timestamp, seq long, ord int, " + ", ".join(
        f"{c} {types.get(c, 'string')}" for c in board_a.DETAILS)
    rows = [posting(4, "A"), posting(1, "A"), posting(2, "A", "https://JOBS.example/A "), posting(3, "B", skills="xy")]
    got = board_a.versions_of(spark.createDataFrame(rows, schema)).orderBy("version").collect()
    assert [(r["version"], r["title"], r["seen"], r["changed"]) for r in got] == [
        (1, "A", 2, []), (2, "B", 1, ["skills", "title"]), (3, "A", 1, ["skills", "title"])]
    assert [r["valid_to"] for r in got] == [got[1]["valid_from"], got[2]["valid_from"], None]


def test_company_spellings(spark, tmp_path):
    names = ["Ａcme 有限公司", "Acme", "Acme", "有限公司", "股份有限公司", "Solo", "Acme　Co.,Ltd.", None]
    jobs = jobs_of(spark, [{"company": n} for n in names])
    jobs.write.parquet(str(tmp_path / "jobs.parquet"))
    jobs.limit(0).write.parquet(str(tmp_path / "jobs_archive.parquet"))
    got = {r["company"]: (r["merged_into"], r["postings"]) for r in company_aliases(spark, str(tmp_path)).collect()}
    assert got == {"Ａcme 有限公司": ("Acme", 1), "Acme": ("Acme", 2), "Acme　Co.,Ltd.": ("Acme", 1)}


def test_setting_columns_rewrites_only_touched_buckets(spark, tmp_path):
    store = JobStore(spark, str(tmp_path / "store"))
    store.publish(jobs_of(spark, [{} for _ in range(200)]))
    before = store.log.manifest(1)["buckets"]
    change = store.current().filter("id = 7").select("id", "job_url", F.lit("inactive").alias("status"))
    after = store.set_columns(change, ["status"])
    moved = [b for b, folder in store.log.manifest(2)["buckets"].items() if folder != before[b]]
    assert len(moved) == 1 and len(before) > 10
    assert after.count() == 200
    assert [r["id"] for r in after.filter("status = 'inactive'").collect()] == [7]
