"""Crawl reports, card keys, missing detail pages and the archive, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json
import time

import pytest

from jobforge import schema as S
from jobforge.operators.store import JobStore
from jobforge.plans import archive, frontier
from jobforge.streaming import crawl_reports as R
from tests.test_upkeep import DAY, jobs_of

HOUR = dt.timedelta(hours=1)
PAGE = "job_url string, captured_at timestamp, html string"


def event(run, seq, hours, page=0, urls=None, micros=0):
    """A made-up row of the event log; with ``urls``, a search response showing those postings."""
    at = DAY + hours * HOUR + dt.timedelta(microseconds=micros)
    body = None if urls is None else json.dumps({"data": {"data": {"jobCardList": [{"job": {"jobUrl": u}} for u in urls]}}})
    row = {"run_id": run, "source": S.BOARD_A, "page_no": page, "seq": seq, "captured_at": at, "method": S.RESPONSE_METHOD,
           "url": S.A_SEARCH_API, "request_id": "r", "body": body, "is_base64": False}
    return tuple(row.get(c) for c in S.CAPTURES.names)


def hours(moment):
    return (moment.replace(tzinfo=dt.timezone.utc) - DAY) / HOUR


@pytest.mark.parametrize("at_once", [True, False])
def test_each_crawl_is_reported_once(spark, tmp_path, at_once):
    files = [
        [event("x", 1, 0, 0, ["a", "b", "a"]), event("x", 1, 0, 0, ["a", "b", "a"]), event("x", 2, 12, 1, ["a"]),
         event("y", 3, 0), event("y", 4, 12, 0, ["", "c"], micros=-1), event("z", 5, 0, 0, ["d"]), event("z", 6, 20, 1, ["d", "e"])],
        [event("z", 7, 10, 1, ["e", "f"])],  # fills the pause between two crawls
        [event("x", 8, 60, 0, ["a"]), event("y", 9, 61)],
        [event("x", 10, 62, 0, ["b"]), event("y", 11, 61)],
    ]
    stream = {"captures": str(tmp_path / "in" / "*" / "*.parquet"), "root": str(tmp_path / "state"), "files_per_trigger": 1}
    for number, rows in enumerate([sum(files, [])] if at_once else files):
        spark.createDataFrame(rows, S.CAPTURES).coalesce(1).write.parquet(str(tmp_path / "in" / str(number)))
        time.sleep(1.1)
        if number != 1:  # stops and restarts, once with two files waiting
            output = R.follow_crawls(spark, "", **stream)
    got = sorted((r["run_id"], round(hours(r["started"]), 3), round(hours(r["ended"]), 3), *[r[c] for c in R.COUNTED])
                 for r in R.crawl_reports(output).collect())
    assert got == [("x", 0, 0, 1, 1, 2), ("x", 12, 12, 1, 1, 1), ("x", 60, 62, 2, 1, 2), ("y", 0, 12, 2, 1, 1), ("y", 61, 61, 2, 1, 0),
                   ("z", 0, 20, 3, 2, 3)]
    assert R.late_events(output).isEmpty()

    spark.createDataFrame([event("x", 12, 12, 5, ["new"]), event("w", 13, 70)], S.CAPTURES).coalesce(1).write.parquet(
        str(tmp_path / "in" / "late"))
    output = R.follow_crawls(spark, "", **stream)
    assert [(r["run_id"], r["seq"], hours(r["captured_at"])) for r in R.late_events(output).collect()] == [("x", 12, 12)]
    assert R.crawl_reports(output).count() == len(got) + 1
    assert output.filter("kind = 'closed'").count() == 4


def test_pages_to_fetch(spark):
    a = S.A_BACKFILL_PREFIX
    jobs = jobs_of(spark, [{"job_url": a + "1", "skills": "[]"}, {"job_url": a + "2", "skills": '["x"]'}, {"job_url": a + "3"},
                           {"job_url": a + "4"}, {"job_url": a + "5"}])
    records = spark.createDataFrame([("r1", []), ("r1", []), ("r2", ["x"]), ("", []), (a + "1", []), ("r3", [])],
                                    "job_url string, skills_list array<string>")
    pages = spark.createDataFrame(
        [("r1", DAY, "text"), ("r1", DAY + HOUR, ""), ("r1", DAY + HOUR, ""), (a + "3", DAY, "<p>该职位已下线</p>"),
         (a + "4", DAY, "<p>安全验证</p>"), (a + "5", DAY, None), (a + "5", DAY, "text"), ("r3", DAY, None)], PAGE)
    got = {r["job_url"]: (r["reasons"], r["tries"]) for r in frontier.missing_pages(records, jobs, pages).collect()}
    assert got == {"r1": (["record"], 2), a + "1": (["record", "store"], 0), a + "4": (["store"], 1), "r3": (["record"], 1)}


def test_closed_postings_end_in_the_archive_alone(spark, tmp_path):
    old, text = DAY - 40 * 24 * HOUR, "Builds and runs services for payments."
    jobs = jobs_of(spark, [{}, {"crawl_date": old, "created_at": None, "title": "moved"}, {"crawl_date": old, "title": "again"},
                           {"crawl_date": None, "created_at": None, "status": "inactive"}, {"crawl_date": old}])
    pages = spark.createDataFrame(
        [("https://JOBS.example/2 ", DAY, f'<div class="job-detail">{text}</div>'), ("https://jobs.example/2", DAY - HOUR,
         '<div class="job-detail">An older text that is long enough.</div>'), ("https://jobs.example/2", DAY + HOUR, "<p>该职位已下线</p>")], PAGE)
    seed = jobs.filter("id = 3").selectExpr(*[c if c != "title" else "'kept' title" for c in S.JOBS_ARCHIVE.names if c != "description"])
    seed = seed.selectExpr("*", "'' description")
    store = JobStore(spark, str(tmp_path / "jobs"), seed=jobs)
    kept = archive.PostingArchive(spark, str(tmp_path / "archive"), seed)
    # A run that stops between its two writes.
    kept.add(archive.closed_postings(store.current(), pages).filter("id < 5"))
    for _ in range(2):
        rows = {r["id"]: r for r in archive.move_closed(store, kept, pages).collect()}
        assert {i: (r["title"], r["description"]) for i, r in rows.items()} == {2: ("moved", text), 3: ("kept", ""), 5: ("", None)}
        assert rows[2]["created_at"].replace(tzinfo=dt.timezone.utc) == old
        assert sorted(r["id"] for r in store.current().collect()) == [1, 4]
    assert kept.log.latest() == 2
    # The largest id has gone with its posting, and isn't given out again.
    assert store.log.manifest(store.current_version())["max_id"] == 5
