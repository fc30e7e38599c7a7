"""Search terms, dictionary files, detail pages and exports over a few rows that are made up here."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
from decimal import Decimal

import pytest

from jobforge import schema as S
from jobforge.operators.store import JobStore
from jobforge.plans import backfill, board_a, board_b, detail_reports, frontier

T0 = dt.datetime(2026, 3, 1, 8)
A = "https://www.board-a.example/job/"
B = "https://jobs.board-b.example/"
SENTENCE = "负责数据平台的设计、开发与长期维护工作"  # 19 characters, one too few for a description


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    def card(run, seq, title):
        job = {"job": {"title": title, "jobUrl": f"{A}1.shtml", "skills": ["x", "y"]}}
        body = json.dumps({"data": {"data": {"jobCardList": [job]}}})
        return (run, "board_a", 0, seq, T0, S.RESPONSE_METHOD, S.A_SEARCH_API, 200, "application/json", "q", body, False)

    state = json.dumps({"list": [{"positionURL": f"{B}1.htm", "name": "with tags", "skills": ["t"]},
                                 {"positionURL": f"{B}2.htm", "name": "without"}]})
    html = {
        "json": '<script>{"jobsummary" : "short", "positionDetail":"' + SENTENCE + '\\n做",}</script><p>职位描述' + SENTENCE,
        "label": f"<b>岗位职责</b>：<i>{SENTENCE}</i>\n  and&amp;more<p>职位描述",
        "blocks": f'<div class="x describe">{SENTENCE}A</div><p class="job-detail"><b>{SENTENCE}</b> longer one</p><div>{SENTENCE * 9}</div>',
        "tie": f'<div class="job-detail">{SENTENCE}2</div><div class="describe">{SENTENCE}1</div>',
        "intro": '<DD DATA-SELECTOR="job-intro-content" x="1">职位介绍<BR/>\n A &lt;b&gt; <i>c</i><br >&#x4f60;</DD> tail',
        "none": None,
    }
    details = [(f"{A}{name}", text, T0) for name, text in html.items()]
    details += [(f"{A}json", "<p>older</p>", T0 - dt.timedelta(days=1)), (f"{B}2.htm", html["blocks"], T0), (f"{B}1.htm", html["blocks"], T0)]
    base = {f.name: "" for f in S.JOBS} | {c: Decimal(0) for c in ("salary_min", "salary_max", "salary_avg")}
    base |= {c: T0 for c in ("crawl_date", "created_at", "updated_at")}
    jobs = [base | {"id": n, "job_url": f"{A}{name}"} for n, name in enumerate(["intro", "none", "unseen"])]
    terms = [
        ("board_a", "数据 dev", "https://a.example/zhaopin/?key=old&city=1&city=2&x=&currentPage=9#top", 2, 40),
        ("board_a", "", "https://a.example/s", 0, None),
        ("board_b", "k", "https://b.example/{page}/p7?n={page}", 2, None),
        ("board_b", "m", "https://b.example/sou/p12?x=1", 1, None),
        ("board_b", "n", "https://b.example/sou?a=b c&p=1", 1, 5),
    ]
    tables = {
        "captures": [card("r1", 1, "same"), card("r2", 2, "same"), card("r3", 3, "other")],
        "search_pages": [("r", "board_b", 1, "u", f"<script>window.__INITIAL_STATE__={state}</script>")],
        "detail_pages": details, "jobs": [tuple(r[f.name] for f in S.JOBS) for r in jobs], "search_terms": terms,
        "skill_files": [("java.json", bytearray(b'["p"]'))],
    }
    path = str(tmp_path_factory.mktemp("tables"))
    for name, rows in tables.items():
        spark.createDataFrame(rows, S.TABLE_SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return path


def pairs(frame, key, value):
    return {r[key]: r[value] for r in frame.collect()}


def test_search_urls(spark, folder):
    def first(page):
        return f"https://a.example/zhaopin/?key=%E6%95%B0%E6%8D%AE+dev&city=1&city=2&x=&currentPage={page}&pageSize=40#top"

    found = sorted((r["keyword"], r["page"], r["url"]) for r in frontier.search_frontier(spark, folder).collect())
    assert found == [
        ("k", 1, "https://b.example/1/p7?n=1"), ("k", 2, "https://b.example/2/p7?n=2"), ("m", 1, "https://b.example/sou/p1?x=1"),
        ("n", 1, "https://b.example/sou?a=b+c&p=1"), ("数据 dev", 0, first(0)), ("数据 dev", 1, first(1))]
    assert pairs(frontier.url_set_params(spark, folder), "keyword", "url") == {"数据 dev": first(2), "": "https://a.example/s?currentPage=0"}


def test_descriptions_of_detail_pages(spark, folder):
    found = pairs(detail_reports.html_description(spark, folder), "job_url", "description")
    assert found[f"{A}json"] == f"{SENTENCE}\n做" and found[f"{A}label"] == f"岗位职责 ： {SENTENCE} and&amp;more 职位描述"
    assert found[f"{A}none"] == found[f"{A}blocks"] == found[f"{A}intro"] == ""
    longest = pairs(detail_reports.longest_block(spark, folder), "job_url", "description")
    assert longest[f"{A}blocks"] == f"{SENTENCE} longer one" and longest[f"{A}tie"] == f"{SENTENCE}1"
    assert longest[f"{A}json"] == found[f"{A}json"] and longest[f"{A}none"] == ""
    intro = pairs(detail_reports.intro_text(spark, folder), "job_url", "intro")
    assert intro[f"{A}intro"] == "A <b> c\n你" and intro[f"{A}json"] is None


def test_records_without_tags_get_their_page_text(spark, folder):
    found = {r["ord"]: (r["enriched"], r["description"]) for r in board_b.detail_enrich(spark, folder).collect()}
    assert found == {2: (False, ""), 1: (True, f"{SENTENCE} longer one")}  # later siblings come first


def test_postings_of_both_boards(spark, folder):
    found = {r["rec_id"]: (r["source"], r["title"], r["skills"]) for r in board_b.postings_union(spark, folder).collect()}
    assert {k: v[:2] for k, v in found.items()} == {
        "a:1:0": ("board_a", "same"), "a:2:0": ("board_a", "same"), "a:3:0": ("board_a", "other"),
        "b:r:1:1": ("board_b", "without"), "b:r:1:2": ("board_b", "with tags")}
    assert found["a:1:0"][2] == '["x","y"]'


def test_export_has_no_row_twice(spark, folder, tmp_path):
    exported = board_a.export_distinct(spark, folder, str(tmp_path))
    assert sorted((r["title"], r["skills"]) for r in exported.collect()) == [("other", '["x","y"]'), ("same", '["x","y"]')]
    assert spark.read.option("header", True).csv(str(tmp_path / "csv")).count() == 2


def test_preview_counts_the_same_and_writes_nothing(spark, folder, tmp_path):
    root = str(tmp_path / "store")
    jobs, counts = backfill.run(spark, folder, preview=True, store_root=root)
    assert [tuple(r) for r in counts.collect()] == [("preview", 3, 1, 2, 0)]
    assert {r["skills"] for r in jobs.collect()} == {""} and not glob.glob(f"{root}/**/*.parquet", recursive=True)
    jobs, counts = backfill.run(spark, folder, store_root=root)
    assert [tuple(r) for r in counts.collect()] == [("apply", 3, 1, 2, 0)]
    assert pairs(jobs, "id", "skills") == {0: json.dumps(["A <b> c\n你"], ensure_ascii=False), 1: "", 2: ""}
    assert sorted(tuple(r) for r in backfill.backfill_summary(spark, folder).collect()) == [("apply", 3, 1, 2, 0), ("preview", 3, 1, 2, 0)]


def test_a_second_writer_builds_on_the_first(spark, folder, tmp_path):
    """Both start from version 0; the second finds its version taken when it is about to commit."""
    seed = spark.read.parquet(os.path.join(folder, "jobs.parquet"))
    first, second = (JobStore(spark, str(tmp_path / "store"), seed=seed) for _ in range(2))

    def batch(url):
        row = {c: "" for c in S.POSTING_COLUMNS} | {c: Decimal(0) for c in ("salary_min", "salary_max", "salary_avg")}
        return spark.createDataFrame([row | {"job_url": url, "skills": ["s"], "crawl_date": T0, "seq": 1}])

    claim, tried = second.log.claim, []

    def late_claim(version, manifest):
        if not tried:
            first.upsert(batch("u1"), ["seq"])
        tried.append(version)
        return claim(version, manifest)

    second.log.claim = late_claim
    found = second.upsert(batch("u2"), ["seq"])
    assert tried == [1, 2] and first.current_version() == 2
    rows = found.collect()
    assert {"u1", "u2"} <= {r["job_url"] for r in rows} and len({r["id"] for r in rows}) == len(rows) == 5
