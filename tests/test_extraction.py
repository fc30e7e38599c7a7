"""Queries of both boards over a small crawl that is made up here, with the rows it must give."""

from __future__ import annotations

import base64
import datetime as dt
import json
from decimal import Decimal

import pytest

from jobforge import schema as S
from jobforge.plans import backfill, board_a, board_b

T0 = dt.datetime(2026, 3, 1, 8, 0, 0, 500_000)
HOUR = dt.timedelta(hours=1)
A = "https://www.board-a.example/job/"
B = "https://jobs.board-b.example/"
LONG = "T" * 101

FIRST = [
    {"job": {"title": " 数据工程师　", "salary": "15-25K·14薪", "dq": "北京", "workYear": "3年", "eduLevel": "本科", "jobType": "全职",
             "jobUrl": f"{A}1.shtml", "skills": ["Java", {"label": "SQL"}, None, " Java "]},
     "comp": {"compName": "Acme", "industry": "IT", "compKind": "私营", "scale": "100人", "logo": "//x.example/l.png"}},
    {"job": {"jobName": "Tester", "salaryRange": "20-30万/年", "city": " ", "workPlace": "上海", "jobId": 7, "tagList": "a、b|a"},
     "comp": {"name": "Beta"}},
    {"job": {"title": "no link", "jobId": 0}, "comp": {}},
]
SECOND = [
    {"job": {"title": "Again", "jobUrl": f"{A}1.shtml"}, "comp": {}},
    {"job": {"title": LONG, "jobUrl": f"HTTPS{A[5:]}7.shtml ", "salary": "999999999K"}},
]
RESPONSE = {"data": {"list": [{"jobUrl": f"{B}2.htm", "name": "B2"}, {"job": {"jobUrl": f"{B}3.htm", "name": "B3"}}]}}
STATE_1 = {"list": [
    {"positionURL": f"{B}1.htm", "name": " A{1} ", "skills": ["x"]},
    {"positionURL": f"{B}1.htm", "name": "second", "jobSummary": "熟悉 Java 和 MySQL"},
    {"positionURL": "https://elsewhere.example/9", "name": "other"}]}
STATE_6 = {
    "a": {"jobUrl": f"{B}4.htm", "title": "T4", "salary": "8千-1.2万", "logo": "/l.png", "skills": "a;b"},
    "b": {"positionUrl": f"{B}1.htm", "name": "late"}}
CARDS = (f'<ul><li><a href="{B}5.htm">Engineer</a> 10k-20k <span>Engineer</span><span>Cmp</span> 上海 浦东'
         f'<li><a href="{B}6.htm">Other job</a> 北京<li><a href="{B}6.htm">Other job</a></ul>')


def cards(items):
    return json.dumps({"data": {"data": {"jobCardList": items}}}, ensure_ascii=False)


def state(value):
    return f"<script>window.__INITIAL_STATE__={json.dumps(value, ensure_ascii=False)};(function(){{}})()</script>"


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    def event(run, source, page, seq, hours, url, body, status=200, encoded=False):
        return (run, source, page, seq, T0 + hours * HOUR, S.RESPONSE_METHOD, url, status, "application/json", f"q{seq}", body, encoded)

    first = event("r1", "board_a", 0, 10, 0, S.A_SEARCH_API, cards(FIRST))
    captures = [
        first, first,
        event("r1", "board_a", 1, 20, 1, f"{S.A_SEARCH_API}?_=1", base64.b64encode(cards(SECOND).encode()).decode(), encoded=True),
        event("r1", "board_a", 2, 30, 3, S.A_SEARCH_API, '{"data":'),
        event("r1", "board_a", 2, 31, 2, f"https://{S.A_BLOCKED_ASSET}/a.js", None, status=403),
        event("r2", "board_b", 2, 100, 0, "https://fe-api.board-b.example/positions", json.dumps(RESPONSE)),
    ]
    html = {1: state(STATE_1), 2: "<p>empty</p>", 3: CARDS, 4: "<p>安全验证</p>", 5: "<p>nothing</p>", 6: state(STATE_6)}
    pages = [("r2", "board_b", n, f"https://www.board-b.example/p{n}", text) for n, text in [*html.items(), (1, html[1])]]
    base = {f.name: "" for f in S.JOBS} | {c: Decimal(0) for c in ("salary_min", "salary_max", "salary_avg")}
    base |= {c: T0 for c in ("crawl_date", "created_at", "updated_at")} | {"status": "active", "source": "board_a"}
    stored = [
        base | {"id": 5, "title": "old", "job_url": f"{A}1.shtml", "skills": '["x"]'},
        base | {"id": 6, "job_url": f"{A}90.shtml", "skills": " [] "},
        base | {"id": 7, "job_url": f"{A}91.shtml", "skills": "NULL"},
    ]
    details = [
        (f"{A}90.shtml", '<dd data-selector="job-intro-content">做 A &amp; B<br>and <b>C</b></dd>', T0 + HOUR),
        (f"{A}90.shtml", "<p>older</p>", T0),
        (f"{A}91.shtml", "<p>该职位已下线</p>", T0),
    ]
    files = [("java.json", bytearray(json.dumps(["p1", "p2", "p3", "p4", "p5"]).encode()))]
    folder = str(tmp_path_factory.mktemp("crawl"))
    for name, rows in {"captures": captures, "search_pages": pages, "detail_pages": details, "skill_files": files,
                       "jobs": [tuple(r[f.name] for f in S.JOBS) for r in stored]}.items():
        spark.createDataFrame(rows, S.TABLE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=repr)


def by_key(frame, key, *columns):
    found = frame.select(*key, *columns).collect()
    assert len({r[: len(key)] for r in found}) == len(found)
    return {r[: len(key)]: r[len(key):] for r in found}


def test_cards_become_postings(spark, crawl):
    fields = ["title", "company", "salary_min", "salary_max", "salary_avg", "location", "experience", "education", "industry",
              "job_type", "company_nature", "company_size", "job_url", "skills", "source", "company_logo", "crawl_date"]
    found = by_key(board_a.postings_a(spark, crawl), ["seq", "ord"], *fields)
    D = Decimal
    second = T0.replace(microsecond=0)
    assert set(found) == {(10, 0), (10, 1), (20, 0), (20, 1)}
    assert found[10, 0] == ("数据工程师", "Acme", D(15), D(25), D(20), "北京", "3年", "本科", "IT", "全职", "私营", "100人", f"{A}1.shtml",
                            ["Java", "SQL", "Java"], "board_a", "//x.example/l.png", second)
    assert found[10, 1] == ("Tester", "Beta", D("16.67"), D(25), D("20.83"), "", "", "", "", "", "", "", f"{A}7.shtml",
                            ["a", "b", "a"], "board_a", "", second)
    assert rows(board_a.api_cards(spark, crawl), "seq", "ord") == [(10, 0), (10, 1), (10, 2), (20, 0), (20, 1)]
    assert by_key(board_a.pick_first_report(spark, crawl), ["seq", "ord"], "picked_key", "location_raw")[10, 1] == ("city", " ")
    assert by_key(board_a.distinct_skills(spark, crawl), ["seq", "ord"], "skills", "n_removed")[10, 0] == (["Java", "SQL"], 1)
    assert by_key(board_a.skills_json_report(spark, crawl), ["seq", "ord"], "skills_text")[10, 0] == ('["Java","SQL","Java"]',)


def test_posting_urls_within_runs_and_against_the_store(spark, crawl):
    upper, key = f"HTTPS{A[5:]}7.shtml ", f"{A}7.shtml"
    assert by_key(board_a.dedupe_run(spark, crawl), ["run_id", "job_url"], "page_no", "seq", "ord", "n") == {
        ("r1", f"{A}1.shtml"): (0, 10, 0, 2), ("r1", key): (0, 10, 1, 1), ("r1", upper): (1, 20, 1, 1)}
    assert rows(board_a.new_postings(spark, crawl), "url_key", "n", "first_seen") == [(key, 2, T0.replace(microsecond=0))]
    assert rows(board_a.hot_postings(spark, crawl), "rank", "url_key", "runs", "cards") == [(1, f"{A}1.shtml", 1, 2), (2, key, 1, 2)]
    assert rows(board_a.url_key_conflicts(spark, crawl), "url_key", "spellings", "in_store") == [(key, [upper, key], False)]
    (new,) = board_a.jobs_assign_ids(spark, crawl).collect()
    assert (new["url_key"], new["status"], new["id"] > 7) == (key, "active", True)


def test_changes_and_column_limits(spark, crawl):
    assert rows(board_a.posting_changes(spark, crawl), "url_key", "changed") == [(f"{A}1.shtml", ["skills", "title"])]
    assert by_key(board_a.contract_check(spark, crawl), ["seq", "ord"], "accepted", "reasons") == {
        (10, 0): (True, []), (10, 1): (True, []), (20, 0): (True, []),
        (20, 1): (False, ["salary_avg", "salary_max", "salary_min", "title"])}


def test_upsert_takes_the_last_capture_and_ingest_the_first_of_a_run(spark, crawl):
    for query, title, skills in ((board_a.jobs_upsert, "Again", "[]"), (board_a.ingest_source_a, "数据工程师", '["Java","SQL","Java"]')):
        found = {r["url_key"]: r for r in query(spark, crawl).collect()}
        assert set(found) == {f"{A}{n}.shtml" for n in (1, 7, 90, 91)}
        old, new = found[f"{A}1.shtml"], found[f"{A}7.shtml"]
        assert (old["id"], old["title"], old["skills"], old["created_at"]) == (5, title, skills, T0)
        assert (new["id"] > 7, new["title"], new["job_url"], new["status"]) == (True, LONG, f"HTTPS{A[5:]}7.shtml ", "active")
        assert (found[f"{A}90.shtml"]["skills"], found[f"{A}90.shtml"]["updated_at"]) == (" [] ", T0)


def test_records_of_states_responses_and_anchors(spark, crawl):
    place = ["page_no", "ord"]
    assert by_key(board_b.postings_b(spark, crawl), place, "title", "skills_list") == {
        (1, 2): ("second", []), (1, 3): ("A{1}", ["x"]), (6, 1): ("late", []), (6, 2): ("T4", ["a", "b"])}
    assert by_key(board_b.state_records(spark, crawl), place, "title", "job_url", "extractor") == {
        (1, 2): ("second", f"{B}1.htm", "state"), (6, 1): ("late", f"{B}1.htm", "state"), (6, 2): ("T4", f"{B}4.htm", "state")}
    assert by_key(board_b.dedupe_page(spark, crawl), place, "n") == {(1, 2): (2,), (6, 1): (1,), (6, 2): (1,)}
    assert by_key(board_b.response_records(spark, crawl), place, "title", "job_url") == {(2, 0): ("B3", f"{B}3.htm"), (2, 1): ("B2", f"{B}2.htm")}
    assert by_key(board_b.anchor_records(spark, crawl), place, "title", "job_url", "salary", "company", "location") == {
        (3, 0): ("Engineer", f"{B}5.htm", "10k-20k", "Cmp", "上海"), (3, 1): ("Other job", f"{B}6.htm", "", "", "北京")}
    assert by_key(board_b.source_cascade(spark, crawl), ["page_no"], "chosen", "records") == {
        (1,): ("state", 1), (2,): ("response", 2), (3,): ("anchor", 2), (4,): ("blocked", 0), (5,): ("none", 0), (6,): ("state", 2)}


def test_skills_and_finished_postings(spark, crawl):
    found = by_key(board_b.skills_cascade(spark, crawl), ["page_no", "ord"], "origin", "skills")
    assert found[1, 2] == ("description", ["Java", "MySQL", "SQL"]) and found[6, 2] == ("given", ["a", "b"])
    assert found[6, 1][0] == "dictionary" and len(set(found[6, 1][1])) == 4 and set(found[6, 1][1]) <= {"p1", "p2", "p3", "p4", "p5"}
    fields = ["title", "salary_min", "salary_max", "salary_avg", "skills", "company_logo"]
    assert by_key(board_b.postings_final(spark, crawl), ["page_no", "ord"], *fields) == {
        (1, 2): ("second", 0, 0, 0, ["Java", "MySQL", "SQL"], ""),
        (6, 2): ("T4", 80, 12, 46, ["a", "b"], "https://img01.board-b.example/l.png")}


def test_ingest_of_result_pages(spark, crawl):
    found = {r["job_url"]: r for r in board_b.ingest_source_b(spark, crawl).collect()}
    assert {u: r["title"] for u, r in found.items() if u.startswith(B)} == {
        f"{B}1.htm": "second", f"{B}2.htm": "B2", f"{B}3.htm": "B3", f"{B}4.htm": "T4", f"{B}5.htm": "Engineer", f"{B}6.htm": "Other job"}
    assert len(found) == 9 and len({r["id"] for r in found.values()}) == 9
    assert (found[f"{A}1.shtml"]["title"], found[f"{B}4.htm"]["skills"]) == ("old", '["a","b"]')


def test_backfill_fills_only_empty_skills(spark, crawl):
    found = {r["id"]: r for r in backfill.backfill_skills_run(spark, crawl).collect()}
    assert {i: r["skills"] for i, r in found.items()} == {5: '["x"]', 6: '["做 A & B\\nand C"]', 7: "NULL"}
    assert [i for i, r in found.items() if r["updated_at"] != T0] == [6]
    assert rows(backfill.backfill_descriptions(spark, crawl), "id", "outcome") == [(6, "found"), (7, "skipped")]
