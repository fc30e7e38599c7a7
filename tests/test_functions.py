"""Scalar expressions and small operators on literal rows built by the tests."""

from __future__ import annotations

import datetime as dt
import os
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from jobforge.functions.salary import parse_salary
from jobforge.functions.text import clean_lines, utrim
from jobforge.functions.urls import logo_url, url_set_page
from jobforge.operators.dedupe import first_per_key
from jobforge.operators.jsonwalk import walk_objects
from jobforge.operators.store import merge_postings
from jobforge import schema as S

SALARY_CASES = [
    ("15-25K·14薪", "15", "25", "20"),
    ("15-20K 14薪", "15", "20", "17.5"),
    ("1-1.5万", "10", "15", "12.5"),
    ("8千-1.2万", "80", "12", "46"),
    ("8-9千", "8", "9", "8.5"),
    ("20-30万/年", "16.67", "25", "20.83"),
    ("8000-12000元", "8000", "12000", "10000"),
    ("200-300元/天", "200", "300", "250"),
    ("30K以上", "30", "30", "30"),
    ("１５-２０K", "15", "20", "17.5"),
    ("年终奖·20K", None, None, None),
    ("面议", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
]


def _d(v):
    return None if v is None else Decimal(v).quantize(Decimal("0.01"))


def test_salary_rules(spark):
    df = spark.createDataFrame([(c[0],) for c in SALARY_CASES], "salary string")
    got = {r["salary"]: (r["p"]["min"], r["p"]["max"], r["p"]["avg"])
           for r in df.select("salary", parse_salary(F.col("salary")).alias("p")).collect()}
    for text, lo, hi, avg in SALARY_CASES:
        assert got[text] == (_d(lo), _d(hi), _d(avg)), text


def test_salary_rounds_half_even(spark):
    # 0.125 ties to 0.12 and 0.135 to 0.14 (half-even on the exact decimal value).
    df = spark.createDataFrame([("0.125K",), ("0.135K",)], "salary string")
    got = [r["p"]["min"] for r in df.select(parse_salary(F.col("salary")).alias("p")).collect()]
    assert got == [Decimal("0.12"), Decimal("0.14")]


def test_trim_is_unicode_aware_and_idempotent(spark):
    rows = [("　 Java\t",), ("a  b",), (" ",), (None,)]
    df = spark.createDataFrame(rows, "v string").select(utrim(F.col("v")).alias("a"))
    got = df.select("a", utrim(F.col("a")).alias("b")).collect()
    assert [r["a"] for r in got] == ["Java", "a  b", "", None]
    assert all(r["a"] == r["b"] for r in got)


LOGO_CASES = [
    ("", ""),
    ("data:image/png;base64,xx", ""),
    ("https://x.example/a.png", "https://x.example/a.png"),
    ("//cdn.example/a.png", "https://cdn.example/a.png"),
    ("img.board-b.example/a.png", "https://img.board-b.example/a.png"),
    ("/logo/a.png", "https://img01.board-b.example/logo/a.png"),
    ("HTTP://x.example/a.png", "https://img01.board-b.example/HTTP://x.example/a.png"),
]


def test_logo_rules_and_idempotence(spark):
    df = spark.createDataFrame(LOGO_CASES, "raw string, want string")
    out = df.select("raw", "want", logo_url(F.col("raw")).alias("once"))
    out = out.select("*", logo_url(F.col("once")).alias("twice")).collect()
    for r in out:
        assert r["once"] == r["want"], r["raw"]
        assert r["twice"] == r["once"], r["raw"]


def test_page_url_forms(spark):
    rows = [("https://b.example/s?kw=java&p={page}", 3, "https://b.example/s?kw=java&p=3"),
            ("https://b.example/s/p1?kw=java", 4, "https://b.example/s/p4?kw=java"),
            ("https://b.example/s/p1", 2, "https://b.example/s/p2"),
            ("https://b.example/s?kw=a b&p=1", 5, "https://b.example/s?kw=a+b&p=5"),
            ("https://b.example/s?kw=java", 6, "https://b.example/s?kw=java&p=6")]
    df = spark.createDataFrame(rows, "u string, page int, want string")
    for r in df.select("want", url_set_page(F.col("u"), F.col("page")).alias("got")).collect():
        assert r["got"] == r["want"]


def test_clean_lines(spark):
    df = spark.createDataFrame([("职位介绍\n  负责开发 \n\n　要求\r\n",), (None,)], "t string")
    got = [r[0] for r in df.select(clean_lines(F.col("t"))).collect()]
    assert got == ["负责开发\n要求", ""]


def _python_walk(doc):
    """Plain Python walk: a stack of values; objects are emitted, their values and array elements pushed."""
    out, stack = [], [doc]
    while stack:
        v = stack.pop()
        if isinstance(v, dict):
            out.append(v)
            stack.extend(v.values())
        elif isinstance(v, list):
            stack.extend(v)
    return out


def _random_doc(rnd, depth=0):
    r = rnd.random()
    if depth > 4 or r < 0.3:
        return rnd.choice([1, "x", None, True, "{}", "[1]", 2.5])
    if r < 0.65:
        return {f"k{i}": _random_doc(rnd, depth + 1) for i in range(rnd.randint(0, 3))}
    return [_random_doc(rnd, depth + 1) for _ in range(rnd.randint(0, 3))]


def test_json_walk_matches_python_walk(spark):
    rnd = random.Random(11)
    docs = [(i, json.dumps(_random_doc(rnd))) for i in range(60)] + [(100, '{"a":{"b":[{"c":1},{"d":"{}"}]}}')]
    df = spark.createDataFrame(docs, "doc_id int, doc string")
    got = {}
    for r in walk_objects(df, ["doc_id"]).collect():
        got.setdefault(r["doc_id"], []).append((r["rank"], json.loads(r["obj"])))
    for i, text in docs:
        want = _python_walk(json.loads(text))
        have = [o for _, o in sorted(got.get(i, []), key=lambda x: x[0])]
        assert have == want, text


def test_first_per_key_matches_python(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice("abc"), rnd.choice(["u1", "u2", "U1", "u1 "]), rnd.randint(0, 3), i) for i in range(200)]
    df = spark.createDataFrame(rows, "run string, url string, page int, seq int")
    got = {(r["run"], r["url"]): (r["page"], r["seq"], r["n"])
           for r in first_per_key(df, ["run", "url"], ["page", "seq"], count_col="n").collect()}
    want = {}
    for run, url, page, seq in rows:
        k = (run, url)
        best = want.get(k)
        n = (best[2] if best else 0) + 1
        want[k] = (min(best[:2], (page, seq)) if best else (page, seq)) + (n,)
    assert got == want


def _posting(url, title, seq):
    row = {c: "" for c in S.POSTING_COLUMNS}
    row.update(job_url=url, title=title, salary="10-20K", skills=["Java"], source="board_a",
               salary_min=Decimal("0.00"), salary_max=Decimal("0.00"), salary_avg=Decimal("0.00"),
               crawl_date=dt.datetime(2026, 10, 1), captured_at=dt.datetime(2026, 10, 1), seq=seq, ord=0)
    return row


def test_upsert_twice_equals_once(spark, odd):
    store = spark.read.schema(S.JOBS).parquet(f"{odd}/jobs.parquet")
    some = [r["job_url"] for r in store.filter(F.col("job_url") != "").orderBy("id").limit(3).collect()]
    batch_rows = [_posting(some[0].upper(), "changed", 1), _posting("https://new.example/1", "new", 2),
                  _posting("https://new.example/1 ", "newer", 3)]
    batch = spark.createDataFrame(batch_rows).select(*S.POSTING_COLUMNS, "captured_at", "seq", "ord")
    ts = dt.datetime(2026, 12, 1)
    once = merge_postings(store, batch, ts, ["captured_at", "seq", "ord"]).checkpoint()
    twice = merge_postings(once.drop("url_key"), batch, ts, ["captured_at", "seq", "ord"])
    a = sorted(once.drop("updated_at").collect(), key=lambda r: r["url_key"])
    b = sorted(twice.drop("updated_at").collect(), key=lambda r: r["url_key"])
    assert a == b
    assert once.count() == store.count() + 1
    hit = once.filter(F.col("url_key") == some[0].lower().rstrip(" ")).collect()
    assert len(hit) == 1 and hit[0]["title"] == "changed" and hit[0]["job_url"] == some[0]
    new = once.filter(F.col("url_key") == "https://new.example/1").collect()
    assert len(new) == 1 and new[0]["title"] == "newer" and new[0]["id"] > store.agg(F.max("id")).first()[0]


def test_store_versions_are_append_only(spark, tmp_path):
    from jobforge.operators.store import JobStore
    store = JobStore(spark, str(tmp_path / "store"))
    assert store.current_version() == 0 and store.current().count() == 0
    rows = spark.read.schema(S.JOBS).parquet(f"{os.environ['TEST_DATA_DIR']}/odd/jobs.parquet")
    store.publish(rows.limit(3))
    assert store.current_version() == 1 and store.current().count() == 3
    store.publish(rows.limit(5), version=2)
    store.publish(rows.limit(7), version=2)  # a replayed write of the same version: the newer commit wins
    assert store.current_version() == 2 and store.current().count() == 7
    assert store.read_version(1).count() == 3


def test_partial_upsert_equals_full_merge(spark, tmp_path, odd):
    """An upsert that rewrites only touched buckets gives the same store as merging into the whole store."""
    from jobforge.operators.store import JobStore
    seed = spark.read.schema(S.JOBS).parquet(f"{odd}/jobs.parquet")
    spark.conf.set("jobforge.store.buckets", "16")
    try:
        store = JobStore(spark, str(tmp_path / "store"), seed=seed)
    finally:
        spark.conf.unset("jobforge.store.buckets")
    order = ["captured_at", "seq", "ord"]
    ts = dt.datetime(2026, 12, 1)
    urls = [r["job_url"] for r in seed.filter(F.col("job_url") != "").orderBy("id").limit(2).collect()]
    first = spark.createDataFrame([_posting("https://new.example/a", "a", 1)]).select(
        *S.POSTING_COLUMNS, *order)
    v1 = store.upsert(first, order, ts)
    second = spark.createDataFrame([_posting(urls[0].upper(), "x", 2), _posting("https://new.example/b", "b", 3),
                                    _posting(urls[1], "y", 4)]).select(*S.POSTING_COLUMNS, *order)
    v2 = store.upsert(second, order, ts)
    full = merge_postings(v1, second, ts, order).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.JOBS.fields])
    assert store.current_version() == 2
    assert len(store.log.manifest(2)["buckets"]) <= 16
    cols = [c for c in S.JOBS_COLUMNS if c != "id"]
    assert sorted(map(repr, v2.select(*cols).collect())) == sorted(map(repr, full.select(*cols).collect()))
    ids = [r["id"] for r in v2.select("id").collect()]
    assert len(ids) == len(set(ids)) == seed.count() + 2
    assert v2.filter(F.col("job_url") == "https://new.example/b").first()["id"] > max(
        r["id"] for r in v1.select("id").collect())


def test_json_walk_includes_every_depth(spark):
    depth = 70
    doc = '{"a":' * depth + "1" + "}" * depth
    out = walk_objects(spark.createDataFrame([(1, doc)], "doc_id int, doc string"), ["doc_id"])
    assert out.count() == depth
