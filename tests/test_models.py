"""Learned fills: held-out accuracy on rows the test builds, and the tagger against a brute-force scorer."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobforge.operators.textfeatures import text_tokens
from jobforge.plans import models

JOBS_DDL = ("id long, title string, location string, experience string, education string, company_size string, "
            "skills string, salary_avg decimal(10,2), salary_min decimal(10,2), salary_max decimal(10,2)")


def _salary_rows(n: int, seed: int = 7):
    """Postings whose salary follows city, education and title, plus a little noise."""
    rnd = random.Random(seed)
    city = {"北京": 30.0, "上海": 28.0, "成都": 15.0, "西安": 12.0}
    edu = {"硕士": 1.3, "本科": 1.0, "大专": 0.8}
    role = {"算法工程师": 1.4, "Java开发": 1.0, "测试工程师": 0.7}
    rows = []
    for i in range(n):
        c, e, r = rnd.choice(list(city)), rnd.choice(list(edu)), rnd.choice(list(role))
        v = round(city[c] * edu[e] * role[r] * rnd.uniform(0.95, 1.05), 2)
        d = Decimal(str(v))
        rows.append((i, r, c, "3-5年", e, "100-299人", '["Java"]', d, d, d))
    return rows


def test_salary_model_beats_mean_on_held_out_rows(spark):
    rows = _salary_rows(600)
    jobs = spark.createDataFrame(rows, JOBS_DDL)
    feats = models.salary_features(jobs)
    train, test = feats.filter(F.col("id") % 5 != 0), feats.filter(F.col("id") % 5 == 0)
    model = models.fit_salary_model(train)
    got = [(float(r["predicted_salary"]), math.expm1(r["label"]))
           for r in models.predict_salary(model, test).select("predicted_salary", "label").collect()]
    mean = sum(math.expm1(r["label"]) for r in train.select("label").collect()) / train.count()
    mae = sum(abs(p - y) for p, y in got) / len(got)
    base = sum(abs(mean - y) for _, y in got) / len(got)
    assert mae < 0.35 * base, (mae, base)


def test_salary_model_predicts_only_unknown_rows(spark, odd):
    out = models.salary_model(spark, odd)
    jobs = spark.read.parquet(f"{odd}/jobs.parquet")
    assert out.count() == jobs.filter(F.col("salary_avg") == 0).count()
    assert out.filter(F.col("predicted_salary").isNull()).count() == 0


def _tag_frame(spark, rows):
    df = spark.createDataFrame(rows, "id long, text string, tags array<string>")
    return df.select("id", "tags", text_tokens(F.col("text")).alias("tokens"))


def _brute_force(labeled, targets):
    """Log-odds per (target, tag), straight from the naive Bayes formula, over all words seen in training."""
    n = len(labeled)
    vocab = {w for _, toks, _ in labeled for w in toks}
    tags = {t for _, _, ts in labeled for t in ts}
    out = {}
    for tid, toks in targets:
        for s in tags:
            n_s = sum(1 for _, _, ts in labeled if s in ts)
            score = math.log((n_s + 1) / (n - n_s + 1))
            shared = False
            for w in set(toks) & vocab:
                n_w = sum(1 for _, t, _ in labeled if w in t)
                n_ws = sum(1 for _, t, ts in labeled if w in t and s in ts)
                shared |= n_ws > 0
                score += math.log((n_ws + 1) / (n_s + 2)) - math.log((n_w - n_ws + 1) / (n - n_s + 2))
            if shared and score > 0:
                out[(tid, s)] = score
    return out


def test_tagger_scores_equal_brute_force(spark):
    # Made-up posting texts for the test.
    labeled_rows = [
        (1, "Java后端开发 spring mysql", ["Java", "MySQL"]),
        (2, "Java开发工程师 spring boot", ["Java"]),
        (3, "Python数据分析 pandas sql", ["Python", "SQL"]),
        (4, "Python爬虫 scrapy", ["Python"]),
        (5, "数据库管理 mysql sql", ["MySQL", "SQL"]),
        (6, "前端开发 vue react", ["Vue"]),
    ]
    target_rows = [(10, "spring java 后端", []), (11, "pandas python 分析", []), (12, "完全无关的文字", []),
                   (13, None, []), (14, "mysql 数据库 sql", [])]
    lab = _tag_frame(spark, labeled_rows)
    tgt = _tag_frame(spark, target_rows)
    stats, words, pairs = models.tag_weights(lab)
    got = {}
    for r in models.tag_postings(tgt.select("id", "tokens"), stats, words, pairs).collect():
        for tag, score in zip(r["tags"], r["scores"]):
            got[(r["id"], tag)] = score
    labeled = [(r["id"], r["tokens"], r["tags"]) for r in lab.collect()]
    targets = [(r["id"], r["tokens"]) for r in tgt.collect()]
    want = _brute_force(labeled, targets)
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-3, (k, got[k], v)
    assert got  # the planted words do give tags


def test_descriptions_in_skills_are_no_tags(spark):
    # Made-up postings; only the last one's page is still there.
    jobs = spark.createDataFrame([
        (1, "u1", "Java开发", '["1. 负责接口开发；\\n2. 熟悉Java；"]'), (2, "u2", "Java开发", '["熟悉Java。"]'), (3, "u3", "Java开发", '["Java"]'),
        (4, "u4", "Java开发", '["Node.js", "C++"]'), (5, "u5", "Java开发", '["写Java代码"]')], "id long, job_url string, title string, skills string")
    pages = spark.createDataFrame([("u5", '<dd data-selector="job-intro-content">写Java代码</dd>', dt.datetime(2026, 1, 1))],
                                  "job_url string, html string, captured_at timestamp")
    assert {r["id"]: r["tags"] for r in models.posting_texts(jobs, pages).collect()} == {
        1: None, 2: None, 3: ["Java"], 4: ["Node.js", "C++"], 5: None}


def test_tagger_joins_no_table_of_postings(spark):
    rows = _tag_frame(spark, [(1, "java spring", ["Java"]), (2, "python pandas", ["Python"])])
    tagged = models.tag_postings(rows.select("id", "tokens"), *models.tag_weights(rows))
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        tagged.explain()
    joins = [line for line in plan.getvalue().splitlines() if "Join" in line]
    assert joins and not [line for line in joins if "[id#" in line]


def test_tagger_held_out_accuracy(spark):
    rnd = random.Random(3)
    topics = {
        "Java": ["java", "spring", "后端", "微服务", "jvm"],
        "Python": ["python", "pandas", "数据", "爬虫", "django"],
        "Vue": ["vue", "前端", "javascript", "页面", "css"],
    }
    noise = ["负责", "团队", "沟通", "优秀", "公司", "发展"]
    rows = []
    for i in range(300):
        tag = rnd.choice(list(topics))
        words = rnd.sample(topics[tag], 3) + rnd.sample(noise, 3)
        rows.append((i, " ".join(words), [tag]))
    df = _tag_frame(spark, rows)
    train, test = df.filter(F.col("id") % 4 != 0), df.filter(F.col("id") % 4 == 0)
    stats, words, pairs = models.tag_weights(train)
    out = models.tag_postings(test.select("id", "tokens"), stats, words, pairs)
    truth = {r["id"]: r["tags"][0] for r in test.collect()}
    hits = sum(1 for r in out.collect() if r["tags"] and r["tags"][0] == truth[r["id"]])
    assert hits >= 0.9 * len(truth)


def test_tagger_runs_over_store(spark, odd):
    out = models.skill_tagger(spark, odd)
    jobs = spark.read.parquet(f"{odd}/jobs.parquet")
    empty = jobs.filter(F.col("skills").isNull() | F.trim("skills").isin("", "[]")
                        | (F.lower(F.trim("skills")) == "null"))
    assert out.count() == empty.count()
    assert out.select("id").distinct().count() == out.count()


def test_salary_model_without_known_salaries(spark, tmp_path, odd):
    jobs = spark.read.parquet(f"{odd}/jobs.parquet").withColumn("salary_avg", F.lit(0).cast("decimal(10,2)"))
    folder = tmp_path / "tables"
    jobs.write.parquet(str(folder / "jobs.parquet"))
    out = models.salary_model(spark, str(folder))
    assert out.count() == jobs.count()
    assert out.filter(F.col("predicted_salary").isNotNull()).count() == 0


def test_pay_factors_equal_the_direct_solution(spark):
    rng = np.random.default_rng(5)
    names = [f"skill=s{i}" for i in range(8)] + ["skill=a=b", "location="]
    rows = [([n for n in names if rng.random() < 0.4], float(rng.normal(3, 0.5))) for _ in range(60)] + [(["location=only"], 9.0), ([], 1.0)]
    got = {f"{r['trait']}={r['level']}": (r["postings"], r["pay_factor"])
           for r in models.pay_factors(spark.createDataFrame(rows, "traits array<string>, label double")).collect()}
    names.append("location=only")
    x = np.array([[*(n in traits for n in names), 1] for traits, _ in rows], dtype=float)
    penalty = np.diag([1.0] * len(names) + [0.0])
    effects = np.linalg.solve(x.T @ x + penalty, x.T @ np.array([label for _, label in rows]))
    assert {n: got[n][0] for n in names} == {n: int(x[:, i].sum()) for i, n in enumerate(names)}
    for n, effect in zip(names, effects):
        assert got[n][1] == pytest.approx(np.exp(effect), rel=1e-6)
    assert models.pay_factors(spark.createDataFrame([], "traits array<string>, label double")).isEmpty()
