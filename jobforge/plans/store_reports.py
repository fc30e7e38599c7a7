"""Reports over the curated ``jobs`` store.

All of them are single-pass aggregations: Spark combines partial aggregates
on the map side before the shuffle, so a company or location holding a large
share of the rows does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforge.config import STORE_TIME_ZONE
from jobforge.functions.skills import parse_skills_text
from jobforge.functions.text import WS_CLASS, sql_trim, utrim
from jobforge.operators.store import url_key
from jobforge.sources.tables import Tables

# Relative standard deviation of the distinct-count sketch (well inside a 5% error budget).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# A monthly salary above this many thousands is taken as an unscaled yuan or day-rate amount.
UNSCALED_LIMIT = 1000


def _trimmed(c: str):
    return F.coalesce(utrim(F.col(c)), F.lit(""))


def _salaried(jobs: DataFrame) -> DataFrame:
    return jobs.filter(F.col("salary_avg") > 0)


def salary_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, minimum and maximum monthly salary per trimmed work location (known salaries only)."""
    j = _salaried(Tables(spark, tables_dir).jobs)
    return (j.groupBy(_trimmed("location").alias("location"))
            .agg(F.count(F.lit(1)).alias("postings"),
                 F.avg(F.col("salary_avg").cast("double")).alias("avg_salary"),
                 F.min("salary_min").alias("min_salary"),
                 F.max("salary_max").alias("max_salary")))


def skill_sets(jobs: DataFrame) -> DataFrame:
    """(id, skills) with the distinct skills each stored posting lists."""
    return (jobs.select("id", F.array_distinct(F.coalesce(parse_skills_text(F.col("skills")), F.array()))
                        .alias("skills"))
            .filter(F.size("skills") > 0))


def skill_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per skill and their share of the postings listing any skill."""
    sets = skill_sets(Tables(spark, tables_dir).jobs)
    # The total is a one-row aggregate evaluated once as a scalar subquery.
    total = sets.agg(F.count(F.lit(1))).scalar()
    counts = sets.select(F.explode("skills").alias("skill")).groupBy("skill").agg(F.count(F.lit(1)).alias("postings"))
    return counts.select("skill", "postings", (F.col("postings") / total).alias("share"))


def skill_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings listing each unordered pair of distinct skills together."""
    sets = skill_sets(Tables(spark, tables_dir).jobs).select(F.array_sort("skills").alias("s"))
    pairs = F.flatten(F.transform(F.col("s"), lambda a, i: F.transform(
        F.slice(F.col("s"), i + 2, F.greatest(F.size("s") - i - 1, F.lit(0))),
        lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b")))))
    return (sets.select(F.explode(pairs).alias("p")).groupBy("p.skill_a", "p.skill_b")
            .agg(F.count(F.lit(1)).alias("postings")))


def salary_by_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed skill: postings with a known salary, their mean, lowest and highest monthly salary."""
    j = _salaried(Tables(spark, tables_dir).jobs)
    skills = F.array_distinct(F.coalesce(parse_skills_text(F.col("skills")), F.array()))
    return (j.select(F.explode(skills).alias("skill"), F.col("salary_avg").cast("double").alias("v"))
            .groupBy("skill")
            .agg(F.count(F.lit(1)).alias("postings"), F.avg("v").alias("avg_salary"),
                 F.min("v").alias("min_salary"), F.max("v").alias("max_salary")))


def company_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings, salaried postings, mean known salary and distinct locations per company."""
    j = Tables(spark, tables_dir).jobs
    loc = F.when(_trimmed("location") != "", _trimmed("location"))
    known = F.when(F.col("salary_avg") > 0, F.col("salary_avg").cast("double"))
    return (j.groupBy(_trimmed("company").alias("company"))
            .agg(F.count(F.lit(1)).alias("postings"),
                 F.count(known).alias("salaried"),
                 F.avg(known).alias("avg_salary"),
                 F.count_distinct(loc).alias("locations")))


def salary_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate salary quartiles per location from a mergeable quantile sketch."""
    j = _salaried(Tables(spark, tables_dir).jobs)
    q = F.percentile_approx(F.col("salary_avg").cast("double"), [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (j.groupBy(_trimmed("location").alias("location"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("location", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75")))


def distinct_companies_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct hiring companies per industry (HyperLogLog++ sketch)."""
    j = Tables(spark, tables_dir).jobs
    company = F.when(_trimmed("company") != "", _trimmed("company"))
    return (j.groupBy(_trimmed("industry").alias("industry"))
            .agg(F.count(F.lit(1)).alias("postings"),
                 F.approx_count_distinct(company, DISTINCT_RSD).alias("companies")))


def local_day(ts, session_tz: str, tz: str = STORE_TIME_ZONE):
    """Calendar day of an instant in time zone ``tz``, whatever the session time zone."""
    return F.to_date(F.convert_timezone(F.lit(session_tz), F.lit(tz), ts.cast("timestamp_ntz")))


def daily_new_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store-local day: postings created, and postings refreshed after creation."""
    j = Tables(spark, tables_dir).jobs
    tz = spark.conf.get("spark.sql.session.timeZone")
    created = j.select(local_day(F.col("created_at"), tz).alias("day"), F.lit(1).alias("c"), F.lit(0).alias("r"))
    refreshed = (j.filter(F.col("updated_at") > F.col("created_at"))
                 .select(local_day(F.col("updated_at"), tz).alias("day"), F.lit(0).alias("c"), F.lit(1).alias("r")))
    return (created.unionByName(refreshed).filter(F.col("day").isNotNull()).groupBy("day")
            .agg(F.sum("c").cast("long").alias("created"), F.sum("r").cast("long").alias("refreshed")))


def salary_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean known salary by (education, experience), per education, and overall (a rollup)."""
    j = _salaried(Tables(spark, tables_dir).jobs)
    g = (j.select(_trimmed("education").alias("education"), _trimmed("experience").alias("experience"),
                  F.col("salary_avg").cast("double").alias("v"))
         .rollup("education", "experience")
         .agg(F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("postings"), F.avg("v").alias("avg_salary")))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return g.select("education", "experience", level.cast("int").alias("level"), "postings", "avg_salary")


def near_duplicate_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same lower-cased title, company and location stored under two or more URL keys."""
    j = Tables(spark, tables_dir).jobs
    k = j.select(F.lower(utrim(F.col("title"))).alias("title_key"), _trimmed("company").alias("company"),
                 _trimmed("location").alias("location"), url_key(F.col("job_url")).alias("uk"), "id")
    return (k.filter(F.col("title_key") != "").groupBy("title_key", "company", "location")
            .agg(F.count_distinct("uk").alias("keys"), F.count(F.lit(1)).alias("n"),
                 F.array_sort(F.collect_list("id")).alias("ids"))
            .filter(F.col("keys") >= 2).drop("keys"))


def salary_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored postings whose salary numbers contradict each other or look unscaled."""
    j = Tables(spark, tables_dir).jobs
    lo, hi, avg = F.col("salary_min"), F.col("salary_max"), F.col("salary_avg")
    zero = (lo == 0) & (hi == 0) & (avg == 0)
    text = utrim(F.col("salary"))
    has_text = text.isNotNull() & (text != "") & ~F.coalesce(text.contains("面议"), F.lit(False))
    reasons = F.array(
        F.when(lo > hi, F.lit("min_gt_max")),
        F.when((avg < F.least(lo, hi)) | (avg > F.greatest(lo, hi)), F.lit("avg_outside")),
        F.when(hi > UNSCALED_LIMIT, F.lit("unscaled")),
        F.when(zero & has_text, F.lit("text_without_numbers")),
    )
    return (j.select("id", F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"))
            .filter(F.size("reasons") > 0))


def company_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per company: latest non-empty industry, nature and size, and its posting count."""
    j = Tables(spark, tables_dir).jobs.withColumn("company", _trimmed("company")).filter(F.col("company") != "")
    order = F.struct("updated_at", "id")
    aggs = [F.count(F.lit(1)).alias("postings")]
    for c in ("industry", "company_nature", "company_size"):
        v = utrim(F.col(c))
        ok = v.isNotNull() & (v != "")
        aggs.append(F.max_by(F.when(ok, v), F.when(ok, order)).alias(c))
    return j.groupBy("company").agg(*aggs).select("company", "industry", "company_nature", "company_size", "postings")


# Full-width forms of the visible ASCII characters, and the ASCII characters.
FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F))
HALF_WIDTH = "".join(chr(c) for c in range(0x21, 0x7F))
# Legal forms at the end of a company name.
LEGAL_SUFFIXES = r"股份有限公司|有限责任公司|有限公司|Co\.,Ltd\."


def name_key(company: Column) -> Column:
    """A company name in ASCII width, without white space and without its legal form."""
    packed = F.regexp_replace(F.translate(company, FULL_WIDTH, HALF_WIDTH), r"(?U)" + WS_CLASS + "+", "")
    return F.regexp_replace(packed, f"(?s)^(.+?)(?:{LEGAL_SUFFIXES})$", "$1")


def company_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of one company name in the store and its archive, and the most frequent one to merge them into."""
    t = Tables(spark, tables_dir)
    names = t.jobs.select(_trimmed("company").alias("company")).unionByName(
        t.jobs_archive.select(_trimmed("company").alias("company"))).filter(F.col("company") != "")
    counted = names.groupBy("company").agg(F.count(F.lit(1)).alias("postings")).withColumn("key", name_key(F.col("company")))
    merged = (counted.groupBy("key")
              .agg(F.min_by("company", F.struct(-F.col("postings"), "company")).alias("merged_into"),
                   F.count(F.lit(1)).alias("names"))
              .filter("names >= 2"))
    return counted.join(merged, "key").select("company", "merged_into", "postings")


# Equivalent SQL (DuckDB dialect) over the ``jobs`` table, stating what each report returns.
_LOC = f"coalesce({sql_trim('location')}, '')"

SALARY_BY_CITY_SQL = f"""
SELECT {_LOC} AS location, count(*) AS postings, avg(CAST(salary_avg AS DOUBLE)) AS avg_salary,
       min(salary_min) AS min_salary, max(salary_max) AS max_salary
FROM jobs WHERE salary_avg > 0 GROUP BY 1
"""

_SKILL_SETS_SQL = f"""
WITH arrays AS (
  SELECT id, skills FROM jobs WHERE json_valid(skills) AND json_type(skills) = 'ARRAY'),
items AS (SELECT id, unnest(json_extract(skills, '$[*]')) AS e FROM arrays),
sets AS (
  SELECT DISTINCT id, {sql_trim("e ->> '$'")} AS skill FROM items WHERE json_type(e) = 'VARCHAR')
SELECT id, skill FROM sets WHERE skill <> ''
"""

SKILL_DEMAND_SQL = f"""
WITH s AS ({_SKILL_SETS_SQL})
SELECT skill, count(*) AS postings, count(*) / (SELECT count(DISTINCT id) FROM s) AS share
FROM s GROUP BY skill
"""

SKILL_PAIRS_SQL = f"""
WITH s AS ({_SKILL_SETS_SQL})
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings
FROM s a JOIN s b ON a.id = b.id AND a.skill < b.skill
GROUP BY 1, 2
"""

COMPANY_POSTINGS_SQL = f"""
SELECT coalesce({sql_trim('company')}, '') AS company, count(*) AS postings,
       count(*) FILTER (WHERE salary_avg > 0) AS salaried,
       avg(CAST(salary_avg AS DOUBLE)) FILTER (WHERE salary_avg > 0) AS avg_salary,
       count(DISTINCT {_LOC}) FILTER (WHERE {_LOC} <> '') AS locations
FROM jobs GROUP BY 1
"""

DAILY_NEW_POSTINGS_SQL = f"""
WITH days AS (
  SELECT CAST(timezone('{STORE_TIME_ZONE}', created_at) AS DATE) AS day, 1 AS c, 0 AS r
  FROM jobs WHERE created_at IS NOT NULL
  UNION ALL
  SELECT CAST(timezone('{STORE_TIME_ZONE}', updated_at) AS DATE), 0, 1
  FROM jobs WHERE updated_at > created_at)
SELECT day, CAST(sum(c) AS BIGINT) AS created, CAST(sum(r) AS BIGINT) AS refreshed FROM days GROUP BY day
"""

SALARY_CUBE_SQL = f"""
SELECT coalesce({sql_trim('education')}, '') AS education,
       coalesce({sql_trim('experience')}, '') AS experience,
       CAST(grouping(coalesce({sql_trim('education')}, ''))
            + grouping(coalesce({sql_trim('experience')}, '')) AS INTEGER) AS level,
       count(*) AS postings, avg(CAST(salary_avg AS DOUBLE)) AS avg_salary
FROM jobs WHERE salary_avg > 0
GROUP BY ROLLUP (coalesce({sql_trim('education')}, ''), coalesce({sql_trim('experience')}, ''))
"""

NEAR_DUPLICATE_POSTINGS_SQL = f"""
WITH k AS (
  SELECT lower({sql_trim('title')}) AS title_key, coalesce({sql_trim('company')}, '') AS company,
         {_LOC} AS location, lower(rtrim(job_url, ' ')) AS uk, id
  FROM jobs)
SELECT title_key, company, location, count(*) AS n, list_sort(list(id)) AS ids
FROM k WHERE title_key <> ''
GROUP BY 1, 2, 3 HAVING count(DISTINCT uk) >= 2
"""

SALARY_OUTLIERS_SQL = f"""
WITH r AS (
  SELECT id, list_filter([
    CASE WHEN salary_min > salary_max THEN 'min_gt_max' END,
    CASE WHEN salary_avg < least(salary_min, salary_max) OR salary_avg > greatest(salary_min, salary_max)
         THEN 'avg_outside' END,
    CASE WHEN salary_max > {UNSCALED_LIMIT} THEN 'unscaled' END,
    CASE WHEN salary_min = 0 AND salary_max = 0 AND salary_avg = 0
          AND coalesce({sql_trim('salary')}, '') <> '' AND NOT contains(salary, '面议')
         THEN 'text_without_numbers' END], lambda x: x IS NOT NULL) AS reasons
  FROM jobs)
SELECT id, reasons FROM r WHERE len(reasons) > 0
"""

_LATEST_ORDER = "(coalesce(updated_at, TIMESTAMPTZ '0001-01-01 00:00:00+00'), id)"


def _latest_sql(c: str) -> str:
    v = sql_trim(c)
    return f"arg_max({v}, {_LATEST_ORDER}) FILTER (WHERE {v} IS NOT NULL AND {v} <> '') AS {c}"


COMPANY_DIM_SQL = f"""
SELECT {sql_trim('company')} AS company, {_latest_sql('industry')}, {_latest_sql('company_nature')},
       {_latest_sql('company_size')}, count(*) AS postings
FROM jobs WHERE coalesce({sql_trim('company')}, '') <> '' GROUP BY 1
"""

SALARY_BY_SKILL_SQL = f"""
WITH s AS ({_SKILL_SETS_SQL})
SELECT skill, count(*) AS postings, avg(CAST(j.salary_avg AS DOUBLE)) AS avg_salary,
       min(CAST(j.salary_avg AS DOUBLE)) AS min_salary, max(CAST(j.salary_avg AS DOUBLE)) AS max_salary
FROM s JOIN jobs j ON j.id = s.id WHERE j.salary_avg > 0 GROUP BY skill
"""
