"""Store reports equal their equivalent SQL on regular and odd tables."""

from __future__ import annotations

import pytest

from jobforge.plans import store_reports as R

from compare import assert_same, duck

CASES = {
    "salary_by_city": (R.salary_by_city, R.SALARY_BY_CITY_SQL),
    "skill_demand": (R.skill_demand, R.SKILL_DEMAND_SQL),
    "skill_pairs": (R.skill_pairs, R.SKILL_PAIRS_SQL),
    "company_postings": (R.company_postings, R.COMPANY_POSTINGS_SQL),
    "daily_new_postings": (R.daily_new_postings, R.DAILY_NEW_POSTINGS_SQL),
    "salary_cube": (R.salary_cube, R.SALARY_CUBE_SQL),
    "near_duplicate_postings": (R.near_duplicate_postings, R.NEAR_DUPLICATE_POSTINGS_SQL),
    "salary_outliers": (R.salary_outliers, R.SALARY_OUTLIERS_SQL),
    "company_dim": (R.company_dim, R.COMPANY_DIM_SQL),
    "salary_by_skill": (R.salary_by_skill, R.SALARY_BY_SKILL_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_report_matches_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    query, sql = CASES[name]
    assert_same(query(spark, path), path, sql)


def test_percentiles_within_rank_error(spark, odd):
    """Each quartile is a value of its group whose rank is within 1% of n of the exact one."""
    got = {r["location"]: r for r in R.salary_percentiles(spark, odd).collect()}
    con = duck(odd)
    groups = con.sql(f"SELECT {R._LOC} AS location, list_sort(list(CAST(salary_avg AS DOUBLE))) AS v "
                     "FROM jobs WHERE salary_avg > 0 GROUP BY 1").fetchall()
    assert set(got) == {g[0] for g in groups}
    for loc, values in groups:
        n = len(values)
        assert got[loc]["n"] == n
        slack = -(-n // 100)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            exact = next(i for i, v in enumerate(values) if (i + 1) >= q * n)
            v = got[loc][col]
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(i - exact) for i in ranks) <= slack


def test_distinct_companies_within_error(spark, odd):
    got = {r["industry"]: r for r in R.distinct_companies_approx(spark, odd).collect()}
    con = duck(odd)
    exact = con.sql(f"SELECT {R._LOC.replace('location', 'industry')} AS industry, count(*), "
                    f"count(DISTINCT {R.sql_trim('company')}) FILTER (WHERE {R.sql_trim('company')} <> '') "
                    "FROM jobs GROUP BY 1").fetchall()
    assert set(got) == {e[0] for e in exact}
    for ind, rows, companies in exact:
        assert got[ind]["postings"] == rows
        assert abs(got[ind]["companies"] - companies) <= 0.05 * companies
