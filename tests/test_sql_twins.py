"""Selections over the store, detail pages and event log equal their equivalent SQL."""

from __future__ import annotations

import pytest

from jobforge.plans import backfill


def test_candidates_plan_is_top_k(spark, medium):
    """The batch selection is a bounded top-k, not a global sort."""
    plan = backfill.backfill_candidates(spark, medium)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
