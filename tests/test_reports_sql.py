"""Report and check jobs agree with their reference SQL on sf0.01."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, duck
from promoscope.plans import jobs
from promoscope.plans.reference_sql import REFERENCE_SQL

REPORTS = ["weekly_prices", "promo_overview", "weekly_trend", "pivot_bucket_counts",
           "top_promoted_products", "promo_lift", "price_comparison", "promo_depth_histogram",
           "points_of_distribution", "orphan_sales", "composite_key_violations",
           "expression_violations", "relationship_violations", "sales_surrogate_keys",
           "sequential_violations"]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, duck(sf001), REFERENCE_SQL[name], places=6)
