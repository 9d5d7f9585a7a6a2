"""The core jobs agree row for row with their reference SQL, on clean and odd data."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, duck
from promoscope.operators import conform
from promoscope.plans import reference_sql as ref
from promoscope.plans.marts import RetailMarts


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_sales_fact_matches_sql(spark, data_dir):
    sales = RetailMarts(spark, data_dir).sales.select(*conform.SALES_COLUMNS)
    assert_same_rows(sales, duck(data_dir), ref.SALES_FACT_SQL)


def test_stores_dimension_matches_sql(spark, data_dir):
    stores = RetailMarts(spark, data_dir).stores.select(*conform.STORES_COLUMNS)
    assert_same_rows(stores, duck(data_dir), ref.STORES_DIMENSION_SQL)


def test_promo_table_matches_sql(spark, data_dir):
    promo = RetailMarts(spark, data_dir).promo
    assert_same_rows(promo, duck(data_dir), ref.PROMO_TABLE_SQL)
