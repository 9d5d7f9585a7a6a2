"""Reference SQL for the core queries, as an independent statement of them.

The ``.sql`` files beside this module hold common-table-expression pieces
written for DuckDB over the input tables (registered as views under their
names).  The constants below compose them into complete statements; tests
run both these statements and the Spark jobs and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def _piece(name: str, **params: object) -> str:
    text = (_DIR / f"{name}.sql").read_text()
    for key, value in params.items():
        text = text.replace("{" + key + "}", str(value))
    lines = [ln for ln in text.splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip()


def _with(*pieces: str) -> str:
    return "WITH " + ",\n".join(pieces)


_SALES = (_piece("raw_block_sales"), _piece("raw_sales"), _piece("sales_fact"))
_STORES = (_piece("stores_dimension"),)

SALES_FACT_SQL = _with(*_SALES) + """
SELECT store_id, product, upc_no, upc_int, dollar_sales, unit_sales, week_end_date,
       retail_group, unique_store_id, pod
FROM sales"""

STORES_DIMENSION_SQL = _with(*_STORES) + """
SELECT store_name, store_id, banner, province, retail_group, unique_store_id, channel
FROM stores"""

PROMO_COLUMNS_SQL = """retail_group, banner, upc_no, product, week_end_date, week_index,
       dollar_sales, unit_sales, avg_price, max_price_14w, pct_off, pct_off_bucket, is_promo_week"""

PROMO_TABLE_SQL = _with(*_SALES, *_STORES, _piece("promo_table", rows_before=13)) + f"""
SELECT {PROMO_COLUMNS_SQL}
FROM promo"""

_PROMO = (*_SALES, *_STORES, _piece("promo_table", rows_before=13))


def _over_promo(select: str) -> str:
    return _with(*_PROMO) + "\n" + select


def _over_sales(select: str) -> str:
    return _with(*_SALES) + "\n" + select


def _over_sales_stores(select: str) -> str:
    return _with(*_SALES, *_STORES) + "\n" + select


WEEKLY_PRICES_SQL = _over_promo("""
SELECT retail_group, banner, upc_no, product, week_end_date, week_index, dollar_sales,
       unit_sales, avg_price
FROM promo""")

PROMO_OVERVIEW_SQL = _over_promo("""
SELECT retail_group, banner,
       sum(dollar_sales::DECIMAL(18, 2))::DOUBLE AS total_sales,
       coalesce(sum(dollar_sales::DECIMAL(18, 2)) FILTER (WHERE is_promo_week), 0)::DOUBLE AS promo_sales,
       CASE WHEN sum(dollar_sales::DECIMAL(18, 2)) <> 0
            THEN coalesce(sum(dollar_sales::DECIMAL(18, 2)) FILTER (WHERE is_promo_week), 0)::DOUBLE
                 / sum(dollar_sales::DECIMAL(18, 2))::DOUBLE END AS promo_share,
       coalesce(sum(dollar_sales::DECIMAL(18, 2)) FILTER (WHERE pct_off_bucket = '5-10%'), 0)::DOUBLE AS sales_5_10,
       coalesce(sum(dollar_sales::DECIMAL(18, 2)) FILTER (WHERE pct_off_bucket = '10-20%'), 0)::DOUBLE AS sales_10_20,
       coalesce(sum(dollar_sales::DECIMAL(18, 2)) FILTER (WHERE pct_off_bucket = '20%+'), 0)::DOUBLE AS sales_20_plus,
       coalesce(sum(dollar_sales::DECIMAL(18, 2)) FILTER (WHERE pct_off_bucket = 'Regular'), 0)::DOUBLE AS sales_regular,
       count(*) AS weeks
FROM promo GROUP BY retail_group, banner""")

WEEKLY_TREND_SQL = _over_promo("""
SELECT retail_group, week_end_date,
       sum(dollar_sales::DECIMAL(18, 2))::DOUBLE AS dollar_sales,
       CASE WHEN sum(dollar_sales::DECIMAL(18, 2)) <> 0
            THEN coalesce(sum(dollar_sales::DECIMAL(18, 2)) FILTER (WHERE is_promo_week), 0)::DOUBLE
                 / sum(dollar_sales::DECIMAL(18, 2))::DOUBLE END AS promo_share,
       CASE WHEN sum(dollar_sales::DECIMAL(18, 2)) FILTER (WHERE pct_off IS NOT NULL) <> 0
            THEN sum(pct_off::DECIMAL(18, 4) * dollar_sales::DECIMAL(18, 2)) FILTER (WHERE pct_off IS NOT NULL)::DOUBLE
                 / sum(dollar_sales::DECIMAL(18, 2)) FILTER (WHERE pct_off IS NOT NULL)::DOUBLE END AS weighted_pct_off
FROM promo GROUP BY retail_group, week_end_date""")

PIVOT_BUCKET_COUNTS_SQL = _over_promo("""
SELECT retail_group, week_end_date,
       count(*) FILTER (WHERE pct_off_bucket = 'Regular') AS n_regular,
       count(*) FILTER (WHERE pct_off_bucket = '5-10%') AS n_5_10,
       count(*) FILTER (WHERE pct_off_bucket = '10-20%') AS n_10_20,
       count(*) FILTER (WHERE pct_off_bucket = '20%+') AS n_20_plus,
       coalesce(sum(dollar_sales::DECIMAL(18, 2)) FILTER (WHERE pct_off_bucket = '20%+'), 0)::DOUBLE AS dollars_20_plus
FROM promo GROUP BY retail_group, week_end_date""")

TOP_PROMOTED_PRODUCTS_SQL = _over_promo("""
SELECT row_number() OVER (ORDER BY promo_weeks DESC, upc_no)::INTEGER AS rank, upc_no, promo_weeks, promo_sales
FROM (SELECT upc_no, count(*) AS promo_weeks, sum(dollar_sales::DECIMAL(18, 2))::DOUBLE AS promo_sales
      FROM promo WHERE is_promo_week GROUP BY upc_no)
ORDER BY promo_weeks DESC, upc_no LIMIT 20""")

PROMO_LIFT_SQL = _over_promo("""
SELECT retail_group, banner, upc_no,
       count(*) FILTER (WHERE is_promo_week) AS promo_weeks,
       count(*) FILTER (WHERE NOT coalesce(is_promo_week, false)) AS other_weeks,
       CASE WHEN count(*) FILTER (WHERE is_promo_week) > 0
             AND count(*) FILTER (WHERE NOT coalesce(is_promo_week, false)) > 0
             AND sum(unit_sales) FILTER (WHERE NOT coalesce(is_promo_week, false)) <> 0
            THEN (sum(unit_sales) FILTER (WHERE is_promo_week)::DOUBLE / count(*) FILTER (WHERE is_promo_week))
                 / (sum(unit_sales) FILTER (WHERE NOT coalesce(is_promo_week, false))::DOUBLE
                    / count(*) FILTER (WHERE NOT coalesce(is_promo_week, false))) - 1 END AS lift
FROM promo GROUP BY retail_group, banner, upc_no""")

PRICE_COMPARISON_SQL = _over_promo("""
SELECT retail_group, banner,
       sum(max_price_14w::DECIMAL(18, 2) * unit_sales)::DOUBLE / sum(unit_sales) AS regular_price,
       sum(dollar_sales::DECIMAL(18, 2))::DOUBLE / sum(unit_sales) AS promo_price,
       CASE WHEN sum(max_price_14w::DECIMAL(18, 2) * unit_sales) <> 0
            THEN 1 - (sum(dollar_sales::DECIMAL(18, 2))::DOUBLE / sum(unit_sales))
                     / (sum(max_price_14w::DECIMAL(18, 2) * unit_sales)::DOUBLE / sum(unit_sales)) END AS discount,
       sum(unit_sales) AS promo_units
FROM promo WHERE is_promo_week AND unit_sales > 0 GROUP BY retail_group, banner""")

PROMO_DEPTH_HISTOGRAM_SQL = _over_promo("""
SELECT bucket, count(*) AS rows, sum(dollar_sales::DECIMAL(18, 2))::DOUBLE AS dollar_sales
FROM (SELECT dollar_sales,
             CASE WHEN round(pct_off * 10000) < 0 THEN 0 WHEN round(pct_off * 10000) >= 5000 THEN 11
                  ELSE (round(pct_off * 10000)::BIGINT * 10 // 5000 + 1) END::INTEGER AS bucket
      FROM promo WHERE pct_off IS NOT NULL)
GROUP BY bucket""")

POINTS_OF_DISTRIBUTION_SQL = _over_sales("""
SELECT retail_group, week_end_date, count(DISTINCT CASE WHEN unit_sales > 0 THEN pod END) AS pods,
       count(*) AS rows
FROM sales GROUP BY retail_group, week_end_date""")

ORPHAN_SALES_SQL = _over_sales_stores("""
SELECT retail_group, reason, count(*) AS rows, sum(dollar_sales::DECIMAL(18, 2))::DOUBLE AS dollar_sales
FROM (SELECT retail_group, dollar_sales, 'unknown_store' AS reason FROM sales
      WHERE unique_store_id IS NULL OR unique_store_id NOT IN (
            SELECT unique_store_id FROM stores WHERE unique_store_id IS NOT NULL)
      UNION ALL
      SELECT retail_group, dollar_sales, 'not_week_end' FROM sales
      WHERE week_end_date IS NULL OR week_end_date NOT IN (SELECT end_week FROM retail_weeks))
GROUP BY retail_group, reason""")

COMPOSITE_KEY_VIOLATIONS_SQL = _over_sales("""
SELECT retail_group, store_id, upc_no, week_end_date, count(*) AS n_records
FROM sales GROUP BY retail_group, store_id, upc_no, week_end_date HAVING count(*) > 1""")

EXPRESSION_VIOLATIONS_SQL = _over_sales("""
SELECT store_id, product, upc_no, upc_int, dollar_sales, unit_sales, week_end_date,
       retail_group, unique_store_id, pod
FROM sales WHERE NOT (dollar_sales >= 0 AND unit_sales >= 0)""")

RELATIONSHIP_VIOLATIONS_SQL = _over_sales_stores("""
SELECT unique_store_id, retail_group FROM sales
WHERE unique_store_id IS NOT NULL
  AND unique_store_id NOT IN (SELECT unique_store_id FROM stores WHERE unique_store_id IS NOT NULL)""")

SALES_SURROGATE_KEYS_SQL = _over_sales("""
SELECT retail_group, store_id, upc_no, week_end_date,
       md5(concat_ws('-', coalesce(retail_group, '_dbt_utils_surrogate_key_null_'),
                          coalesce(store_id, '_dbt_utils_surrogate_key_null_'),
                          coalesce(upc_no, '_dbt_utils_surrogate_key_null_'),
                          coalesce(strftime(week_end_date, '%Y-%m-%d'), '_dbt_utils_surrogate_key_null_'))) AS sales_key,
       count(*) AS rows
FROM sales GROUP BY retail_group, store_id, upc_no, week_end_date""")

SEQUENTIAL_VIOLATIONS_SQL = _over_promo("""
SELECT retail_group, banner, upc_no, week_index, previous_week_index
FROM (SELECT *, lag(week_index) OVER (PARTITION BY retail_group, banner, upc_no ORDER BY week_index)
                AS previous_week_index FROM promo)
WHERE previous_week_index IS NOT NULL AND week_index <> previous_week_index + 1""")

ASSORTMENT_MATRIX_SQL = _over_sales("""
SELECT upc_int, ccl, pfg, sobeys, fcl, lcl, metro,
       ((ccl > 0)::INT + (pfg > 0)::INT + (sobeys > 0)::INT + (fcl > 0)::INT + (lcl > 0)::INT + (metro > 0)::INT) AS retailers
FROM (SELECT upc_int,
             count(DISTINCT unique_store_id) FILTER (WHERE unit_sales > 0 AND retail_group = 'Calgary Coop') AS ccl,
             count(DISTINCT unique_store_id) FILTER (WHERE unit_sales > 0 AND retail_group = 'Pattison Food Group') AS pfg,
             count(DISTINCT unique_store_id) FILTER (WHERE unit_sales > 0 AND retail_group = 'Sobeys') AS sobeys,
             count(DISTINCT unique_store_id) FILTER (WHERE unit_sales > 0 AND retail_group = 'Federated Coop') AS fcl,
             count(DISTINCT unique_store_id) FILTER (WHERE unit_sales > 0 AND retail_group = 'Loblaw') AS lcl,
             count(DISTINCT unique_store_id) FILTER (WHERE unit_sales > 0 AND retail_group = 'Metro') AS metro
      FROM sales WHERE upc_int IS NOT NULL GROUP BY upc_int)""")

CHANNEL_PRICE_GAP_SQL = _over_sales_stores("""
SELECT upc_no, count(*) AS weeks, (sum(dd) / sum(du))::DOUBLE AS discount_price, (sum(cd) / sum(cu))::DOUBLE AS conventional_price,
       CASE WHEN sum(cd) <> 0 THEN 1 - (sum(dd) / sum(du))::DOUBLE / (sum(cd) / sum(cu))::DOUBLE END AS price_gap
FROM (SELECT upc_no, week_end_date,
             sum(dollar_sales) FILTER (WHERE channel = 'Discount') AS dd, sum(unit_sales) FILTER (WHERE channel = 'Discount') AS du,
             sum(dollar_sales) FILTER (WHERE channel <> 'Discount') AS cd, sum(unit_sales) FILTER (WHERE channel <> 'Discount') AS cu
      FROM sales JOIN (SELECT DISTINCT unique_store_id, channel FROM stores) USING (unique_store_id)
      WHERE week_end_date IS NOT NULL AND dollar_sales IS NOT NULL AND unit_sales IS NOT NULL
      GROUP BY upc_no, week_end_date)
WHERE du > 0 AND cu > 0 GROUP BY upc_no""")

WEIGHTED_DISTRIBUTION_SQL = _over_sales_stores("""
, per_store AS (SELECT retail_group, unique_store_id, upc_no, week_end_date, sum(unit_sales) AS u
                FROM sales WHERE week_end_date IS NOT NULL GROUP BY ALL HAVING sum(unit_sales) > 0),
totals AS (SELECT unique_store_id, week_end_date, coalesce(sum(dollar_sales::DECIMAL(18, 2)), 0) AS total
           FROM sales GROUP BY ALL),
listed AS (SELECT DISTINCT unique_store_id, banner FROM stores),
active AS (SELECT retail_group, banner, week_end_date, count(*) AS n, sum(total) AS total
           FROM (SELECT DISTINCT retail_group, unique_store_id, week_end_date FROM per_store)
           JOIN totals USING (unique_store_id, week_end_date) JOIN listed USING (unique_store_id) GROUP BY ALL),
selling AS (SELECT retail_group, banner, upc_no, week_end_date, count(*) AS n, sum(total) AS total
            FROM per_store JOIN totals USING (unique_store_id, week_end_date) JOIN listed USING (unique_store_id) GROUP BY ALL)
SELECT s.retail_group, s.banner, s.upc_no, s.week_end_date, s.n AS stores_selling, s.n / a.n AS distribution,
       CASE WHEN a.total <> 0 THEN s.total::DOUBLE / a.total::DOUBLE END AS weighted_distribution
FROM selling s JOIN active a ON s.retail_group = a.retail_group AND s.week_end_date = a.week_end_date
                            AND s.banner IS NOT DISTINCT FROM a.banner""")

STORE_REPORTING_GAPS_SQL = _over_sales("""
, reported AS (SELECT DISTINCT retail_group, unique_store_id, week_index
               FROM sales JOIN retail_weeks ON week_end_date = end_week WHERE unique_store_id IS NOT NULL),
spans AS (SELECT retail_group, unique_store_id, min(week_index) AS lo,
                 max(max(week_index)) OVER (PARTITION BY retail_group) AS hi
          FROM reported GROUP BY retail_group, unique_store_id),
missing AS (SELECT s.*, w.week_index, w.end_week,
                   w.week_index - row_number() OVER (PARTITION BY unique_store_id ORDER BY w.week_index) AS run
            FROM spans s JOIN retail_weeks w ON w.week_index BETWEEN lo AND hi
            WHERE NOT EXISTS (SELECT 1 FROM reported r WHERE r.unique_store_id = s.unique_store_id AND r.week_index = w.week_index))
SELECT retail_group, unique_store_id, min(end_week) AS first_missing, max(end_week) AS last_missing, count(*) AS weeks,
       max(week_index) = any_value(hi) AS still_open
FROM missing GROUP BY retail_group, unique_store_id, run""")

LEADING_BRANDS_SQL = _over_sales("""
, named AS (SELECT upc AS upc_no, min(category) AS category, min(brand) AS brand
            FROM product_master GROUP BY upc HAVING min(category) IS NOT NULL),
sums AS (SELECT category, brand, coalesce(sum(dollar_sales::DECIMAL(18, 2)), 0) AS d
         FROM sales JOIN named USING (upc_no) GROUP BY category, brand)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY d DESC, brand)::INTEGER AS rank, brand, d::DOUBLE AS dollar_sales,
       CASE WHEN total <> 0 THEN d::DOUBLE / total::DOUBLE END AS share
FROM (SELECT *, sum(d) OVER (PARTITION BY category) AS total FROM sums) WHERE brand IS NOT NULL
QUALIFY rank <= 5""")

PROMO_EVENTS_SQL = _over_promo("""
SELECT retail_group, banner, upc_no, min(week_end_date) AS first_week_end, max(week_end_date) AS last_week_end, count(*) AS weeks,
       min(avg_price) AS lowest_price, max(pct_off) AS deepest_pct_off, sum(dollar_sales::DECIMAL(18, 2))::DOUBLE AS dollar_sales,
       sum(unit_sales)::BIGINT AS unit_sales
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY retail_group, banner, upc_no ORDER BY week_index) AS event
      FROM (SELECT *, coalesce(week_index - lag(week_index) OVER (PARTITION BY retail_group, banner, upc_no ORDER BY week_index) <> 1,
                               true) AS starts
            FROM promo WHERE is_promo_week))
GROUP BY retail_group, banner, upc_no, event""")

PROMO_CALENDAR_COVERAGE_SQL = _over_promo("""
SELECT retail_group, banner, upc_no, min(week_index) AS first_week, max(week_index) AS last_week, count(*) AS weeks_sold,
       (SELECT count(*) FROM retail_weeks w WHERE w.week_index BETWEEN min(p.week_index) AND max(p.week_index)) - count(*) AS missing_weeks,
       count(*) FILTER (WHERE oldest < week_index - 13) AS stretched_weeks
FROM (SELECT *, min(week_index) OVER (PARTITION BY retail_group, banner, upc_no ORDER BY week_index
                                      ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS oldest FROM promo) p
GROUP BY retail_group, banner, upc_no""")

CATEGORY_PROMO_READOUT_SQL = _over_promo("""
SELECT retail_group, category, coalesce(sum(d), 0)::DOUBLE AS total_sales,
       coalesce(sum(d) FILTER (WHERE is_promo_week), 0)::DOUBLE AS promo_sales,
       CASE WHEN sum(d) <> 0 THEN coalesce(sum(d) FILTER (WHERE is_promo_week), 0)::DOUBLE / sum(d)::DOUBLE END AS promo_share,
       count(*) FILTER (WHERE pct_off_bucket <> 'Regular') AS weeks_5_plus,
       count(*) FILTER (WHERE pct_off_bucket IN ('10-20%', '20%+')) AS weeks_10_plus,
       count(*) FILTER (WHERE pct_off_bucket = '20%+') AS weeks_20_plus
FROM (SELECT *, dollar_sales::DECIMAL(18, 2) AS d FROM promo)
LEFT JOIN (SELECT upc, min(category) AS category FROM product_master GROUP BY upc) ON upc = upc_no
GROUP BY retail_group, category""")

DOUBLE_COUNTED_SALES_SQL = _with(_SALES[0], _SALES[1], _SALES[2]) + """
, loaded AS (SELECT *, rank() OVER (PARTITION BY retail_group, store_id, upc_int, week_end
                                    ORDER BY file_modified DESC, source_file DESC) = 1 AS valid
             FROM typed_sales
             WHERE store_id IS NOT NULL AND upc_int IS NOT NULL AND week_end IS NOT NULL
               AND NOT (dollar_text IS NOT NULL AND dollars IS NULL) AND NOT (unit_text IS NOT NULL AND units IS NULL)),
kept AS (SELECT retail_group, week_end, coalesce(sum(dollars::DECIMAL(18, 2)), 0) AS d, coalesce(sum(units), 0) AS u
         FROM (SELECT DISTINCT retail_group, store_id, upc_int, week_end, product, upc, dollars, units, unique_id FROM loaded WHERE valid)
         GROUP BY ALL),
every AS (SELECT retail_group, week_end, coalesce(sum(dollars::DECIMAL(18, 2)), 0) AS d, coalesce(sum(units), 0) AS u FROM loaded GROUP BY ALL)
SELECT retail_group, week_end AS week_end_date, e.d::DOUBLE AS loaded_sales, k.d::DOUBLE AS valid_sales, e.u::BIGINT AS loaded_units,
       k.u::BIGINT AS valid_units, CASE WHEN k.d <> 0 THEN e.d::DOUBLE / k.d::DOUBLE - 1 END AS excess_share
FROM every e JOIN kept k USING (retail_group, week_end)"""

SPIKE_DRIVEN_PROMOTIONS_SQL = _over_promo("""
SELECT a.retail_group, a.banner, a.upc_no, a.week_end_date, a.dollar_sales, a.avg_price, a.max_price_14w, s.second AS second_price,
       s.spike AS spike_week_end
FROM (SELECT *, row_number() OVER (PARTITION BY retail_group, banner, upc_no ORDER BY week_index) AS n FROM promo) a,
LATERAL (SELECT (list(b.avg_price ORDER BY b.avg_price DESC))[2] AS second, arg_max(b.week_end_date, b.avg_price) AS spike
         FROM (SELECT *, row_number() OVER (PARTITION BY retail_group, banner, upc_no ORDER BY week_index) AS n FROM promo) b
         WHERE b.retail_group = a.retail_group AND b.banner IS NOT DISTINCT FROM a.banner AND b.upc_no IS NOT DISTINCT FROM a.upc_no
           AND b.n BETWEEN a.n - 13 AND a.n AND b.avg_price IS NOT NULL) s
WHERE a.is_promo_week AND (s.second IS NULL OR round(a.avg_price * 100)::BIGINT * 100 > round(s.second * 100)::BIGINT * 95)""")

PROMO_EVENT_UPLIFT_SQL = PROMO_EVENTS_SQL.replace("\nSELECT retail_group, banner, upc_no, min(week_end_date)",
                                                  "\n, events AS (SELECT retail_group, banner, upc_no, min(week_end_date)", 1) + """),
ordinary AS (SELECT * FROM promo WHERE is_promo_week IS NOT TRUE AND unit_sales IS NOT NULL AND dollar_sales IS NOT NULL),
matched AS (SELECT e.*, o.unit_sales AS u, o.dollar_sales AS d,
                   row_number() OVER (PARTITION BY e.retail_group, e.banner, e.upc_no, e.first_week_end ORDER BY o.week_end_date DESC) AS n
            FROM events e LEFT JOIN ordinary o ON o.retail_group = e.retail_group AND o.banner IS NOT DISTINCT FROM e.banner
                 AND o.upc_no IS NOT DISTINCT FROM e.upc_no AND o.week_end_date < e.first_week_end)
SELECT retail_group, banner, upc_no, first_week_end, any_value(weeks) AS weeks, count(u) AS baseline_weeks,
       round(any_value(unit_sales) - any_value(weeks) * avg(u), 4) AS extra_units,
       round(any_value(dollar_sales) - any_value(weeks) * avg(d), 4) AS extra_sales
FROM matched WHERE n <= 4 GROUP BY retail_group, banner, upc_no, first_week_end"""

PRICE_ELASTICITY_SQL = _over_promo("""
, logs AS (SELECT retail_group, banner, upc_no, ln(avg_price) AS x, ln(unit_sales) AS y FROM promo WHERE avg_price > 0 AND unit_sales > 0),
moves AS (SELECT *, x - avg(x) OVER s AS dx, y - avg(y) OVER s AS dy, min(x) OVER s <> max(x) OVER s AS moved
          FROM logs WINDOW s AS (PARTITION BY retail_group, banner, upc_no))
SELECT retail_group, subcategory, count(DISTINCT (banner, upc_no)) AS series, count(*) AS weeks,
       sum(dx * dy) FILTER (WHERE moved) / sum(dx * dx) FILTER (WHERE moved) AS elasticity
FROM moves LEFT JOIN (SELECT upc, min(subcategory) AS subcategory FROM product_master GROUP BY upc) ON upc = upc_no
GROUP BY retail_group, subcategory""")

PROMO_CLASHES_SQL = _over_promo("""
SELECT TRY_CAST(upc_no AS BIGINT) AS upc_int, week_end_date, count(DISTINCT retail_group) AS retailers, min(avg_price) AS lowest_price,
       max(avg_price) AS highest_price, (list(retail_group ORDER BY avg_price, retail_group))[1] AS cheapest, sum(unit_sales)::BIGINT AS unit_sales
FROM promo WHERE is_promo_week AND upc_no IS NOT NULL GROUP BY ALL HAVING count(DISTINCT retail_group) >= 2""")

LOST_DISTRIBUTION_SQL = _over_sales("""
, aged AS (SELECT *, max(week_end_date) OVER (PARTITION BY retail_group) - week_end_date AS age FROM sales),
recent AS (SELECT DISTINCT unique_store_id, upc_int FROM aged
           WHERE age < 91 AND unit_sales > 0 AND unique_store_id IS NOT NULL AND upc_int IS NOT NULL),
lost AS (SELECT retail_group, unique_store_id, upc_int, max(week_end_date) FILTER (WHERE unit_sales > 0) AS last_sold,
                coalesce(sum(dollar_sales::DECIMAL(18, 2)), 0) AS d, sum(unit_sales)::BIGINT AS lost_units
         FROM aged a WHERE age >= 91 AND age < 182 AND upc_int IS NOT NULL
           AND unique_store_id IN (SELECT unique_store_id FROM recent)
           AND NOT EXISTS (SELECT 1 FROM recent r WHERE r.unique_store_id = a.unique_store_id AND r.upc_int = a.upc_int)
         GROUP BY ALL HAVING sum(unit_sales) > 0)
SELECT row_number() OVER (ORDER BY d DESC, unique_store_id, upc_int)::INTEGER AS rank, retail_group, unique_store_id, upc_int, last_sold,
       d::DOUBLE AS lost_sales, lost_units
FROM lost QUALIFY rank <= 100""")

# Query name -> reference statement, for the queries stated here.
REFERENCE_SQL = {
    "build_sales_mart": SALES_FACT_SQL,
    "build_stores_mart": STORES_DIMENSION_SQL,
    "promo_mart": PROMO_TABLE_SQL,
    "weekly_prices": WEEKLY_PRICES_SQL,
    "promo_overview": PROMO_OVERVIEW_SQL,
    "weekly_trend": WEEKLY_TREND_SQL,
    "pivot_bucket_counts": PIVOT_BUCKET_COUNTS_SQL,
    "top_promoted_products": TOP_PROMOTED_PRODUCTS_SQL,
    "promo_lift": PROMO_LIFT_SQL,
    "price_comparison": PRICE_COMPARISON_SQL,
    "promo_depth_histogram": PROMO_DEPTH_HISTOGRAM_SQL,
    "points_of_distribution": POINTS_OF_DISTRIBUTION_SQL,
    "orphan_sales": ORPHAN_SALES_SQL,
    "composite_key_violations": COMPOSITE_KEY_VIOLATIONS_SQL,
    "expression_violations": EXPRESSION_VIOLATIONS_SQL,
    "relationship_violations": RELATIONSHIP_VIOLATIONS_SQL,
    "sales_surrogate_keys": SALES_SURROGATE_KEYS_SQL,
    "sequential_violations": SEQUENTIAL_VIOLATIONS_SQL,
    "assortment_matrix": ASSORTMENT_MATRIX_SQL,
    "channel_price_gap": CHANNEL_PRICE_GAP_SQL,
    "weighted_distribution": WEIGHTED_DISTRIBUTION_SQL,
    "store_reporting_gaps": STORE_REPORTING_GAPS_SQL,
    "leading_brands": LEADING_BRANDS_SQL,
    "promo_events": PROMO_EVENTS_SQL,
    "promo_calendar_coverage": PROMO_CALENDAR_COVERAGE_SQL,
    "category_promo_readout": CATEGORY_PROMO_READOUT_SQL,
    "double_counted_sales": DOUBLE_COUNTED_SALES_SQL,
    "spike_driven_promotions": SPIKE_DRIVEN_PROMOTIONS_SQL,
    "promo_event_uplift": PROMO_EVENT_UPLIFT_SQL,
    "price_elasticity": PRICE_ELASTICITY_SQL,
    "promo_clashes": PROMO_CLASHES_SQL,
    "lost_distribution": LOST_DISTRIBUTION_SQL,
}
