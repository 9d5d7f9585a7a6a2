-- Weekly prices per series and the 14-row reference price, in integer cents.
-- Division rounds half away from zero: sign * ((2|a| + |b|) // (2|b|)).
promo_weekly AS (
    SELECT t.retail_group, t.banner, s.upc_no, min(s.product) AS product, s.week_end_date,
           w.week_index::BIGINT AS week_index,
           sum(round(s.dollar_sales * 100)::BIGINT) AS d_c, sum(s.unit_sales) AS u
    FROM sales s
    JOIN stores t ON s.unique_store_id = t.unique_store_id
    JOIN retail_weeks w ON s.week_end_date = w.end_week
    GROUP BY ALL
),
promo_priced AS (
    SELECT *, CASE WHEN u <> 0 THEN sign(d_c) * sign(u) * ((2 * abs(d_c) + abs(u)) // (2 * abs(u))) END AS p_c
    FROM promo_weekly
),
promo_ref AS (
    SELECT *, max(p_c) OVER (PARTITION BY retail_group, banner, upc_no ORDER BY week_index
                             ROWS BETWEEN {rows_before} PRECEDING AND CURRENT ROW) AS m_c
    FROM promo_priced
),
promo AS (
    SELECT retail_group, banner, upc_no, product, week_end_date, week_index,
           d_c / 100.0 AS dollar_sales, u::BIGINT AS unit_sales, p_c / 100.0 AS avg_price,
           m_c / 100.0 AS max_price_14w,
           CASE WHEN m_c <> 0 THEN sign(m_c - p_c) * sign(m_c)
                    * ((2 * abs((m_c - p_c) * 10000) + abs(m_c)) // (2 * abs(m_c))) / 10000.0 END AS pct_off,
           CASE WHEN m_c IS NULL OR m_c = 0 OR NOT coalesce(100 * p_c <= 95 * m_c, false) THEN 'Regular'
                WHEN (m_c - p_c) * 100 * sign(m_c) >= 20 * abs(m_c) THEN '20%+'
                WHEN (m_c - p_c) * 100 * sign(m_c) >= 10 * abs(m_c) THEN '10-20%'
                WHEN (m_c - p_c) * 100 * sign(m_c) >= 5 * abs(m_c) THEN '5-10%'
                ELSE 'Regular' END AS pct_off_bucket,
           100 * p_c <= 95 * m_c AS is_promo_week
    FROM promo_ref
)
