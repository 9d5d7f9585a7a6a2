-- Typed sales: conversions that fail send the row to quarantine.
typed_sales AS (
    SELECT *,
           CASE WHEN regexp_full_match(upc, '[0-9]+') THEN TRY_CAST(upc AS BIGINT) END AS upc_int,
           TRY_CAST(CASE WHEN code = 'lcl' THEN replace(replace(dollar_text, '$', ''), ',', '') ELSE dollar_text END AS DOUBLE) AS dollars,
           TRY_CAST(unit_text AS BIGINT) AS units,
           coalesce(week_date,
                    CASE WHEN code = 'metro' THEN try_strptime(week_text, '%m/%d/%Y')::DATE
                         ELSE try_strptime(week_text, '%Y-%m-%d')::DATE END) AS week_end
    FROM raw_sales
),
sales AS (
    SELECT store_id, product, upc AS upc_no, upc_int, dollars AS dollar_sales, units AS unit_sales,
           week_end AS week_end_date, retail_group,
           retail_group || '|' || store_id AS unique_store_id,
           retail_group || '|' || store_id || '|' || upc AS pod
    FROM typed_sales
    WHERE NOT (upc IS NOT NULL AND upc_int IS NULL)
      AND NOT (dollar_text IS NOT NULL AND dollars IS NULL)
      AND NOT (unit_text IS NOT NULL AND units IS NULL)
      AND NOT (week_text IS NOT NULL AND week_end IS NULL)
)
