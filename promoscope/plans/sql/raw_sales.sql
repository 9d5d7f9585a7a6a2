-- All six retailers' loaded raw rows in one shape.
raw_sales AS (
    SELECT retail_group, code, source_file, line_no, file_modified,
           coalesce(store_id, CASE WHEN code <> 'sobeys' THEN geography END) AS store_id,
           product, upc, dollar_sales AS dollar_text, unit_sales AS unit_text,
           NULL::VARCHAR AS week_text, week_date,
           code || '|' || upc || '|' || coalesce(store_id, CASE WHEN code <> 'sobeys' THEN geography END)
               || '|' || strftime(week_date, '%Y-%m-%d') AS unique_id
    FROM raw_block_sales
    UNION ALL
    SELECT 'Federated Coop', 'fcl', source_file, NULL, file_modified, store_number, product_name, upc,
           dollar_sales, unit_sales, week_end_date, NULL::DATE,
           'fcl|' || upc || '|' || store_number || '|' || week_end_date || '|' || promotion_type_name
    FROM fcl_export
    WHERE store_number IS NOT NULL AND product_name IS NOT NULL AND upc IS NOT NULL
      AND NOT coalesce(dollar_sales = '0' AND unit_sales = '0', false)
    UNION ALL
    SELECT 'Loblaw', 'lcl', source_file, NULL, file_modified, site_number, article_upc_description, upc,
           sales, units, week_end_date, NULL::DATE,
           'lcl|' || upc || '|' || site_number || '|' || week_end_date
    FROM lcl_export
    WHERE site_number IS NOT NULL AND article_upc_description IS NOT NULL AND upc IS NOT NULL
      AND NOT coalesce(sales = '0' AND units = '0', false)
    UNION ALL
    SELECT 'Metro', 'metro', source_file, NULL, file_modified, store_no, product, upc_id,
           dollar_sales, unit_sales, week_end_date, NULL::DATE,
           'metro|' || upc_id || '|' || store_no || '|' || week_end_date
    FROM metro_export
    WHERE store_no IS NOT NULL AND product IS NOT NULL AND upc_id IS NOT NULL
      AND NOT coalesce(dollar_sales = '0' AND unit_sales = '0', false)
)
