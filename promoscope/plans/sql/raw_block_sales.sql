-- Block-report data lines of ccl, pfg and sobeys with their week date.
-- Fields are split as CSV (double-quote quoting) on the file's delimiter.
raw_block_lines AS (
    SELECT source_file, line_no, line, file_modified,
           split_part(source_file, '/', 2) AS code,
           CASE WHEN split_part(source_file, '/', 2) IN ('ccl', 'pfg')
                THEN try_strptime(nullif(regexp_extract(line, 'Time:Week Ending (\d{2}-\d{2}-\d{2})', 1), ''), '%m-%d-%y')::DATE
                ELSE try_strptime(nullif(regexp_extract(line, 'Time:Promo Week Ending (\d{6})', 1), ''), '%m%d%y')::DATE
           END AS marker_date
    FROM report_lines
    WHERE split_part(source_file, '/', 2) IN ('ccl', 'pfg', 'sobeys')
),
raw_block_dated AS (
    SELECT *,
           last_value(marker_date IGNORE NULLS) OVER (
               PARTITION BY source_file ORDER BY line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS week_date,
           max(CASE WHEN starts_with(line, 'Geography;') THEN 1 ELSE 0 END)
               OVER (PARTITION BY source_file) AS semicolon_file
    FROM raw_block_lines
),
raw_block_split AS (
    SELECT *,
           list_transform(
               CASE WHEN semicolon_file = 1
                    THEN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;"]*);', 1)
                    ELSE regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) END,
               lambda f: nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')
           ) AS f
    FROM raw_block_dated
),
raw_block_sales AS (
    SELECT CASE code WHEN 'ccl' THEN 'Calgary Coop' WHEN 'pfg' THEN 'Pattison Food Group' ELSE 'Sobeys' END AS retail_group,
           code, source_file, line_no, file_modified,
           f[1] AS geography, f[2] AS product, f[3] AS upc, f[4] AS dollar_sales, f[5] AS unit_sales,
           week_date,
           CASE WHEN code = 'sobeys' THEN nullif(regexp_extract(f[1], 'Store (\d+)', 1), '') END AS store_id
    FROM raw_block_split
    WHERE f[1] IS NOT NULL AND f[2] IS NOT NULL AND f[3] IS NOT NULL
      AND f[1] <> 'Geography'
      AND NOT (starts_with(f[1], 'Product & Geography Sales Metrics') OR starts_with(f[1], 'Brand')
               OR starts_with(f[1], 'Sobeys Brand') OR starts_with(f[1], 'Sales Organizations')
               OR starts_with(f[1], 'Sobeys Sales Organizations') OR starts_with(f[1], 'Vendor')
               OR starts_with(f[1], 'Time:Week Ending') OR starts_with(f[1], 'Time:Promo Week Ending'))
      AND NOT (code IN ('ccl', 'pfg') AND coalesce(f[4] = '0' AND f[5] = '0', false))
)
