-- Store lists (header-aligned cells) plus fcl stores derived from its sales.
store_lines AS (
    SELECT source_file, line_no, line, split_part(source_file, '/', 2) AS retailer,
           CASE split_part(source_file, '/', 2) WHEN 'ccl' THEN 3 WHEN 'sobeys' THEN 7 ELSE 0 END + 1 AS header_line,
           list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
               lambda f: nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS f
    FROM store_list_lines
    WHERE split_part(source_file, '/', 2) IN ('ccl', 'pfg', 'sobeys', 'lcl', 'metro')
),
store_headers AS (
    SELECT source_file, list_transform(f, lambda x: trim(x)) AS names
    FROM store_lines WHERE line_no = header_line
),
store_rows AS (
    SELECT l.retailer, l.source_file, l.line_no AS row_no, h.names, l.f
    FROM store_lines l JOIN store_headers h USING (source_file)
    WHERE l.line_no > l.header_line
      AND NOT list_bool_and(list_transform(l.f, lambda x: x IS NULL OR x = ''))
      AND NOT list_bool_and(list_transform(range(1, len(h.names) + 1),
                                           lambda i: h.names[i] IS NULL OR coalesce(trim(l.f[i]) = h.names[i], false)))
),
store_cells AS (
    SELECT retailer, source_file, row_no,
           map_from_entries(list_filter(list_transform(range(1, len(names) + 1),
               lambda i: {'k': names[i], 'v': f[i]}), lambda e: e.k IS NOT NULL)) AS c
    FROM store_rows
),
listed_stores AS (
    SELECT CASE retailer WHEN 'ccl' THEN c['Geography'] WHEN 'pfg' THEN c['Store Name']
                         WHEN 'sobeys' THEN c['Geography'] ELSE c['Store Name'] END AS store_name,
           CASE retailer WHEN 'ccl' THEN c['Store Number'] WHEN 'pfg' THEN c['Store Number']
                         WHEN 'sobeys' THEN c['Store No'] WHEN 'lcl' THEN c['Store No']
                         ELSE c['Operational Site'] END AS store_id,
           CASE retailer WHEN 'ccl' THEN c['Division Name'] WHEN 'pfg' THEN c['Banner Name']
                         WHEN 'sobeys' THEN c['Banners Name']
                         ELSE (CASE lower(CASE retailer WHEN 'lcl' THEN c['Store Banner'] ELSE c['Banner Description'] END)
                                 WHEN 'nofrills' THEN 'NoFrills' WHEN 'no name store' THEN 'no name'
                                 WHEN 'food basics' THEN 'Food Basics'
                                 ELSE CASE retailer WHEN 'lcl' THEN c['Store Banner'] ELSE c['Banner Description'] END END)
           END AS banner,
           CASE retailer WHEN 'ccl' THEN 'AB'
                         WHEN 'pfg' THEN CASE c['Province Name']
                             WHEN 'ALBERTA' THEN 'AB' WHEN 'BRITISH COLUMBIA' THEN 'BC' WHEN 'MANITOBA' THEN 'MB'
                             WHEN 'NEW BRUNSWICK' THEN 'NB' WHEN 'NEWFOUNDLAND AND LABRADOR' THEN 'NL'
                             WHEN 'NORTHWEST TERRITORIES' THEN 'NT' WHEN 'NOVA SCOTIA' THEN 'NS' WHEN 'NUNAVUT' THEN 'NU'
                             WHEN 'ONTARIO' THEN 'ON' WHEN 'PRINCE EDWARD ISLAND' THEN 'PE' WHEN 'QUEBEC' THEN 'QC'
                             WHEN 'SASKATCHEWAN' THEN 'SK' WHEN 'YUKON' THEN 'YT' END
                         WHEN 'sobeys' THEN c['Province Name'] WHEN 'lcl' THEN c['Prv'] ELSE c['Province'] END AS province,
           CASE retailer WHEN 'ccl' THEN 'Calgary Coop' WHEN 'pfg' THEN 'Pattison Food Group'
                         WHEN 'sobeys' THEN 'Sobeys' WHEN 'lcl' THEN 'Loblaw' ELSE 'Metro' END AS retail_group
    FROM store_cells
),
fcl_stores AS (
    SELECT min({'n': trim(store_name), 'p': upper(trim(province))}).n AS store_name, store_number AS store_id,
           'Federated Coop' AS banner, min({'n': trim(store_name), 'p': upper(trim(province))}).p AS province,
           'Federated Coop' AS retail_group
    FROM fcl_export
    WHERE store_number IS NOT NULL AND product_name IS NOT NULL AND upc IS NOT NULL
      AND NOT coalesce(dollar_sales = '0' AND unit_sales = '0', false)
    GROUP BY store_number
),
stores AS (
    SELECT s.store_name, s.store_id, s.banner, s.province, s.retail_group,
           s.retail_group || '|' || s.store_id AS unique_store_id,
           CASE WHEN s.banner IN (SELECT discount_banner FROM discount_banners) THEN 'Discount' ELSE 'Conventional' END AS channel
    FROM (SELECT * FROM listed_stores UNION ALL SELECT * FROM fcl_stores) s
)
