"""Block-report parsing: markers, delimiters, quoting, noise and split carry."""

from __future__ import annotations

import datetime as dt

from promoscope.sources.block_reports import parse_block_reports

# A made-up ccl report: label lines, two weekly blocks, a quoted product name
# with a comma, an all-zero row and an invalid marker date.
CCL = [
    "Product & Geography Sales Metrics,,,,",
    "Time:Week Ending 11-06-24,,,,",
    "Vendor:All,,,,",
    "Geography,Product,UPC ID,Dollar Sales,Unit Sales",
    '0001,"Cola, 2 L",064100000001,30.00,10',
    '0002,"Cola, 2 L",064100000001,0,0',
    ",,,,",
    "Time:Week Ending 11-13-24,,,,",
    "Geography,Product,UPC ID,Dollar Sales,Unit Sales",
    '0001,"Cola, 2 L",064100000001,48.00,20',
    "Time:Week Ending 13-32-24,,,,",
    '0003,"Pizza 12"" Pepperoni",064100000002,7.00,1',
]

# A made-up semicolon-delimited pfg report with a row above any marker.
PFG = [
    "0009;Early;064100000003;1.00;1",
    "Time:Week Ending 01-08-25;;;;",
    "Geography;Product;UPC ID;Dollar Sales;Unit Sales",
    '0004;"Chips; salted";064100000004;3.50;1',
]

# A made-up sobeys report: store ids come from the geography text, zero rows stay.
SOBEYS = [
    "Time:Promo Week Ending 110624,,,,",
    "Geography,Product,UPC No,Dollar Sales All Sales,Unit Sales All Sales",
    "Store 0001 - Town,Cola,064100000001,0,0",
    "Sobeys West Region Total,All Products,ALL,100.00,10",
]


def _lines(spark, files):
    ts = dt.datetime(2024, 12, 1)
    rows = [(path, i + 1, line, ts) for path, lines in files.items()
            for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string, "
                                       "file_modified timestamp")


FILES = {"exports/ccl/CCL_POS_20241113_r00.csv": CCL,
         "exports/pfg/PFG_POS_20250108_r00.csv": PFG,
         "exports/sobeys/SOBEYS_POS_20241106_r00.csv": SOBEYS}


def _parsed(spark, lines_per_split=1 << 16):
    out = parse_block_reports(_lines(spark, FILES), "2025-01-01 00:00:00",
                              lines_per_split=lines_per_split)
    return sorted((r["source_file"], r["line_no"], r["geography"], r["product"], r["upc"],
                   r["dollar_sales"], r["unit_sales"], r["week_date"], r["store_id"],
                   r["unique_id"]) for r in out.collect())


def test_parses_blocks(spark):
    rows = {(r[0].split("/")[1], r[1]): r for r in _parsed(spark)}
    first = rows[("ccl", 5)]
    assert first[3] == "Cola, 2 L" and first[7] == dt.date(2024, 11, 6)
    assert first[9] == "ccl|064100000001|0001|2024-11-06"
    assert ("ccl", 6) not in rows                      # all-zero ccl row dropped
    assert rows[("ccl", 10)][7] == dt.date(2024, 11, 13)
    assert rows[("ccl", 12)][3] == 'Pizza 12" Pepperoni'
    assert rows[("ccl", 12)][7] == dt.date(2024, 11, 13)  # invalid marker keeps the date
    assert rows[("pfg", 1)][7] is None and rows[("pfg", 1)][9] is None
    assert rows[("pfg", 4)][3] == "Chips; salted"
    assert rows[("sobeys", 3)][8] == "0001"               # zero rows stay for sobeys
    assert rows[("sobeys", 4)][8] is None and rows[("sobeys", 4)][9] is None
    assert len(rows) == 7


def test_splits_carry_dates_across_split_boundaries(spark):
    assert _parsed(spark, lines_per_split=2) == _parsed(spark)
    assert _parsed(spark, lines_per_split=1) == _parsed(spark)
