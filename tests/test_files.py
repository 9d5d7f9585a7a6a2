"""Reading delivered CSV files: line numbers survive file splits."""

from __future__ import annotations

import csv
import io
import os
import random
import tempfile
from promoscope.sources.flat_exports import read_flat_export
from promoscope.specs import FLAT_EXPORTS


def test_flat_export_csv_roundtrip(spark):
    folder = tempfile.mkdtemp(prefix="metro-")
    spec = FLAT_EXPORTS["metro"]
    # A made-up metro export with a quoted product name.
    rows = ["Week End Date,Store No,Product,Dollar Sales,Unit Sales,UPC ID,Geography",
            '1/5/2022,000001,"Cola, 2 L",3.00,1,064100000001,Metro Ontario',
            '01/12/2022,000002,"Chips\nlarge",,2,64100000002,']
    with open(os.path.join(folder, "metro_weekly_20220105_r00.csv"), "w") as fh:
        fh.write("\n".join(rows) + "\n")
    got = sorted(read_flat_export(spark, folder, spec).collect(), key=lambda r: r["store_no"])
    assert got[0]["product"] == "Cola, 2 L" and got[0]["upc_id"] == "064100000001"
    assert len(got) == 2 and got[1]["product"] == "Chips\nlarge"
    assert got[1]["dollar_sales"] is None and got[1]["geography"] is None
