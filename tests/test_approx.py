"""Estimated counts: small groups are exact, whatever the grouping columns hold."""

from __future__ import annotations

from promoscope.operators.approx import pod_count_estimate


def test_small_groups_are_counted_exactly_and_large_ones_estimated(spark):
    rows = [("A", "p1", 1), ("A", "p1", 2), ("A", "p2", 0), (None, "p1", 1), (None, "p3", 1), ("C", "p1", None)]
    rows += [("B", f"p{i}", 1) for i in range(500)]
    sales = spark.createDataFrame(rows, "g string, pod string, unit_sales int")
    got = {r["g"]: (r["pods_estimate"], r["rows"])
           for r in pod_count_estimate(sales, by=("g",), exact_below=100).collect()}
    assert {g: got[g] for g in ("A", None, "C")} == {"A": (1, 3), None: (2, 2), "C": (0, 1)}
    assert got["B"][1] == 500 and abs(got["B"][0] - 500) <= 50
