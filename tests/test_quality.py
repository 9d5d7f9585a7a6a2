"""Every check has a passing and a failing case on small made-up tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from promoscope.operators import quality as q


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_not_null_unique_accepted(spark):
    df = _df(spark, [("a", "X"), ("a", None), (None, "Y"), ("b", "Z")], "k string, v string")
    assert q.check_not_null(df, "v").count() == 1
    assert q.check_not_null(df.filter("v is not null"), "v").count() == 0
    assert [tuple(r) for r in q.check_unique(df, "k").collect()] == [("a", 2)]
    assert q.check_unique(df.filter("k = 'b'"), "k").count() == 0
    assert sorted(tuple(r) for r in q.check_accepted_values(df, "v", ["X", "Y"]).collect()) == [("Z", 1)]
    assert q.check_accepted_values(df, "v", ["X", "Y", "Z"]).count() == 0


def test_relationships_and_combination(spark):
    child = _df(spark, [("a",), ("b",), (None,)], "k string")
    parent = _df(spark, [("a",)], "id string")
    assert [r["k"] for r in q.check_relationships(child, "k", parent, "id").collect()] == ["b"]
    assert q.check_relationships(child.filter("k = 'a'"), "k", parent, "id").count() == 0
    combo = _df(spark, [(1, None), (1, None), (1, 2)], "a int, b int")
    assert [tuple(r) for r in q.check_unique_combination(combo, ["a", "b"]).collect()] == [(1, None, 2)]
    assert q.check_unique_combination(combo.filter("b = 2"), ["a", "b"]).count() == 0


def test_expression_null_passes(spark):
    df = _df(spark, [(1.0, 1), (-1.0, 1), (None, 1), (None, -1)], "d double, u long")
    assert q.check_expression(df, "d >= 0 and u >= 0").count() == 2


def test_range_least_one_constant_empty_proportion(spark):
    df = _df(spark, [("g1", None, "A", " ", 1.0), ("g1", None, "A", "x", 200.0),
                     ("g2", "ON", "A", "", None), ("g2", "BC", "B", None, 5.0)],
             "g string, p string, b string, s string, x double")
    assert q.check_range(df, "x", 0, 100).count() == 1
    assert [r["g"] for r in q.check_at_least_one(df, "p", ["g"]).collect()] == ["g1"]
    assert [tuple(r) for r in q.check_not_constant(df, "b", ["g"]).collect()] == [("g1", "A")]
    assert q.check_not_empty_string(df, "s").count() == 2
    assert q.check_not_empty_string(df, "s", trim_whitespace=False).count() == 1
    props = {r["g"]: r["not_null_proportion"] for r in
             q.check_not_null_proportion(df, "p", 0.99, 1.0, ["g"]).collect()}
    assert props == {"g1": 0.0}
    assert [r["b"] for r in q.check_not_accepted_values(df, "b", ["B", "Q"]).collect()] == ["B"]


def test_recency_and_sequence(spark):
    df = _df(spark, [("g1", dt.date(2025, 1, 1)), ("g2", dt.date(2025, 12, 31)), ("g3", None)],
             "g string, d date")
    late = {r["g"] for r in q.check_recency(df, "d", "2026-01-05", 14, ["g"]).collect()}
    assert late == {"g1", "g3"}
    seq = _df(spark, [("s", 1), ("s", 2), ("s", 4), ("t", 7)], "s string, i long")
    bad = [(r["s"], r["i"], r["previous_i"]) for r in q.check_sequential(seq, "i", 1, ["s"]).collect()]
    assert bad == [("s", 4, 2)]


def test_exclusive_ranges(spark):
    d = dt.date
    ok = _df(spark, [(d(2024, 1, 1), d(2024, 1, 8)), (d(2024, 1, 8), d(2024, 1, 15))], "lo date, hi date")
    assert q.check_exclusive_ranges(ok, "lo", "hi", gaps="not_allowed").count() == 0
    gap = _df(spark, [(d(2024, 1, 1), d(2024, 1, 7)), (d(2024, 1, 8), d(2024, 1, 15)),
                      (d(2024, 1, 20), d(2024, 1, 20))], "lo date, hi date")
    assert q.check_exclusive_ranges(gap, "lo", "hi", gaps="not_allowed").count() == 3


def test_counts_cardinality_equality(spark):
    a = _df(spark, [("x",), ("x",), (None,)], "g string")
    b = _df(spark, [("x",), ("y",), (None,)], "g string")
    diff = {(r["g"], r["count_a"], r["count_b"]) for r in q.check_equal_rowcount(a, b, ["g"]).collect()}
    assert diff == {("x", 2, 1), ("y", 0, 1)}
    assert {r["g"] for r in q.check_fewer_rows(a, b, ["g"]).collect()} == {"x", None}
    card = {(r["which_diff"], r["g"], r["num_rows"]) for r in q.check_cardinality(a, "g", b, "g").collect()}
    assert card == {("a_minus_b", "x", 2), ("b_minus_a", "x", 1), ("b_minus_a", "y", 1)}
    fa = _df(spark, [(1, 1.001), (2, 2.0)], "id int, f double")
    fb = _df(spark, [(1, 1.0), (2, 2.0)], "id int, f double")
    assert q.check_equality(fa, fb, ["id", "f"], {"f": 2}).count() == 0
    assert q.check_equality(fa, fb, ["id", "f"]).count() == 2


def test_equality_finds_the_one_changed_row(spark):
    a = spark.range(5000).selectExpr("id", "id % 7 as v", "'x' as note").withColumn("gone", F.lit(1))
    b = spark.range(5000).selectExpr("id", "if(id = 4321, -1, id % 7) as v", "'x' as note").withColumn("gone", F.lit(2))
    assert q.check_equality(a, a).isEmpty()
    assert q.check_equality(a, b, exclude_columns=["v", "gone"]).isEmpty()
    found = sorted(tuple(r) for r in q.check_equality(a, b, exclude_columns=["gone"]).collect())
    assert found == [("a_minus_b", 4321, 2, "x"), ("b_minus_a", 4321, -1, "x")]
    twice = a.unionAll(a.filter("id < 10"))      # repeated rows make no difference between sets
    assert q.check_equality(a, twice).isEmpty() and q.check_equality(a.limit(0), a).count() == 5000


def test_equality_never_sends_a_table_to_the_driver(spark, capsys):
    a, b = spark.range(50).selectExpr("id", "id % 7 as v"), spark.range(50).selectExpr("id", "id % 5 as v")
    q.check_equality(a, b).explain()
    q.check_cardinality(a, "v", b, "v").explain()
    plans = capsys.readouterr().out
    assert "Aggregate" in plans and "Broadcast" not in plans


def test_report_counts_failures_and_rejects_unknown_columns(spark):
    df = _df(spark, [("a", 1.0), ("a", -1.0), (None, None)], "k string, d double")
    rules = [q.Rule("t", "not_null", ("k",)), q.Rule("t", "unique", ("k",)),
             q.Rule("t", "expression", ("d",), expression="d >= 0")]
    got = {(r["check_name"], r["failures"]) for r in q.quality_report({"t": df}, rules).collect()}
    assert got == {("not_null", 1), ("unique", 2), ("expression", 1)}
    try:
        q.quality_report({"t": df}, [q.Rule("t", "not_null", ("missing",))])
    except ValueError:
        pass
    else:
        raise AssertionError("a rule on a missing column must fail the report")
