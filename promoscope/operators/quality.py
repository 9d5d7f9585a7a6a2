"""Data-quality checks.

Each check returns its violating rows; an empty result is a pass.  A
predicate that evaluates to NULL is not a violation, except where a check
says so.  Checks are plain DataFrame jobs: filters, grouped counts and
anti-joins, so they run where the data lives and return small results.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promoscope.specs import FRESHNESS_ERROR_HOURS, FRESHNESS_WARN_HOURS


def _cols(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring in more than one row, with ``n_records``."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_records"))
            .filter(F.col("n_records") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with their row counts."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(F.col(column).alias("value_field"))
            .agg(F.count(F.lit(1)).alias("n_records")))


def check_relationships(df: DataFrame, column: str, to: DataFrame, field: str,
                        from_condition: str | None = None,
                        to_condition: str | None = None) -> DataFrame:
    """Rows whose non-NULL ``column`` has no parent ``to.field``.

    Optional SQL conditions restrict either side first.
    """
    child = df.filter(F.col(column).isNotNull())
    if from_condition:
        child = child.filter(F.expr(from_condition))
    parent = to.filter(F.expr(to_condition)) if to_condition else to
    keys = parent.select(F.col(field).alias("_parent_key")).filter(
        F.col("_parent_key").isNotNull()).distinct()
    return child.join(keys, child[column] == keys["_parent_key"], "left_anti")


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations of ``columns`` held by more than one row (NULLs group together)."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records"))
            .filter(F.col("n_records") > 1))


def check_expression(df: DataFrame, expression: str) -> DataFrame:
    """Rows where the SQL predicate is false (NULL passes)."""
    return df.filter(~F.expr(expression))


def source_freshness(df: DataFrame, loaded_at: str, as_of, group_by: str | Sequence[str],
                     warn_hours: float = FRESHNESS_WARN_HOURS,
                     error_hours: float = FRESHNESS_ERROR_HOURS) -> DataFrame:
    """``pass``, ``warn`` or ``error`` per group by the age of its latest load."""
    as_of_ts = F.lit(as_of).cast("timestamp")
    latest = F.max(loaded_at)
    age = (F.unix_micros(as_of_ts) - F.unix_micros(latest)).cast("double") / F.lit(3600e6)
    return (df.groupBy(*_cols(group_by))
            .agg(latest.alias("latest_loaded_at"), age.alias("age_hours"))
            .withColumn("status", F.when(F.col("age_hours") <= warn_hours, F.lit("pass"))
                        .when(F.col("age_hours") <= error_hours, F.lit("warn"))
                        .otherwise(F.lit("error"))))


def check_range(df: DataFrame, column: str, min_value=None, max_value=None,
                inclusive: bool = True) -> DataFrame:
    """Rows whose non-NULL ``column`` lies outside the optional bounds."""
    c = F.col(column)
    outside = F.lit(False)
    if min_value is not None:
        outside = outside | ((c < min_value) if inclusive else (c <= min_value))
    if max_value is not None:
        outside = outside | ((c > max_value) if inclusive else (c >= max_value))
    return df.filter(outside)


def check_at_least_one(df: DataFrame, column: str,
                       group_by: Sequence[str] = ()) -> DataFrame:
    """Groups (or the table) with no non-NULL ``column``, with ``n_rows``."""
    agg = df.groupBy(*group_by).agg(F.count(column).alias("_n"),
                                   F.count(F.lit(1)).alias("n_rows"))
    return agg.filter(F.col("_n") == 0).drop("_n")


def check_not_constant(df: DataFrame, column: str,
                       group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose non-NULL values of ``column`` are one single value."""
    agg = df.groupBy(*group_by).agg(F.count_distinct(column).alias("_n"),
                                   F.min(column).alias(column))
    return agg.filter(F.col("_n") == 1).drop("_n")


def check_not_empty_string(df: DataFrame, column: str,
                           trim_whitespace: bool = True) -> DataFrame:
    """Rows whose ``column`` is the empty string (after trimming spaces)."""
    c = F.trim(F.col(column)) if trim_whitespace else F.col(column)
    return df.filter(c == F.lit(""))


def check_not_null_proportion(df: DataFrame, column: str, at_least: float,
                              at_most: float = 1.0,
                              group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose share of non-NULL ``column`` lies outside the bounds."""
    share = F.count(column).cast("double") / F.count(F.lit(1)).cast("double")
    agg = df.groupBy(*group_by).agg(share.alias("not_null_proportion"))
    p = F.col("not_null_proportion")
    return agg.filter((p < at_least) | (p > at_most))


def check_not_accepted_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Distinct forbidden values present in ``column``."""
    return df.filter(F.col(column).isin(list(values))).select(column).distinct()


def check_recency(df: DataFrame, field: str, as_of, interval_days: int,
                  group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose latest ``field`` is older than ``as_of`` minus the interval."""
    threshold = F.date_sub(F.lit(as_of).cast("date"), interval_days)
    agg = df.groupBy(*group_by).agg(F.max(field).alias("most_recent"))
    return (agg.withColumn("threshold", threshold)
            .filter(F.col("most_recent").isNull() | (F.col("most_recent") < F.col("threshold"))))


def _with_neighbour(df: DataFrame, name: str, column: str, ties: Sequence[str], group_by: Sequence[str], following: bool) -> DataFrame:
    """Add ``column`` of the next or previous row by (column, *ties) as ``name``.

    Without groups, rows are dealt into ranges of ``column``, so that no task orders
    the whole table, and each range hands its nearest value on to the one beside it."""
    pick = F.lead if following else F.lag
    if group_by:
        return df.withColumn(name, pick(column).over(Window.partitionBy(*group_by).orderBy(column, *ties)))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)]
    borders = (df.agg(F.percentile_approx(column, shares)).first()[0] if shares else None) or []
    ranges = F.lit(0)
    if borders:
        ranges = F.size(F.filter(F.array(*(F.lit(b) for b in sorted(set(borders)))), lambda b: b < F.col(column)))
    dealt = df.withColumn("_range", ranges)
    # one row for each range
    edges = dealt.groupBy("_range").agg((F.min if following else F.max)(column).alias("_edge"))
    beside = edges.select("_range", pick("_edge").over(Window.orderBy("_range")).alias("_beside"))
    order = Window.partitionBy("_range").orderBy(column, *ties)
    return (dealt.withColumn("_alone", pick(F.lit(True)).over(order).isNull()).withColumn(name, pick(column).over(order))
            .join(F.broadcast(beside), "_range")
            .withColumn(name, F.when(F.col("_alone"), F.col("_beside")).otherwise(F.col(name)))
            .select(*df.columns, name))


def check_sequential(df: DataFrame, column: str, interval: int = 1,
                     group_by: Sequence[str] = (), datepart: str | None = None) -> DataFrame:
    """Rows whose ``column`` is not the previous row's plus ``interval``.

    With ``datepart`` (such as day, week or month) the interval counts these."""
    before = f"previous_{column}"
    expected = F.col(before) + F.lit(interval) if datepart is None else \
        F.timestamp_add(datepart.upper(), F.lit(interval), F.col(before).cast("timestamp"))
    return (_with_neighbour(df, before, column, (), group_by, following=False)
            .filter(F.col(before).isNotNull() & (F.col(column) != expected)))


def check_exclusive_ranges(df: DataFrame, lower: str, upper: str,
                           partition_by: Sequence[str] = (), gaps: str = "allowed",
                           zero_length_range_allowed: bool = False) -> DataFrame:
    """Ranges that are NULL-bounded, inverted, overlapping or (by ``gaps``)
    separated from the next range.

    ``gaps`` compares the upper bound with the next lower bound: ``allowed``
    needs ``<=``, ``not_allowed`` needs ``=``, ``required`` needs ``<``.
    """
    lo, hi, nl = F.col(lower), F.col(upper), F.col("next_lower_bound")
    inverted = (lo > hi) if zero_length_range_allowed else (lo >= hi)
    follows = {"allowed": hi <= nl, "not_allowed": hi == nl, "required": hi < nl}[gaps]
    bad = lo.isNull() | hi.isNull() | inverted | (nl.isNotNull() & ~follows)
    return _with_neighbour(df, "next_lower_bound", lower, (upper,), partition_by, following=True).filter(F.coalesce(bad, F.lit(True)))


def _full_counts(a: DataFrame, b: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Row counts of ``a`` and ``b`` per group, 0 where a side lacks the group.

    Both sides are stacked and counted in one grouped aggregation, so NULL
    groups match each other and no join is needed.
    """
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    stacked = (a.select(*group_by, one.alias("_a"), zero.alias("_b"))
               .unionByName(b.select(*group_by, zero.alias("_a"), one.alias("_b"))))
    return stacked.groupBy(*group_by).agg(
        F.coalesce(F.sum("_a"), F.lit(0).cast("long")).alias("count_a"),
        F.coalesce(F.sum("_b"), F.lit(0).cast("long")).alias("count_b"))


def check_equal_rowcount(a: DataFrame, b: DataFrame,
                         group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose row counts differ; a group missing on one side counts 0."""
    return _full_counts(a, b, group_by).filter(F.col("count_a") != F.col("count_b"))


def check_fewer_rows(a: DataFrame, b: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups where ``a`` does not have strictly fewer rows than ``b``."""
    return _full_counts(a, b, group_by).filter(F.col("count_a") >= F.col("count_b"))


def check_cardinality(a: DataFrame, column: str, b: DataFrame, field: str) -> DataFrame:
    """(value, count) pairs found on one side only, tagged by side."""
    ca = a.groupBy(F.col(column).alias(column)).agg(F.count(F.lit(1)).alias("num_rows"))
    cb = b.groupBy(F.col(field).alias(column)).agg(F.count(F.lit(1)).alias("num_rows"))
    return _on_one_side(ca, cb)


def _on_one_side(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows that only ``a`` or only ``b`` has, tagged by side; NULLs compare equal.

    One aggregation over both tables: a join could broadcast a table whose files are
    small but whose rows fill the driver's memory.
    """
    sides = (a.withColumn("_side", F.lit(1)).unionByName(b.withColumn("_side", F.lit(2)))
             .groupBy(*a.columns).agg(F.min("_side").alias("_first"), F.max("_side").alias("_last")))
    return sides.filter("_first = _last").select(
        F.when(F.col("_first") == 1, "a_minus_b").otherwise("b_minus_a").alias("which_diff"), *a.columns)


def _differing_buckets(a: DataFrame, b: DataFrame, bucket: Column, least: int) -> list[int]:
    """Buckets in which the checksums over the rows of ``a`` and ``b`` differ: at most one entry each."""
    def signed(df: DataFrame, sign: int) -> DataFrame:
        checksum = F.xxhash64(F.lit(least), *df.columns)     # apart from the hash that picks the bucket
        return df.select(bucket.alias("bucket"), (F.shiftright(checksum, 32) * sign).alias("high"),
                         (checksum.bitwiseAND(F.lit(0xFFFFFFFF)) * sign).alias("low"), F.lit(sign).alias("n"))

    sums = signed(a, 1).unionByName(signed(b, -1)).groupBy("bucket").agg(*[F.sum(c).alias(c) for c in ("high", "low", "n")])
    return [r["bucket"] for r in sums.filter("high != 0 or low != 0 or n != 0").select("bucket").collect()]


def check_equality(a: DataFrame, b: DataFrame, compare_columns: Sequence[str] | None = None,
                   precision: Mapping[str, int] | None = None, exclude_columns: Sequence[str] = (),
                   buckets: int = 1024) -> DataFrame:
    """Symmetric set difference of ``a`` and ``b`` on ``compare_columns`` (default: all of ``a``), less ``exclude_columns``.

    Columns named in ``precision`` are rounded first; NULLs compare equal.  Rows are dealt
    into ``buckets`` by hash and each bucket is summed up in a checksum, so equal tables cost
    one aggregation and only the rows of buckets that differ are shuffled and compared.
    Both tables are read twice where they differ, so hand over stored ones.
    """
    names = [c for c in (compare_columns or a.columns) if c not in exclude_columns]

    def proj(df: DataFrame) -> DataFrame:
        return df.select(*[F.round(F.col(c), precision[c]).alias(c)
                           if precision and c in precision else F.col(c)
                           for c in names])
    pa, pb = proj(a), proj(b)
    bucket = F.pmod(F.xxhash64(*names), F.lit(buckets)).cast("int")
    differing = _differing_buckets(pa, pb, bucket, buckets)
    if len(differing) < buckets:
        pa, pb = pa.filter(bucket.isin(differing)), pb.filter(bucket.isin(differing))
    return _on_one_side(pa, pb)


# The quality report ---------------------------------------------------------

@dataclass(frozen=True)
class Rule:
    """One declared rule on a named table."""

    table: str
    check: str
    columns: tuple[str, ...]
    values: tuple[str, ...] = ()
    parent_table: str | None = None
    parent_field: str | None = None
    expression: str | None = None

    @property
    def column_names(self) -> str:
        return ",".join(self.columns)


ROW_CHECKS = ("not_null", "accepted_values", "expression")


def _row_failure(rule: Rule) -> Column:
    """Per-row failure predicate of a row-level rule (NULL never fails)."""
    c = F.col(rule.columns[0])
    if rule.check == "not_null":
        return c.isNull()
    if rule.check == "accepted_values":
        return c.isNotNull() & ~c.isin(list(rule.values))
    return F.coalesce(~F.expr(rule.expression), F.lit(False))


def _key_failures(rule: Rule, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One-row frame with the failing row count of a key-level rule."""
    df = tables[rule.table]
    c = rule.columns
    if rule.check == "unique":
        v = check_unique(df, c[0])
    elif rule.check == "unique_combination":
        v = check_unique_combination(df, list(c))
    elif rule.check == "relationships":
        v = check_relationships(df, c[0], tables[rule.parent_table], rule.parent_field)
        return v.agg(F.count(F.lit(1)).alias("failures"))
    else:
        raise ValueError(f"unknown check {rule.check!r}")
    return v.agg(F.coalesce(F.sum("n_records"), F.lit(0)).cast("long").alias("failures"))


def _labelled(df: DataFrame, rule: Rule) -> DataFrame:
    return df.select(F.lit(rule.table).alias("table_name"), F.lit(rule.check).alias("check_name"),
                     F.lit(rule.column_names).alias("column_names"),
                     F.col("failures").cast("long").alias("failures"))


def quality_report(tables: Mapping[str, DataFrame], rules: Iterable[Rule]) -> DataFrame:
    """One row per rule: table, check, column names and failure count.

    Row-level rules of a table are counted together in one aggregation, so
    each table is scanned once for them.  Every rule must name a table and
    columns that exist; otherwise the report fails, because a rule that
    cannot be evaluated is not a pass.
    """
    rules = list(rules)
    for rule in rules:
        if rule.table not in tables:
            raise ValueError(f"rule on unknown table {rule.table!r}")
        missing = [x for x in rule.columns if x not in tables[rule.table].columns]
        if rule.parent_table is not None and (
                rule.parent_table not in tables
                or rule.parent_field not in tables[rule.parent_table].columns):
            missing.append(f"{rule.parent_table}.{rule.parent_field}")
        if missing:
            raise ValueError(f"rule {rule} names missing columns {missing}")
    parts = []
    for table in dict.fromkeys(r.table for r in rules):
        row_rules = [r for r in rules if r.table == table and r.check in ROW_CHECKS]
        if row_rules:
            counts = tables[table].agg(*[F.count_if(_row_failure(r)).alias(f"r{i}")
                                         for i, r in enumerate(row_rules)])
            stacked = counts.select(F.inline(F.array(*[
                F.struct(F.lit(r.table).alias("table_name"), F.lit(r.check).alias("check_name"),
                         F.lit(r.column_names).alias("column_names"),
                         F.col(f"r{i}").cast("long").alias("failures"))
                for i, r in enumerate(row_rules)])))
            parts.append(stacked)
    for rule in rules:
        if rule.check not in ROW_CHECKS:
            parts.append(_labelled(_key_failures(rule, tables), rule))
    return reduce(lambda a, b: a.unionByName(b), parts)
