"""Stacking, deduplicating and ordering tables whose schemas drift."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.session import checkpoint_root

POSITION = "position"


def plain_number(number: Column) -> Column:
    """A double as the shortest text that reads back the same, never with an exponent: 0.00001, 25000000.0."""
    text = number.cast("double").cast("string")
    sign, digits, power = (F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i) for i in (1, 2, 4))
    digits = F.concat(digits, F.regexp_replace(F.regexp_extract(text, r"\.(\d+)E", 1), "0+$", ""))
    power = power.try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(digits, F.greatest(power + 1, F.length(digits)), F.lit("0"))
    rest = F.substring(whole, power + 2, F.length(whole))
    large = F.concat(F.substring(whole, F.lit(1), power + 1), F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    return F.when(text.contains("E"), F.concat(sign, F.when(power < 0, small).otherwise(large))).otherwise(text)


def to_text(col: Column, dtype: T.DataType) -> Column:
    """Text form used when a column's types conflict: dates as yyyy-MM-dd,
    integers as plain digits, doubles with at least one fractional digit and
    without an exponent."""
    return plain_number(col) if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)) else col.cast("string")


def output_names(dfs: Sequence[DataFrame]) -> dict[str, str]:
    """Each column name, in first-seen order, and its name in a union.

    Spark does not tell names apart by case, so one that differs from an earlier name in
    case only gets a number: a union of tables with 'TRECHO' and 'Trecho' has 'TRECHO' and 'Trecho_2'.
    """
    names: dict[str, str] = {}
    for name in (c for df in dfs for c in df.columns):
        taken, number, new = {x.lower() for x in names.values()}, 1, name
        while name not in names and new.lower() in taken:
            number += 1
            new = f"{name}_{number}"
        names.setdefault(name, new)
    return names


def merged_type(types: Sequence[T.DataType]) -> T.DataType:
    """One type for a column: the common one, double when all are numbers, otherwise string."""
    known = [t for t in types if not isinstance(t, T.NullType)]
    if len(set(known)) == 1:
        return known[0]
    return T.DoubleType() if known and all(isinstance(t, T.NumericType) for t in known) else T.StringType()


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Bag union over all column names (see :func:`output_names`), missing columns null,
    conflicting types widened (numbers to double, anything else to string)."""
    have = [{f.name: f.dataType for f in df.schema.fields} for df in dfs]
    parts = []
    for df, own in zip(dfs, have):
        columns = []
        for name, new in output_names(dfs).items():
            target = merged_type([types[name] for types in have if name in types])
            column = F.col(f"`{name}`") if name in own else F.lit(None)
            if name in own and own[name] != target:
                column = to_text(column, own[name]) if isinstance(target, T.StringType) else column
            columns.append(column.cast(target).alias(new))
        parts.append(df.select(*columns))
    return functools.reduce(DataFrame.union, parts)


def dedupe_keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, for each key, the row that comes last by ``order`` (null keys are equal).

    An aggregate with ``max_by`` rather than a window: repeats of one key
    are collapsed map-side before the shuffle, so a key holding a large share
    of the rows costs no more than any other.  No keys means no dedupe.
    """
    if not keys:
        return df
    payload = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in payload]) if payload else F.lit(True)
    rank = F.struct(*[F.col(c) for c in order])
    kept = df.groupBy(*keys).agg(F.max_by(row, rank).alias("_row"))
    return kept.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])


def number_rows(df: DataFrame, order: Sequence[Column], name: str = POSITION) -> DataFrame:
    """Add ``name``: the row's 0-based position in ``order`` (a total order).

    The sort is range-partitioned; the sorted rows are checkpointed so ids
    and partitions are fixed, each partition's size is counted, and a row's
    position is its partition's offset plus its place in the partition.  The
    size table has one row per partition (a count bounded by the cluster's
    task count, not by the data), so it is summed on the driver and broadcast.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ids = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_id"), 33)
    local = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = sorted((r[0], r[1]) for r in ids.groupBy(part.alias("_part")).count().collect())
    rows, total = [], 0
    for p, n in sizes:
        rows.append((p, total))
        total += n
    offsets = spark.createDataFrame(rows, "_part long, _offset long")
    return (ids.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + local).cast("long"))
            .drop("_id", "_part", "_offset"))


def stable_sort(df: DataFrame, cols: Sequence[str], tie_order: Sequence[str], name: str = POSITION) -> DataFrame:
    """Ascending sort by ``cols`` with nulls last, ties in ``tie_order``;
    the order is recorded in ``name``."""
    order = [F.asc_nulls_last(c) for c in cols] + [F.asc(c) for c in tie_order]
    return number_rows(df, order, name)
