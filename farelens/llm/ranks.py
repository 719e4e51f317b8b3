"""Positions and running totals of rows inside groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.storage import stored

SPAN = 4096


def ranked(rows: DataFrame, group: str, order: list[Column], name: str = "place") -> DataFrame:
    """Add each row's position, from 0, among the rows of its group.

    ``group`` must not be null; ``order`` has to tell rows apart as far as their order
    matters.  Rows are sorted by ranges, so a group that holds most rows is spread over
    many tasks; each task's share of a group is then shifted by the shares before it.
    """
    kept = rows.columns
    fixed = stored(rows.orderBy(F.col(group), *order).withColumn("_row", F.monotonically_increasing_id()), "ranked")
    fixed = fixed.withColumn("_part", F.shiftright("_row", 33))
    shares = fixed.groupBy("_part", group).agg(F.count("*").alias("_rows"), F.min("_row").alias("_first"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select("_part", group, (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return fixed.join(shares, ["_part", group]).select(*kept, (F.col("_row") + F.col("_shift")).alias(name))


def running(rows: DataFrame, group: str, place: str, totals: Sequence[str], total: Callable[[str], Column], merge: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace the columns ``totals`` by their totals over the row's group up to and including the row.

    ``total`` aggregates a column (such as ``F.sum``) and ``merge`` joins two totals.  ``place``
    numbers a group's rows from 0.  Windows hold at most ``SPAN`` places; the totals of earlier
    spans are added afterwards, so a group may be of any length.
    """
    rows = rows.withColumn("_span", F.floor(F.col(place) / SPAN))
    near = Window.partitionBy(group, "_span").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy(group, "_span").agg(*(total(x).alias(x) for x in totals))
    before = spans.select(group, "_span", *(total(x).over(earlier).alias(f"_{x}") for x in totals)).where(F.col("_span") > 0)
    found = rows.withColumns({x: total(x).over(near) for x in totals}).join(before, [group, "_span"], "left")
    whole = {x: F.when(F.col(f"_{x}").isNull(), F.col(x)).otherwise(merge(F.col(x), F.col(f"_{x}"))) for x in totals}
    return found.withColumns(whole).drop("_span", *(f"_{x}" for x in totals))
