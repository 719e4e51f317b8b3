"""Exploration helpers: top-N summaries, projections and type inference.

Type inference profiles every column in one global aggregate (partial per
task, merged into a single row), then converts with one projection; only
that one-row profile reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.operators.analytics import exact_sum

LINEAGE = "__source_file__"
NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)\z"
# Timestamp layouts tried by inference: (shape check, Spark pattern).
TIMESTAMP_FORMATS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z", "yyyy-MM-dd HH:mm:ss"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z", "dd/MM/yyyy HH:mm"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "dd/MM/yyyy"),
)


def _first_of(df: DataFrame, kinds: tuple, skip: str = LINEAGE) -> str | None:
    return next((f.name for f in df.schema.fields if isinstance(f.dataType, kinds) and f.name != skip), None)


def top_counts(df: DataFrame, col: str | None = None, n: int = 15) -> DataFrame:
    """The ``n`` most frequent values of ``col`` (null is a value), ties by value."""
    col = col or _first_of(df, (T.StringType,))
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy(F.desc("row_count"), F.asc_nulls_last(col))
            .limit(n))


def top_sums(df: DataFrame, key: str | None = None, value: str | None = None, n: int = 30,
             name: str | None = None) -> DataFrame:
    """The ``n`` keys with the largest sums of ``value``; NaN counts as null and
    a group without values sums to 0."""
    key = key or _first_of(df, (T.StringType,))
    value = value or _first_of(df, (T.NumericType,))
    name = name or f"{value}_sum"
    v = F.col(value).cast("double")
    clean = F.when(~F.isnan(v), v)
    return (df.groupBy(key).agg(F.coalesce(exact_sum(clean), F.lit(0.0)).alias(name))
            .orderBy(F.desc(name), F.asc_nulls_last(key))
            .limit(n))


def preview(df: DataFrame, cols: Sequence[str] | None = None, width: int = 12) -> DataFrame:
    """The chosen columns, by default the first ``width``."""
    return df.select(*(cols or df.columns[:width]))


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name != LINEAGE]


def profile_numeric(df: DataFrame) -> dict[str, str]:
    """Inferred type per text column: 'bigint', 'double' or 'string'.

    A column is numeric when it has a non-null value and every non-null
    value, with commas read as decimal points, is a signed decimal number.
    """
    cols = _text_columns(df)
    if not cols:
        return {}
    aggs = []
    for i, c in enumerate(cols):
        v = F.translate(F.col(c), ",", ".")
        aggs += [F.count(F.col(c)).alias(f"n{i}"),
                 F.count_if(F.col(c).isNotNull() & ~v.rlike(NUMBER)).alias(f"bad{i}"),
                 F.count_if(v.contains(".")).alias(f"dot{i}")]
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(cols):
        if row[f"n{i}"] > 0 and row[f"bad{i}"] == 0:
            out[c] = "double" if row[f"dot{i}"] > 0 else "bigint"
        else:
            out[c] = "string"
    return out


def infer_numeric(df: DataFrame) -> DataFrame:
    """One row per column: its name and inferred type."""
    spark = df.sparkSession
    kinds = profile_numeric(df)
    rows = [(f.name, kinds.get(f.name, f.dataType.simpleString())) for f in df.schema.fields if f.name != LINEAGE]
    return spark.createDataFrame(rows, "column_name string, inferred_type string")


def parse_timestamp(col) -> F.Column:
    """The first layout that reads the whole text as a real date and time."""
    return F.coalesce(*[F.when(col.rlike(shape), F.try_to_timestamp(col, F.lit(fmt)).cast("timestamp_ntz"))
                        for shape, fmt in TIMESTAMP_FORMATS])


def profile_timestamps(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[int, bool]]:
    """Per column: values that parse as timestamps, and whether that is enough
    (at least the larger of 3 and a tenth of all rows)."""
    if not cols:
        return {}
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count(parse_timestamp(F.col(c))).alias(f"t{i}") for i, c in enumerate(cols)]
    row = df.agg(*aggs).first()
    need = max(3, int(0.1 * row["rows"]))
    return {c: (row[f"t{i}"], row[f"t{i}"] >= need) for i, c in enumerate(cols)}


def infer_timestamps(df: DataFrame) -> DataFrame:
    """One row per text column left as text: parsed values and whether it converts."""
    kinds = profile_numeric(df)
    remaining = [c for c, k in kinds.items() if k == "string"]
    prof = profile_timestamps(df, remaining)
    rows = [(c, int(n), bool(ok)) for c, (n, ok) in prof.items()]
    return df.sparkSession.createDataFrame(rows, "column_name string, parsed_values bigint, converted boolean")


def apply_inferred_types(df: DataFrame) -> DataFrame:
    """Convert numeric text columns to numbers and timestamp columns to
    timestamps (values that do not parse become null)."""
    kinds = profile_numeric(df)
    stamps = profile_timestamps(df, [c for c, k in kinds.items() if k == "string"])
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        kind = kinds.get(f.name)
        if kind in ("bigint", "double"):
            out.append(F.translate(c, ",", ".").try_cast(kind).alias(f.name))
        elif f.name in stamps and stamps[f.name][1]:
            out.append(parse_timestamp(c).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)
