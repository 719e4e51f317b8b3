"""Offer assembly and generic row and column operators.

The capture-level functions (:func:`parse_dates`, :func:`publishable_offers`)
work inside each capture's row; the table-level ones (:func:`require_complete`,
:func:`exclude_vendors`, :func:`uppercase_strings`, :func:`conform_schema`,
:func:`filter_routes`) are plain projections and filters that Catalyst pushes
as far down as it can.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.functions import text as tx
from farelens.rules import DEFAULT_RULES, Rules
from farelens.schemas import OFFER_COLUMNS, OFFER_SCHEMA

HEADER_FIELDS = ("airline", "time1", "time2", "time3", "flight_type", "flight_date_text")


def strict_date(text: Column) -> Column:
    """Read dd/MM/yyyy strictly; anything else, or an impossible date, is null."""
    return F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(text, "dd/MM/yyyy"))


def parse_dates(df: DataFrame) -> DataFrame:
    """``flight_date`` from ``flight_date_text`` and ``search_date`` from the
    first dd/MM/yyyy inside ``search_text``; the time is dropped."""
    search_day = F.regexp_extract(F.col("search_text"), r"([0-9]{2}/[0-9]{2}/[0-9]{4})", 1)
    return (df.withColumn("flight_date", strict_date(F.col("flight_date_text")))
            .withColumn("search_date", strict_date(search_day)))


def advance_days(flight_date: Column, search_date: Column) -> Column:
    """Days from the search to the flight; 0 when either date is missing."""
    return F.coalesce(F.datediff(flight_date, search_date), F.lit(0)).cast("long")


def is_filled(col: Column, dtype: T.DataType) -> Column:
    """Non-null, and for text at least one non-white-space character; NaN is empty."""
    if isinstance(dtype, T.StringType):
        return col.isNotNull() & tx.has_text(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def header_fields(void: Column) -> dict[str, Column]:
    """The capture's header columns, nulled when the header is void."""
    return {name: F.when(~void, F.col(name)) for name in HEADER_FIELDS}


def _capture_columns() -> dict[str, Column]:
    """The capture-level columns of the offers table (void header nulled)."""
    void = F.col("landing_error").isNotNull()
    header = header_fields(void)
    flight_date = F.when(~void, F.col("flight_date"))
    return {
        "file_name": F.col("file_name"), "airline": header["airline"], "time1": header["time1"],
        "time2": header["time2"], "time3": header["time3"], "flight_type": header["flight_type"],
        "flight_date": flight_date, "search_date": F.col("search_date"), "route": F.col("route"),
        "advance_days": advance_days(flight_date, F.col("search_date")),
    }


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for cond in conds[1:]:
        out = out & cond
    return out


def _header_ok(cap: dict[str, Column]) -> Column:
    types = {f.name: f.dataType for f in OFFER_SCHEMA.fields}
    return _all([is_filled(c, types[n]) for n, c in cap.items()])


def _offer_ok(rules: Rules):
    excluded = [v.lower() for v in rules.excluded_vendors]

    def ok(o: Column) -> Column:
        return (is_filled(o["vendor"], T.StringType()) & is_filled(o["price"], T.DoubleType())
                & o["price_rank"].isNotNull() & ~F.lower(o["vendor"]).isin(excluded))
    return ok


def offer_rows(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The publishable 13-column offer rows of parsed captures.

    Each ranked offer gets its capture's header, dates, route and advance
    days; rows with any empty column are dropped (a void header, an empty
    flight type or a missing third time drop them all), then the excluded
    vendors, and every text value is upper-cased.

    The checks run inside the array handed to the generator rather than as
    a filter on capture columns: a filter there would be pushed below the
    generator and re-evaluate the whole parse for every predicate.
    """
    cap = _capture_columns()
    kept = F.when(_header_ok(cap), F.filter(F.col("ranked"), _offer_ok(rules)))
    rows = (df.select(*[c.alias(n) for n, c in cap.items()], F.inline_outer(kept))
            .where(F.col("line_no").isNotNull())
            .select(*OFFER_COLUMNS))
    return uppercase_strings(rows)


def missing_fields(rules: Rules = DEFAULT_RULES) -> Column:
    """For each ranked offer of a parsed capture, its empty columns as bits (the first column is bit 0), before
    incomplete rows are dropped; the search site's own offers are left out."""
    cap, types = _capture_columns(), {f.name: f.dataType for f in OFFER_SCHEMA.fields}
    bit = lambda name, value: F.when(is_filled(value, types[name]), F.lit(0)).otherwise(F.lit(1 << OFFER_COLUMNS.index(name)))
    shared = sum((bit(name, value) for name, value in cap.items()), F.lit(0))
    excluded = [v.lower() for v in rules.excluded_vendors]
    kept = F.filter("ranked", lambda o: ~F.lower(o["vendor"]).isin(excluded))
    own = F.transform(kept, lambda o: sum((bit(name, o[name]) for name in ("vendor", "price", "price_rank")), F.lit(0)))
    return F.transform(F.arrays_zip(own.alias("own"), F.array_repeat(shared, F.size(own)).alias("shared")), lambda x: x["own"] + x["shared"])


def publishable_count(rules: Rules = DEFAULT_RULES) -> Column:
    """How many rows :func:`offer_rows` keeps of a parsed capture."""
    cap = _capture_columns()
    return F.when(_header_ok(cap), F.size(F.filter(F.col("ranked"), _offer_ok(rules)))).otherwise(0)


def flag_publishable(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``has_offers``: whether :func:`offer_rows` keeps any row of the capture."""
    cap = _capture_columns()
    return df.withColumn("has_offers", _header_ok(cap) & F.exists(F.col("ranked"), _offer_ok(rules)))


def attach_header(df: DataFrame) -> DataFrame:
    """One row per ranked offer with its capture's header, search stamp and route.

    A void header (landing page) leaves the header columns null while the
    search stamp and route stay; captures without offers give no rows.
    """
    void = F.col("landing_error").isNotNull()
    header = header_fields(void)
    return (df.select("path", *[header[h].alias(h) for h in HEADER_FIELDS], "search_text", "route",
                      F.inline_outer("ranked"))
            .where(F.col("line_no").isNotNull())
            .select("path", "line_no", "vendor", "price", "price_rank", *HEADER_FIELDS, "search_text", "route"))


def require_complete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose listed columns are all non-null and non-blank.

    Zero counts as filled; NaN does not.  A listed column the table lacks
    fails every row.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    conds = [is_filled(F.col(c), types[c]) if c in types else F.lit(False) for c in cols]
    cond = F.lit(True)
    for c in conds:
        cond = cond & c
    return df.where(cond)


def exclude_vendors(df: DataFrame, names: Iterable[str] = ("skyscanner",), column: str = "vendor") -> DataFrame:
    """Drop rows whose vendor, lower-cased, is one of ``names``."""
    lowered = [n.lower() for n in names]
    return df.where(~F.lower(F.col(column)).isin(lowered) | F.col(column).isNull())


def uppercase_strings(df: DataFrame) -> DataFrame:
    """Upper-case every string value (Unicode full upper case); names unchanged."""
    return df.select(*[(F.upper(F.col(f.name)) if isinstance(f.dataType, T.StringType) else F.col(f.name)).alias(f.name)
                       for f in df.schema.fields])


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project onto ``schema``: missing columns become typed nulls, extra
    columns are dropped, present ones are cast, in schema order."""
    have = {f.name for f in df.schema.fields}
    return df.select(*[(F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
                       for f in schema.fields])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by ``mapping`` (others unchanged), e.g. to the original
    Portuguese export names (``schemas.OFFER_EXPORT_NAMES``) and back.

    Names are matched exactly, so tables whose names differ only in case
    (offers' 'TRECHO', errors' 'Trecho') are renamed separately, before any
    union could confuse them.
    """
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])


def to_internal_names(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Undo :func:`rename_columns` with the same mapping."""
    return rename_columns(df, {v: k for k, v in mapping.items()})


def filter_routes(df: DataFrame, routes: Iterable[str], column: str = "route") -> DataFrame:
    """Keep rows whose route, upper-cased, is published; a table without the
    column passes unchanged."""
    if column not in df.columns:
        return df
    return df.where(F.upper(F.col(column)).isin([r.upper() for r in routes]))
