"""Reading files as other tools write them: odd names, drifting columns, nanosecond dates, damage."""

from __future__ import annotations

import datetime as dt
import math
import struct

import pandas as pd
import pytest
from pyspark.sql import functions as F

from farelens.operators.merge import plain_number, union_by_name
from farelens.plans import remote
from farelens.schemas import SEEN_IDS_SCHEMA


@pytest.mark.parametrize("value", [0.0, 1.5, -0.001, 0.00001, -1.25e-7, 5e-324, 12345678.0, 1.234567891e10, -9.87654321012345e7, 1e22, 1.7976931348623157e308, 0.1 + 0.2])
def test_numbers_without_exponent_read_back_the_same(spark, value):
    text = spark.range(1).select(plain_number(F.lit(value))).first()[0]
    assert "E" not in text and "." in text and struct.pack("d", float(text)) == struct.pack("d", value) and not (text.endswith("0") and not text.endswith(".0"))


def test_conflicting_numbers_become_text(spark):
    a = spark.createDataFrame([(0.00001,), (math.nan,), (None,)], "price double")
    b = spark.createDataFrame([("1,5",)], "price string")
    assert [r.price for r in union_by_name([a, b]).collect()] == ["0.00001", "NaN", None, "1,5"]


def test_damaged_fetch_state_counts_as_empty(spark, tmp_path):
    path = tmp_path / "state"
    spark.createDataFrame([("a",), ("b",)], SEEN_IDS_SCHEMA).write.parquet(str(path))
    assert remote.read_seen_ids(spark, str(path)).count() == 2
    for part in path.glob("*.parquet"):
        part.write_bytes(b"PAR1 damaged")
        part.with_name(f".{part.name}.crc").unlink(missing_ok=True)
    assert remote.read_seen_ids(spark, str(path)).count() == 0
