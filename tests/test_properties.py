"""Randomised checks: dedupe idempotence, partition independence."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from farelens.operators import merge as mg
from farelens.plans.captures import capture_outputs, parse_inbox
from farelens.sources.captures import CAPTURE_SCHEMA

# Made-up offer-list lines: vendor names, prices valid and not, blanks and the end marker.
TOKENS = ["Decolar", "Max Milhas", "123milhas", "Kiwi.com", "Zupper", "Skyscanner", "Gol R$ 812", "R$ 1.234,56",
          "R$ 499,90", "R$ 10,00, taxas", "R$ ,", "R$ 7", "1", "2", "", "  ", "Complemente sua viagem",
          "Airbnb R$ 99", "texto qualquer", "R$ x R$ 10", "CVC R$ 3 40"]
HEADER = "09/08/2025, 13:13 Resultados\nIda sex., 5 de set. de 2025\nLATAM\nVoo 08:15 11:20 Direto\n" \
         "Verificando preços e disponibilidade\n"


def _captures(seed: int, n: int):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        pages = ["\n".join(rnd.choice(TOKENS) for _ in range(rnd.randint(0, 14))) for _ in range(rnd.randint(1, 3))]
        text = HEADER + "\x0c".join(pages)
        out.append((f"file:/in/grurec_{seed}_{i}.pdf", dt.datetime(2025, 9, 1), len(text.encode()),
                    bytearray(text.encode())))
    return out


def test_results_do_not_depend_on_partitioning(spark):
    rows = _captures(11, 200)
    one = spark.createDataFrame(rows, CAPTURE_SCHEMA).coalesce(1)
    many = spark.createDataFrame(rows, CAPTURE_SCHEMA).repartition(7)
    a_off, a_err = capture_outputs(parse_inbox(one))
    b_off, b_err = capture_outputs(parse_inbox(many))
    assert Counter(map(tuple, a_off.collect())) == Counter(map(tuple, b_off.collect()))
    assert Counter(map(tuple, a_err.collect())) == Counter(map(tuple, b_err.collect()))


def test_dedupe_is_idempotent(spark, tables):
    df = spark.read.parquet(f"{tables}/offer_snapshots.parquet")
    ordered = df.select("*", F.col("_metadata.row_index").alias("_r"))
    keys = ["file_name", "vendor", "price"]
    once = mg.dedupe_keep_last(ordered, keys, ["_r"])
    twice = mg.dedupe_keep_last(once, keys, ["_r"])
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))
