"""Imports of published offers, the merged offers, and reviews of parsed captures."""

from __future__ import annotations

import datetime as dt
import re
import statistics
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from farelens.operators import offers as of
from farelens.plans import imports, merged
from farelens.schemas import ERROR_EXPORT_NAMES, OFFER_COLUMNS, OFFER_EXPORT_NAMES
from farelens.sources.history import HistoryStore
from farelens.sources.tables import read_table


def _bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def _day(text: str) -> dt.date | None:
    try:
        return dt.datetime.strptime(text, "%d/%m/%Y").date() if re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", text) else None
    except ValueError:
        return None


def test_exports_are_typed_or_set_aside_unchanged(spark, tables, tmp_path):
    odd = [("a.pdf", "gol", "direto", "31/02/2026", "01/02/2026, 10:00", "cvc", "1.234,56", "grurec", "x", "1", "n/d"),
           (" ß.pdf ", "gol", " direto", "03/02/2026", "x 01/02/2026, 10:00", "cvc", "12.34", "grurec", None, "1", None),
           ("b.pdf", "gol", "direto", "03/02/2026", "01/02/2026", "cvc", "1.234.567,5", "grurec", None, " 2 ", ""),
           ("c.pdf", "gol", "direto", None, "", " ", "12,", None, None, "1.0", "")]
    rows = read_table(spark, tables, "offer_export_text")
    rows = rows.union(spark.createDataFrame(odd, rows.schema))
    want, broken = Counter(), Counter()
    for row in rows.collect():
        v = {k: (x or "").strip() for k, x in row.asDict().items()}
        stamp = re.search(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", v["search_stamp"])
        flight, search = _day(v["flight_date"]), _day(stamp[0]) if stamp else None
        price = re.fullmatch(r"([0-9]+|[0-9]{1,3}(?:\.[0-9]{3})+)(,[0-9]+)?", v["price"])
        faults = [c for c, ok in (*((c, v[c]) for c in imports.REQUIRED_TEXTS), ("flight_date", flight), ("search_stamp", search), ("price", price), ("price_rank", re.fullmatch("[0-9]+", v["price_rank"]))) if not ok]
        if faults:
            broken[(*row, tuple(faults))] += 1
        else:
            up = {c: v[c].upper() for c in imports.REQUIRED_TEXTS}
            want[(up["file_name"], up["airline"], None, None, None, up["flight_type"], flight, search, up["vendor"],
                  float(v["price"].replace(".", "").replace(",", ".")), up["route"], (flight - search).days, int(v["price_rank"]))] += 1
    assert _bag(imports.import_exports(rows, str(tmp_path / "broken"))) == want
    assert Counter((*r[:-1], tuple(r.faults)) for r in spark.read.parquet(str(tmp_path / "broken")).collect()) == broken


def test_published_archive_with_errors_and_a_damaged_file(spark, tmp_path):
    day = pd.Series([dt.datetime(2025, 9, 1), None], dtype="datetime64[ns]")
    offers = {"file_name": ["A.PDF", "B.PDF"], "flight_date": day, "price": [1.5, 2.0], "route": ["GRUREC", None], "advance_days": [3.0, None], "price_rank": [1, 2]}
    frame = pd.DataFrame({OFFER_EXPORT_NAMES[c]: offers.get(c, [None, None]) for c in OFFER_COLUMNS})
    frame.to_parquet(tmp_path / "OFERTAS_2025-09-01_09-00-00.parquet")
    frame[:1].to_parquet(tmp_path / "OFERTAS_2025-09-02_09-00-00.parquet")
    errors = {"file_name": ["A.PDF", "C.PDF"], "error_code": ["ERRO ANTIBOT"] * 2, "context": ["made-up page"] * 2, "page": [1, 1], "in_both": [None, "SIM"]}
    pd.DataFrame({ERROR_EXPORT_NAMES[c]: x for c, x in errors.items()}).to_parquet(tmp_path / "x_ERROS.parquet")
    (tmp_path / "OFERTAS_broken.parquet").write_bytes(b"PAR1 half a file")
    store = HistoryStore(str(tmp_path / "store"))
    report = {r.source_file: (r.rows, r.reason is None) for r in imports.import_published(spark, str(tmp_path), store).collect()}
    assert report == {"OFERTAS_2025-09-01_09-00-00.parquet": (2, True), "OFERTAS_2025-09-02_09-00-00.parquet": (1, True), "x_ERROS.parquet": (2, True), "OFERTAS_broken.parquet": (0, False)}
    found = {(r.run_id, r.file_name, r.flight_date, r.price, r.route, r.advance_days, r.price_rank) for r in store.read_offers(spark).collect()}
    first = ("A.PDF", dt.date(2025, 9, 1), 1.5, "GRUREC", 3, 1)
    assert found == {("2025-09-01_09-00-00", *first), ("2025-09-02_09-00-00", *first), ("2025-09-01_09-00-00", "B.PDF", None, 2.0, None, None, 2)}
    assert {(r.file_name, r.context, r.in_both) for r in store.read_errors(spark).collect()} == {("A.PDF", "made-up page", "SIM"), ("C.PDF", "made-up page", "NÃO")}


def test_adding_runs_equals_merging_all(spark, tables, tmp_path):
    history = read_table(spark, tables, "offer_snapshots")
    runs = sorted(r[0] for r in history.select("run_id").distinct().collect())
    path, whole = str(tmp_path / "merged"), str(tmp_path / "whole")
    merged.merge_all(history.where(~F.col("run_id").isin(runs[-2:])), path)
    stamps = lambda: {p.parent.name: p.stat().st_mtime_ns for p in (tmp_path / "merged").rglob("*.parquet")}
    before = stamps()
    of_run = lambda run: history.where(F.col("run_id") == run)
    days = {str(r[0] or merged.NO_DAY) for r in of_run(runs[-2]).select("search_date").distinct().collect()}
    merged.merge_run(spark, of_run(runs[-2]), runs[-2], path)
    assert {part.split("=")[1] for part, at in stamps().items() if before.get(part) != at} == days and len(days) < len(stamps())
    added = _bag(merged.merge_run(spark, of_run(runs[-1]), runs[-1], path))
    assert _bag(merged.merge_run(spark, of_run(runs[-1]), runs[-1], path)) == added
    merged.merge_all(history, whole)
    assert _bag(merged.read_merged(spark, path).drop("previous_run")) == _bag(merged.read_merged(spark, whole).drop("previous_run"))
