"""Physical plan checks: parsing stays on the JVM and never shuffles."""

from __future__ import annotations

import os

from farelens.plans import captures as pc


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_capture_parsing_has_no_python_and_no_shuffle(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    for job in (pc.extract_capture_offers, pc.pair_offers, pc.rank_prices, pc.split_lines):
        plan = _plan(job(spark, tables))
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
        exchanges = [line for line in plan.split("\n") if "Exchange" in line]
        assert all("REPARTITION_BY_NUM" in line for line in exchanges), exchanges


def test_scan_reads_only_needed_columns(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    plan = _plan(pc.extract_capture_offers(spark, tables))
    scan = next(line for line in plan.split("\n") if "FileScan" in line)
    assert "modification_time" not in scan and "length" not in scan.split("ReadSchema")[-1]
