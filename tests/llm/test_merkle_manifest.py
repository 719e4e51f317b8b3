"""The dataset manifest against a plain build of the same trees."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from farelens.llm.merkle_manifest import folded_root, merkle_manifest, path_digest, row_digest

FIELDS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, place string, row long"


def _digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _leaf(row: tuple) -> str:
    return _digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row[:3]))


def _tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The top digest and, for each leaf, its siblings from the lowest level up."""
    siblings, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for own, i in zip(siblings, at):
            run = i // 16 * 16
            own += leaves[run:i] + leaves[i + 1:run + 16]
        leaves, at = [_digest(*leaves[i:i + 16]) for i in range(0, len(leaves), 16)], [i // 16 for i in at]
    return leaves[0], siblings


def _expected(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for name in names:
        leaves = sorted(((r[0] is not None, r[0] or 0, _leaf(r), r) for r in groups[name]), key=lambda x: x[:3])
        trees.append(([r for *_, r in leaves], *_tree([x for _, _, x, _ in leaves])))
    root, above = _tree([x[1] for x in trees])
    return [(row[0], row[1], _leaf(row), top, root, _digest(*own, *upper))
            for (members, top, paths), upper in zip(trees, above) for row, own in zip(members, paths)]


def _rows() -> list[tuple]:
    """Groups of one, 16, 17 and 300 rows, one without a name, and odd rows."""
    sizes = {None: 3, "": 1, "one": 1, "run": 16, "more": 17, "Ünit": 40, "large": 300}
    rows = [(100 * i + j, source, f"text {j}", "own", j) for i, (source, n) in enumerate(sizes.items()) for j in range(n)]
    return rows + [(7, "run", None, None, None), (7, "run", "", None, None), (8, "run", "twice é", "x", 1), (8, "run", "twice é", "x", 1), (None, "run", "x" * 50_000, "", 0)]


def _shown(manifest):
    text = lambda digest: F.lower(F.hex(digest))
    return manifest.select("doc_id", "source", text("leaf"), text("subroot"), text("root"), text(path_digest(F.col("path"))))


def test_manifest_equals_plain_trees(spark):
    rows = spark.createDataFrame(_rows(), SCHEMA).repartition(5)
    found = [tuple(r) for r in _shown(merkle_manifest(rows, FIELDS)).collect()]
    assert sorted(found, key=str) == sorted(_expected(_rows()), key=str)


def test_single_row_is_its_own_root(spark):
    rows = spark.createDataFrame(_rows()[:1], SCHEMA)
    assert [tuple(r) for r in _shown(merkle_manifest(rows, FIELDS)).collect()] == _expected(_rows()[:1])


def test_changed_rows_miss_the_root(spark):
    changed = F.when(F.col("doc_id") % 3 == 0, F.concat("text", F.lit("."))).otherwise(F.col("text"))
    rows = spark.createDataFrame(_rows(), SCHEMA).withColumn("received", row_digest(F.col("doc_id"), F.col("source"), changed))
    found = merkle_manifest(rows, FIELDS, carried=["received", "text", "place"])
    wrong = found.where(folded_root(F.col("received"), F.col("path")) != F.col("root"))
    assert sorted(r.doc_id for r in wrong.collect()) == sorted(r[0] for r in _rows() if r[0] is not None and r[0] % 3 == 0 and r[2] is not None)
    assert found.columns == ["doc_id", "source", "received", "text", "place", "leaf", "subroot", "root", "path"]


def test_empty_table(spark):
    assert merkle_manifest(spark.createDataFrame([], SCHEMA), FIELDS).count() == 0
