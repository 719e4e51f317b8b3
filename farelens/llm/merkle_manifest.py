"""A manifest of a dataset as a tree of SHA-256 digests, with a proof for each row.

The rows of a group (say, of one source) are the leaves of a tree: every 16
neighbours become one parent, until a single digest stands for the group; the groups'
digests form a tree in the same way, whose root stands for the dataset.  A row's
path holds its siblings at every level, so the row can be checked against the root alone.

Level by level, window columns at fixed offsets (``lag`` and ``lead`` by 1 to 15) give
each node its siblings, and the first child of a parent hashes them.  Windows span a
few parents, never a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.ranks import ranked
from farelens.llm.storage import stored

FAN_OUT = 16
WINDOW_ROWS = 16 * FAN_OUT


def digest(data: Column) -> Column:
    """SHA-256 of binary digests that are concatenated as lower-case hex text."""
    return F.unhex(F.sha2(F.lower(F.hex(data)), 256))


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: '-' for null, else byte count, ':' and the value as text."""
    texts = [value.cast("string") for value in values]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add the digests ``before`` and ``after`` each node below the same parent, and whether it is its tree's ``top``."""
    near = Window.partitionBy("tree", F.floor(F.col("place") / WINDOW_ROWS)).orderBy("place")
    slot, none = F.col("place") % FAN_OUT, F.lit(b"")
    before = [F.when(slot >= i, F.lag("digest", i).over(near)) for i in range(FAN_OUT - 1, 0, -1)]
    after = [F.when(slot + i < FAN_OUT, F.lead("digest", i).over(near)) for i in range(1, FAN_OUT)]
    found = nodes.withColumns({"before": F.concat(*(F.coalesce(x, none) for x in before)), "after": F.concat(*(F.coalesce(x, none) for x in after))})
    return found.withColumn("top", (F.col("place") == 0) & (F.octet_length("after") == 0))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The levels of all trees, leaves (``tree``, ``place``, ``digest``) first."""
    levels, nodes = [], leaves
    widest = None
    while widest is None or widest > 1:
        levels.append(stored(_with_siblings(nodes), "tree-level"))
        widest = (levels[0].agg(F.max("place")).first()[0] or 0) + 1 if widest is None else -(-widest // FAN_OUT)
        nodes = (levels[-1].where((F.col("place") % FAN_OUT == 0) & ~F.col("top"))
                 .select("tree", F.floor(F.col("place") / FAN_OUT).alias("place"), digest(F.concat("digest", "after")).alias("digest")))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """Each tree's last remaining digest and the level that it is on."""
    tops = [level.where("top").select("tree", "digest", F.lit(i).alias("height")) for i, level in enumerate(levels)]
    found = tops[0]
    for more in tops[1:]:
        found = found.union(more)
    return found


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``subroot``, ``root`` and ``path``, handed down from ``tops`` (``tree``, ``height`` and these)."""
    handed = ["subroot", "root", "path"]
    nodes = None
    for height in range(len(levels) - 1, -1, -1):
        above = tops.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("parent"), *handed)
        above = above if nodes is None else above.union(nodes.select("tree", "place", *handed))
        level = levels[height].withColumn("parent", F.floor(F.col("place") / FAN_OUT))
        own = F.when(~F.col("top"), F.array(F.struct("before", "after")))
        path = F.when(F.col("top"), F.col("path")).otherwise(F.concat(own, "path"))
        nodes = level.join(above, ["tree", "parent"]).withColumn("path", path).drop("parent", "before", "after", "top")
    return nodes


def merkle_manifest(rows: DataFrame, fields: Sequence[str], group: str = "source", key: str = "doc_id", carried: Sequence[str] = ()) -> DataFrame:
    """One line of the manifest per row: ``key``, ``group`` and the ``carried`` columns, then
    ``leaf`` (digest of ``fields``), ``subroot`` (of the group), ``root`` and ``path``.

    ``path`` lists, from the leaf up to the root, the siblings ``before`` and ``after``
    the row's ancestor.  Leaves ascend by ``key``, null first, repeated keys by their digests; groups
    ascend by name, null first.  Digests are binary.  An empty table gives an empty manifest.
    """
    names = list(dict.fromkeys([key, group, *carried]))
    # An empty name stands for the null group, any other has a mark before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), row_digest(*(F.col(x) for x in fields)).alias("digest"), F.struct(*names).alias("row"))
    levels = _levels(ranked(stored(leaves, "leaves"), "tree", [F.asc_nulls_first(f"row.{key}"), F.asc("digest")]))
    groups = _tops(levels)
    top_levels = _levels(ranked(groups.select(F.lit("").alias("tree"), "digest", F.struct("tree", "height").alias("row")), "tree", [F.asc("row.tree")]))
    whole = _tops(top_levels).select("tree", "height", F.lit(None).cast("binary").alias("subroot"), F.col("digest").alias("root"),
                                     F.array().cast("array<struct<before:binary,after:binary>>").alias("path"))
    groups = _with_paths(top_levels, whole).select("row.*", F.col("digest").alias("subroot"), "root", "path")
    found = _with_paths(levels, stored(groups, "group-paths"))
    return found.select(*(F.col(f"row.{x}") for x in names), F.col("digest").alias("leaf"), "subroot", "root", "path")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path; it differs from the manifest's if the row was changed."""
    return F.aggregate(path, leaf, lambda below, level: digest(F.concat(level["before"], below, level["after"])))


def path_digest(path: Column) -> Column:
    """One digest of all siblings on a path, lowest level first."""
    return digest(F.aggregate(path, F.lit(b""), lambda done, level: F.concat(done, level["before"], level["after"])))
