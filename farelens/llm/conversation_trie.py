"""The tree of shared beginnings of conversations.

A node stands for a distinct sequence of first turns, and its members are the
conversations that begin with it; training or inference can process a node's turns
once for all members.  Conversations are first grouped by whole blocks of turns, whose
digests cover everything from the first turn on.  Only blocks that differ from a
sibling with the same beginning are then taken apart, turn by turn, to find where they part.

Each node is owned by its smallest member.  A conversation owns its last nodes in a row, so
what a subtree holds is the sum of such rows of nodes, and is added up
without walking the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.ranks import ranked, running
from farelens.llm.storage import stored

BLOCK_TURNS = 4
WORD = r"[^\x20\x09-\x0D]+"
ID_BITS = 12


def turn_contents(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``content`` (a digest of role and text) and ``words`` of each turn.

    A null role or text counts as empty; rows without a ``conv_id`` are left out.
    """
    role, text = (F.coalesce(F.col(x), F.lit("")) for x in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    return turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", content.alias("content"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))


def in_order(contents: DataFrame) -> DataFrame:
    """Add ``place``, each turn's position in its conversation: by ``turn``, null first, then by content."""
    return ranked(contents, "conv_id", [F.asc_nulls_first("turn"), F.asc("content")])


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _key(a: Column, b: Column) -> Column:
    """A beginning is known by the combined hashes of its turns and their places."""
    return F.struct(a.alias("a"), b.alias("b"))


def _blocks(contents: DataFrame) -> DataFrame:
    """Each conversation's blocks: ``turns`` (at most BLOCK_TURNS), and the keys of the beginnings that end
    with the block (``key``) and right before it (``before``)."""
    turn = F.struct("place", F.xxhash64("place", "content").alias("a"), F.xxhash64("content", "place").alias("b"), "words")
    block = F.floor(F.col("place") / BLOCK_TURNS).alias("block")
    rows = in_order(contents).select("conv_id", block, turn.alias("turn"))
    rows = rows.groupBy("conv_id", "block").agg(F.array_sort(F.collect_list("turn")).alias("turns"), F.bit_xor("turn.a").alias("a"), F.bit_xor("turn.b").alias("b"))
    rows = running(rows.withColumns({"own_a": F.col("a"), "own_b": F.col("b")}), "conv_id", "block", ["a", "b"], F.bit_xor, _xor)
    return rows.select("conv_id", "block", "turns", _key(F.col("a"), F.col("b")).alias("key"), _key(_xor(F.col("a"), F.col("own_a")), _xor(F.col("b"), F.col("own_b"))).alias("before"))


def _turn_by_turn(blocks: DataFrame, *kept: str) -> DataFrame:
    """One row per turn of each block: ``depth``, ``words``, and the beginnings ending with it (``key``) and before it (``parent``)."""
    def upto(n: Column) -> Column:
        part = lambda x: F.aggregate(F.slice("turns", F.lit(1), n), F.col(f"before.{x}"), lambda done, t: _xor(done, t[x]))
        return _key(part("a"), part("b"))

    turns = F.transform("turns", lambda t, i: F.struct((t["place"] + 1).alias("depth"), t["words"].alias("words"), upto(i + 1).alias("key"), upto(i).alias("parent")))
    return blocks.select(*kept, F.inline(turns))


def _nodes(blocks: DataFrame) -> DataFrame:
    """All nodes below the root: ``key``, ``parent``, ``depth``, ``words``, ``conv_id`` (smallest member), ``n_convs``."""
    alike = stored(blocks.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("before").alias("before"), F.first("turns").alias("turns")), "turn-blocks")
    # The only block after a beginning has the same members at each of its turns.
    alone = alike.groupBy("before").agg(F.count("*").alias("siblings"), F.first(F.struct("key", "conv_id", "n_convs", "turns")).alias("x")).where("siblings = 1")
    alone = stored(alone.select("before", "x.*"), "lone-blocks")
    parting = alike.join(alone.select("key"), "key", "left_anti")
    refined = (_turn_by_turn(parting, "conv_id", "n_convs").groupBy("key")
               .agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("words").alias("words"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")))
    return refined.unionByName(_turn_by_turn(alone, "conv_id", "n_convs"))


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """For each ``key``, SHA-256 of its ``conv_id``s in rising order, comma-joined.

    Ids are joined to texts of bounded length first; a task then reads a key's texts in
    order and keeps only the state of the digest.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(x.to_pylist() for x in batch.columns)):
                if (a, b) == now:
                    state.update(b",")
                else:
                    if now is not None:
                        done.append((*now, state.hexdigest()))
                    now, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip("abc", x)) for x in done], schema)
        if now is not None:
            yield pa.RecordBatch.from_pylist([dict(zip("abc", (*now, state.hexdigest())))], schema)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("c", pa.string())])
    texts = ends.groupBy("key", F.shiftright("conv_id", ID_BITS).alias("span")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    texts = texts.select("key.a", "key.b", "span", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "span")
    return texts.select("a", "b", "ids").mapInArrow(hashed, "a long, b long, c string").select(_key(F.col("a"), F.col("b")).alias("key"), F.col("c").alias("ends_sha256"))


def conversation_trie(contents: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the tree of beginnings, from ``turn_contents`` of the turns.

    Ids in ``conversations`` (``conv_id``) count as members of the root even without turns.  Per node:
    ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (the parent's smallest member; root: null), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself included), ``saved_tokens`` (words that need not be
    processed again in its subtree: (members - 1) x words of each node's last turn) and ``ends_sha256`` (of the
    members that end here).  Without any conversation there is no node.
    """
    blocks = stored(_blocks(contents), "conversation-blocks")
    lasts = blocks.groupBy("conv_id").agg(F.max_by("key", "block").alias("key"))
    root = _key(F.lit(0).cast("long"), F.lit(0).cast("long"))
    if conversations is not None:
        turnless = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().join(lasts, "conv_id", "left_anti")
        lasts = lasts.union(turnless.select("conv_id", root))
    lasts = stored(lasts, "conversation-ends")
    top = lasts.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    top = top.select("*", root.alias("key"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"))
    nodes = stored(_nodes(blocks).unionByName(top), "trie-nodes")

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = nodes.withColumns({"saved": (F.col("n_convs") - 1) * F.col("words"), "leaves": (F.col("n_children") == 0).cast("long")})
    nodes = stored(nodes, "trie-nodes")
    # What an owner's nodes hold from a given depth on: their sum without those above.
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.sum("saved").alias("all_saved"), F.sum("leaves").alias("all_leaves"))
    placed = running(nodes.withColumns({"own_saved": F.col("saved"), "own_leaves": F.col("leaves")}), "conv_id", "depth", ["saved", "leaves"], F.sum, lambda a, b: a + b)
    placed = placed.join(owned.drop("top"), "conv_id")
    # Beginnings above an owner's first node get all that it owns.
    passed = blocks.join(owned.where("top > 0"), "conv_id").where(F.col("block") * BLOCK_TURNS < F.col("top"))
    passed = _turn_by_turn(passed, "top", "all_saved", "all_leaves").where("depth < top").select("key", "all_saved", "all_leaves")
    passed = passed.union(owned.where("top > 0").select(root, "all_saved", "all_leaves")).groupBy("key").agg(F.sum("all_saved").alias("more_saved"), F.sum("all_leaves").alias("more_leaves"))
    total = lambda x: (F.col(f"all_{x}") - F.col(x) + F.col(f"own_{x}") + F.coalesce(f"more_{x}", F.lit(0))).alias("saved_tokens" if x == "saved" else "n_leaves")

    above = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = placed.join(passed, "key", "left").join(_digests_of_ends(lasts), "key", "left").join(above, "parent", "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", total("leaves"), total("saved"),
                        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
