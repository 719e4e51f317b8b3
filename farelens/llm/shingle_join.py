"""Documents whose word shingles overlap, by combinations of rare-first prefixes.

Two sets with a Jaccard similarity of at least t share the k smallest of their
common shingles within their first n - ceil(t n) + k ones, in any one order.  The
order here is rare first.  A rare shingle in a document's prefix is an index
entry by itself; shingles that a large share of all documents have are entered
only as pairs, from a prefix that is longer by one.  The pairs of a prefix grow with
its square, so sets of PAIRED shingles or more enter frequent shingles singly.  As linked
sets are of similar size, sets just below that do both, and no link is lost.

Documents that share an entry are candidates.  Two exact bounds rule most of them
out before their sets are read: how many shingles can still be common after
the shared entry, and how many differ at least, by a parity sketch of the sets.
Every link is verified on the whole sets.

Groups of near copies share most entries.  Each entry therefore compares its
documents with one of them first, then with a few others; only documents that this
leaves in different components are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.arrays import LOWER, SpanHash, distinct, joined, mix, slices, texts_of, word_spans
from farelens.llm.cells import blocks_of, membership, merged_table
from farelens.llm.components import connected_components
from farelens.llm.storage import stored
from farelens.sources.tables import read_table

WORDS = 5
SIMILARITY = 80  # in percent
COUNTER_BITS = 22
FREQUENT = 0.005  # of all documents
PAIRED = 160  # shingles of a set
SALTS = 32
PIVOTS = 8  # of an entry, for the second comparison
ENTRY_SKETCH = 32  # numbers at most in the sketches that entries carry
SKETCH = ["parity_1", "parity_2", "parity_3", "parity_4"]


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending.  Fewer words than
    WORDS make one shingle, none make none."""
    data, offsets = joined(texts)
    starts, ends, bounds = word_spans(data, offsets)
    words = SpanHash(SpanHash(LOWER[data])(starts, ends))
    whole = np.arange(max(0, len(starts) - WORDS + 1))
    shingles = words(whole, whole + WORDS)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= WORDS:
            yield distinct(shingles[a:b - WORDS + 1])
        else:
            yield words(np.array([a]), np.array([b])) + np.uint64(b - a) if b > a else shingles[:0]


def set_key(shingles: np.ndarray) -> int:
    """One number for a set; equal sets have equal ones."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64))[0].astype(np.int64))


def parity_sketch(shingles: np.ndarray, longs: int = len(SKETCH)) -> np.ndarray:
    """Parities of the shingles, dealt out by hash, as 64-bit numbers.
    Two sets differ in at least as many shingles as their sketches do in bits."""
    bits = 64 * longs
    odd = np.bincount((mix(shingles) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def long_sketch(shingles: np.ndarray, most: int = 1 << 20) -> np.ndarray:
    """A sketch of two to four bits for each shingle but at most ``most`` numbers; its size is a power of two."""
    return parity_sketch(shingles, min(most, max(len(SKETCH), 1 << (2 * len(shingles) // 64).bit_length())))


def prefix_length(n: int, k: int = 1) -> int:
    return min(n, n - -(-SIMILARITY * n // 100) + k)


def index_entries(shingles: np.ndarray, counts: np.ndarray, frequent: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Entries of one set, how many shingles two sets can share if an entry holds their first common
    ones, and how many of the entries, at the end, are of frequent shingles.

    ``counts`` is a table of how many documents have a shingle (or more), by its top bits.
    """
    n = len(shingles)
    known = counts[(shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
    order = np.argsort(known, kind="stable")
    shingles, known = shingles[order], known[order]
    rare = int(np.searchsorted(known, frequent, "right"))
    prefix = prefix_length(n)
    singly = prefix if n == 1 or 100 * n >= SIMILARITY * PAIRED else min(rare, prefix)
    entries, left = [shingles[:singly]], [n - np.arange(singly)]
    if 1 < n < PAIRED:
        often = shingles[rare:prefix_length(n, 2)]
        i, j = np.triu_indices(len(often), 1)
        entries.append(mix(mix(often[i]) + mix(often[j])))
        left.append(n - rare - j + 1)
    entries = np.concatenate(entries)
    return entries, np.concatenate(left), len(entries) - min(rare, singly)


def _measure(documents: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``doc_id``, ``n_shingles``, ``set_key``, ``text_hash`` and sketch of all documents, and the table of shingle counts."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.uint32)
        arrow = None
        for batch in batches:
            arrow = batch.column(0).type
            texts = texts_of(batch.column(1))
            for start, stop in slices(texts):
                sets = list(shingle_sets(texts[start:stop]))
                cells, times = np.unique(np.concatenate(sets) >> np.uint64(64 - COUNTER_BITS), return_counts=True)
                counts[cells.astype(np.int64)] += times.astype(np.uint32)
                sketches = np.array([parity_sketch(x) for x in sets])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:stop], pa.array([len(x) for x in sets], pa.int64()), pa.array([set_key(x) if len(x) else None for x in sets], pa.int64()), batch.column(2)[start:stop],
                     *(pa.array(x) for x in sketches.T), *(pa.array([long_sketch(x, most) for x in sets], pa.list_(pa.int64())) for most in (ENTRY_SKETCH, 1 << 20)), pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())], names)
        if arrow is not None:
            blocks = blocks_of(counts)
            yield pa.RecordBatch.from_arrays([pa.nulls(len(blocks), arrow), *(pa.nulls(len(blocks), pa.int64()) for _ in names[1:-4]), *[pa.nulls(len(blocks), pa.list_(pa.int64()))] * 2, *blocks.columns], names)

    names = ["doc_id", "n_shingles", "set_key", "text_hash", *SKETCH, "few_parities", "parities", "block", "cells"]
    longs = ", ".join(f"{x} long" for x in names[1:-4])
    hashed = documents.select("doc_id", "text", F.xxhash64("text"))
    measured = stored(hashed.mapInArrow(measure, f"doc_id {kind}, {longs}, few_parities array<long>, parities array<long>, block int, cells binary"), "shingle-sets")
    return measured.where("block is null").drop("block", "cells"), merged_table(measured.where("block is not null").select("block", "cells"), COUNTER_BITS, np.uint32)


def _candidates(documents: DataFrame, counts: np.ndarray, frequent: int) -> DataFrame:
    """Index entries that several sets share: ``entry``, ``set_key``, ``n`` and the ``pivot`` to compare with first."""
    shared = documents.sparkSession.sparkContext.broadcast(counts)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(0))
            for start, stop in slices(texts):
                sets = {set_key(x): x for x in shingle_sets(texts[start:stop]) if len(x)}
                if not sets:
                    continue
                entries, left, often = zip(*(index_entries(x, shared.value, frequent) for x in sets.values()))
                sizes = np.array([len(x) for x in entries])
                repeat = lambda x: np.repeat(np.array(x), sizes)
                hot = np.arange(sizes.sum()) >= np.repeat(np.cumsum(sizes) - np.array(often), sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(entries).astype(np.int64)), pa.array(repeat(list(sets))), pa.array(repeat([len(x) for x in sets.values()]).astype(np.int32)),
                     pa.array(np.concatenate(left).astype(np.int32)), pa.array(hot)], ["entry", "set_key", "n", "left", "hot"])

    entries = documents.select("text").mapInArrow(enter, "entry long, set_key long, n int, left int, hot boolean")
    # Only entries of frequent shingles can gather a large share of all documents.
    salt = F.when(F.col("hot"), F.pmod("set_key", F.lit(SALTS))).otherwise(0)
    block = Window.partitionBy("entry", "salt")
    held = entries.withColumn("salt", salt).withColumns({"pivot": F.min("set_key").over(block), "top": F.max("set_key").over(block), "n_pivot": F.min_by("n", "set_key").over(block)})
    return stored(held.where("hot or pivot != top").select("entry", "set_key", "n", "left", "pivot", "n_pivot").distinct(), "shared-entries")


def _sets_of(documents: DataFrame, measured: DataFrame, keys: DataFrame) -> DataFrame:
    """The sets in ``keys``: ``set_key``, ``shingles``.

    A table of bits tells nearly all other texts apart before they are split into words.
    """
    may_hold = membership(measured.join(keys, "set_key", "left_semi").groupBy("set_key").agg(F.min("text_hash").alias("text_hash")).select("text_hash"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(0).filter(pa.array(may_hold.func(batch.column(1).to_pandas()))))
            for start, stop in slices(texts):
                sets = {set_key(x): x for x in shingle_sets(texts[start:stop]) if len(x)}
                yield pa.RecordBatch.from_arrays([pa.array(list(sets), pa.int64()), pa.array([x.view(np.int64) for x in sets.values()], pa.list_(pa.int64()))], ["set_key", "shingles"])

    found = documents.select("text", F.xxhash64("text")).mapInArrow(collect, "set_key long, shingles array<long>")
    return stored(found.join(keys, "set_key", "left_semi").dropDuplicates(["set_key"]), "sets")


def _may_link(n: Column, m: Column, differ: Column) -> Column:
    """Whether sets of n and m shingles that differ in at least so many can be similar enough."""
    return (100 + SIMILARITY) * differ <= (100 - SIMILARITY) * (n + m)


def _differing_bits(ours: list[Column], theirs: list[Column]) -> Column:
    return sum((F.bit_count(a.bitwiseXOR(b)) for a, b in zip(ours, theirs)), F.lit(0))


def _differing_parities(a: Column, b: Column) -> Column:
    """How many bits of two long sketches differ; the longer one is folded to the size of the other."""
    xor = lambda x, y: x.bitwiseXOR(y)

    def fitted(x: Column, y: Column) -> Column:
        half = (F.size(x) / 2).cast("int")
        return F.when(F.size(x) > F.size(y), F.zip_with(F.slice(x, F.lit(1), half), F.slice(x, half + 1, half), xor)).otherwise(x)

    bits = F.zip_with(fitted(a, b), fitted(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    # Sets of similar size have sketches that differ by one folding at most; others can't link.
    return F.when(F.greatest(F.size(a), F.size(b)) <= 2 * F.least(F.size(a), F.size(b)), F.aggregate(bits, F.lit(0), lambda total, n: total + n)).otherwise(F.lit(1 << 30))


def _both(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs with the columns of both sets, as ``..._a`` and ``..._b``."""
    side = lambda x: sets.select(F.col("set_key").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in sets.columns if c != "set_key"))
    return pairs.join(side("a"), "a").join(side("b"), "b")


def _keys(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("set_key")).union(pairs.select("b"))


def _linked(documents: DataFrame, measured: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough."""
    pairs = stored(pairs.distinct(), "pairs")
    may_hold = membership(_keys(pairs))
    known = measured.where(may_hold("set_key")).dropDuplicates(["set_key"]).select("set_key", "n_shingles", "parities")
    may_link = _may_link(F.col("n_shingles_a"), F.col("n_shingles_b"), _differing_parities(F.col("parities_a"), F.col("parities_b")))
    pairs = stored(_both(pairs, known).where(may_link).select("a", "b"), "pairs")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    similar = 100 * common >= SIMILARITY * (F.size("shingles_a") + F.size("shingles_b") - common)
    return stored(_both(pairs, _sets_of(documents, measured, _keys(pairs).distinct())).where(similar).select("a", "b"), "links")


def _regrouped(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components after further links."""
    return groups if links.isEmpty() else connected_components(groups.toDF("a", "b").union(links))


def _open_entries(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of entries whose sets are in different components so far."""
    placed = shared.join(groups, shared["set_key"] == groups["node"], "left").select("entry", "set_key", "n", "left", F.coalesce("component", "set_key").alias("component"))
    split = placed.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("entry")
    return stored(placed.join(split, "entry", "left_semi"), "open-entries")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Each document's number of distinct shingles and the group it is linked into.

    Reads ``doc_id`` and ``text``.  ``component_id`` is the smallest id that a document
    reaches over links, its own if it has none.  One row per input row.  Texts
    without words have no shingles and no links; equal sets are always linked.
    """
    documents = documents.select("doc_id", "text")
    measured, counts = _measure(documents)
    frequent = max(200, int(FREQUENT * measured.count())) + int(counts.mean())
    shared = _candidates(documents, counts, frequent)

    sizes_fit = F.least("n", "n_pivot") * 100 >= SIMILARITY * F.greatest("n", "n_pivot")
    first = shared.where((F.col("set_key") != F.col("pivot")) & sizes_fit).select(F.col("set_key").alias("a"), F.col("pivot").alias("b"))
    heads = shared.groupBy("entry").agg(F.min("pivot").alias("b"), F.max("pivot").alias("top")).where("b != top").drop("top")
    first = first.union(shared.where("set_key = pivot").join(heads, "entry").where("pivot != b").select(F.col("pivot").alias("a"), "b"))
    groups = connected_components(_linked(documents, measured, first))

    in_reach = (100 + SIMILARITY) * F.least("a.left", "b.left") >= SIMILARITY * (F.col("a.n") + F.col("b.n"))
    pair = F.col("a.set_key").alias("a"), F.col("b.set_key").alias("b")
    rows = _open_entries(shared, groups)
    row = F.struct("set_key", "n", "left", "component")
    others = rows.groupBy("entry").agg(F.array_distinct(F.array(*(F.min_by(row, F.xxhash64("set_key", F.lit(i))) for i in range(PIVOTS)))).alias("others")).select("entry", F.inline("others"))
    second = rows.alias("a").join(others.alias("b"), (F.col("a.entry") == F.col("b.entry")) & (F.col("a.component") != F.col("b.component")) & in_reach)
    groups = _regrouped(groups, _linked(documents, measured, second.select(*pair)))

    sketches = measured.where("set_key is not null").dropDuplicates(["set_key"]).select("set_key", "few_parities", *SKETCH)
    rows = stored(_open_entries(shared, groups).join(sketches, "set_key"), "open-entries")
    may_link = in_reach & _may_link(F.col("a.n"), F.col("b.n"), _differing_bits(*([F.col(f"{x}.{c}") for c in SKETCH] for x in "ab")))
    rest = rows.alias("a").join(rows.alias("b"), (F.col("a.entry") == F.col("b.entry")) & (F.col("a.component") < F.col("b.component")) & may_link)
    # Functions on arrays are not compiled.  A generated column keeps them out of the join's own condition.
    still = _may_link(F.col("a.n"), F.col("b.n"), _differing_parities(F.col("a.few_parities"), F.col("b.few_parities")))
    rest = rest.select(*pair, F.explode_outer(F.array(still)).alias("still")).where("still").select("a", "b")
    groups = _regrouped(groups, _linked(documents, measured, rest))

    members = measured.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    placed = members.join(groups, members["set_key"] == groups["node"], "left").select("set_key", "first_id", F.coalesce("component", "set_key").alias("component"))
    names = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(names, "component").select("set_key", "component_id")
    return measured.join(named, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """The documents, all columns, without near copies: the smallest id of each group stays.

    Of equal rows one stays.  An id with several texts stays if one of them does, and rows
    without an id stay.  Only rows that may have to go are joined to the groups.
    """
    groups = near_duplicate_groups(documents).where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("rows"), F.max(F.col("component_id") == F.col("doc_id")).alias("stays"))
    doubtful = stored(groups.where("not stays or rows > 1").select(F.col("doc_id").alias("__id"), F.col("stays").alias("__stays")), "copies")
    may_hold = membership(doubtful.select(F.xxhash64("__id")))
    doubted = may_hold(F.xxhash64("doc_id"))
    judged = documents.where(doubted).join(doubtful, F.col("doc_id") == F.col("__id"), "left").where(F.coalesce("__stays", F.lit(True)))
    once = judged.where("__stays").select(*documents.columns).dropDuplicates(["doc_id", "text"])
    return documents.where(~doubted).union(judged.where("__stays is null").select(*documents.columns)).union(once)


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(read_table(spark, tables, "documents"))
