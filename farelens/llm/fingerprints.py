"""Fingerprints of documents from locally consistent parsing.

Deterministic coin tossing cuts a text into short phrases at places that depend
only on a few symbols around them.  Phrases get names by content, the names are
cut into phrases again, and so on.  Equal passages therefore get equal names in
their interior wherever they stand.  A fingerprint keeps the smallest hashes of
a text's phrase names; the overlap of two fingerprints estimates the share of
phrases that two texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.arrays import SpanHash, distinct, joined, mix, slices
from farelens.llm.storage import stored
from farelens.sources.tables import read_table

KEPT = 32
FIRST_LEVEL = 2
TOSSES = 3


def phrase_starts(names: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where phrases begin in sequences of names laid end to end.

    A toss replaces each symbol by the lowest bit in which it differs from its
    left neighbour, and that bit's value.  Three tosses leave labels below 8;
    phrases begin where these peak, and have two symbols at least.  A run of one symbol stays in one phrase.
    """
    labels = names
    for _ in range(TOSSES):
        left = np.empty_like(labels)
        left[1:], left[:1] = labels[:-1], 0
        differ = labels ^ left
        place = np.bitwise_count((differ & (~differ + differ.dtype.type(1))) - differ.dtype.type(1))
        bit = (labels >> np.minimum(place, 8 * labels.itemsize - 1).astype(labels.dtype)) & labels.dtype.type(1)
        labels = (place << np.uint8(1)) | bit.astype(np.uint8)
        labels[bounds[:-1][bounds[:-1] < len(labels)]] = 0
    peak = np.zeros(len(labels), dtype=bool)
    peak[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] >= labels[2:])
    heads = bounds[:-1][bounds[:-1] < len(labels)]
    peak[heads[heads + 1 < len(labels)] + 1] = False
    peak[heads] = True
    return np.flatnonzero(peak)


def phrase_names(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of all phrases from FIRST_LEVEL up, and the text each belongs to.  A
    text's parsing ends when one phrase is left, which names the whole text."""
    found, names, level = [], data, 0
    texts = np.arange(len(bounds) - 1)
    while len(names):
        level += 1
        starts = phrase_starts(names, bounds)
        ends = np.append(starts[1:], len(names))
        names = SpanHash(names)(starts, ends)
        bounds = np.searchsorted(starts, bounds)
        sizes = np.diff(bounds)
        own = np.repeat(texts, sizes)
        done = sizes[np.searchsorted(texts, own)] == 1
        if level >= FIRST_LEVEL:
            found.append((names, own))
        elif done.any():
            found.append((names[done], own[done]))
        open_texts = sizes > 1
        names, texts = names[~done], texts[open_texts]
        bounds = np.concatenate([[0], np.cumsum(sizes[open_texts])])
    return (np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """The KEPT smallest 32-bit hashes of each text's phrase names, ascending; none for an empty text."""
    result: list[np.ndarray] = []
    column = pa.array(texts, pa.large_string())
    for start, stop in slices(column):
        names, own = phrase_names(*joined(column[start:stop]))
        ranked = distinct((own.astype(np.uint64) << np.uint64(32)) | (mix(names) >> np.uint64(32)))
        edges = np.searchsorted(ranked, np.arange(stop - start + 1, dtype=np.uint64) << np.uint64(32))
        small = ranked.astype(np.uint32)
        result += [small[a:min(a + KEPT, b)] for a, b in zip(edges[:-1], edges[1:])]
    return result


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases: of the smallest hashes of either, those that both have."""
    both = np.sort(np.concatenate([a, b]))
    if not len(both):
        return 1.0
    first = np.append(True, both[1:] != both[:-1])
    return float((~first).sum() if first.sum() <= KEPT else (~first[:np.flatnonzero(first)[KEPT]]).sum()) / min(KEPT, int(first.sum()))


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the beginning of another."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


COLUMNS = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare(ids: list, texts: list[str], kind: pa.DataType) -> list[pa.Array]:
    """Result columns of all texts but the last, each compared with its successor."""
    changed = [edited(a, b) for a, b in zip(texts, texts[1:])]
    own, other = fingerprints(texts), fingerprints(changed)
    hexed = lambda x: x.astype(">u4").tobytes().hex()
    return [pa.array(ids, kind), pa.array([len(x) for x in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(x.encode()).hexdigest() for x in changed], pa.string()),
            pa.array([hexed(x) for x in own[:-1]], pa.string()), pa.array([hexed(x) for x in other], pa.string()),
            pa.array([likeness(a, b) for a, b in zip(own, other)], pa.float64()),
            pa.array([likeness(a, b) for a, b in zip(own, own[1:])], pa.float64())]


def fingerprint_neighbours(documents: DataFrame) -> DataFrame:
    """Each document's fingerprint, compared with an edited copy's and the next document's.

    Documents follow each other by ``doc_id``, equal ids by text; the first follows
    the last.  Reads ``doc_id`` and ``text``; a null text counts as empty, and an
    empty text has an empty fingerprint, like that of another empty text only.

    The table is sorted once.  A task compares the documents of its range; the
    pairs that lie across two ranges, one per range, are compared afterwards.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id", "text").sortWithinPartitions("doc_id", "text").withColumn("range", F.spark_partition_id())
    kind = rows.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(x.split()[0] for x in COLUMNS.split(", "))]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_id, held, begun, place, arrow = None, None, False, None, None

        def edge(text: str, last: bool) -> pa.RecordBatch:
            empty = [pa.nulls(1, pa.int64()), *(pa.nulls(1, pa.string()) for _ in range(3)), *(pa.nulls(1, pa.float64()) for _ in range(2))]
            return pa.RecordBatch.from_arrays([pa.array([held_id if last else None], arrow), *empty, pa.array([place], pa.int32()), pa.array([last]), pa.array([text])],
                                              [*names, "range", "last", "text"])

        for batch in batches:
            arrow = batch.column(0).type
            for start, stop in slices(batch.column(1).cast(pa.large_string())):
                ids, texts = batch.column(0)[start:stop].to_pylist(), batch.column(1)[start:stop].to_pylist()
                place = batch.column(2)[0].as_py()
                if not begun:
                    begun = True
                    yield edge(texts[0], False)
                else:
                    ids, texts = [held_id, *ids], [held, *texts]
                held_id, held = ids[-1], texts[-1]
                n = len(texts) - 1
                if n:
                    yield pa.RecordBatch.from_arrays([*_compare(ids[:-1], texts, arrow), pa.nulls(n, pa.int32()), pa.nulls(n, pa.bool_()), pa.nulls(n, pa.string())],
                                                     [*names, "range", "last", "text"])
        if begun:
            yield edge(held, True)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                texts = [batch.column(1)[row].as_py(), batch.column(2)[row].as_py()]
                yield pa.RecordBatch.from_arrays(_compare([batch.column(0)[row].as_py()], texts, batch.column(0).type), names)

    walked = stored(ordered.mapInArrow(walk, f"doc_id {kind}, {COLUMNS}, range int, last boolean, text string"), "fingerprints")
    edges = walked.where("range is not null")
    # Two rows per range of the sorted table, whatever its size.
    in_order = Window.orderBy("range", "last")
    first = F.first("text").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    across = (edges.select("doc_id", "text", F.coalesce(F.lead("text").over(in_order), first).alias("following"), "last")
              .where("last").drop("last").mapInArrow(pair, f"doc_id {kind}, {COLUMNS}"))
    return walked.where("range is null").select(*names).union(across)


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table."""
    return fingerprint_neighbours(read_table(spark, tables, "documents"))
