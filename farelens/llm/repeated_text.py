"""Cut out passages that occur more than once in a collection.

A passage is long by its bytes or by its words: a string of 400 bytes, or 51 words in a
row whatever white space parts them.  A byte or word goes if some string of that length
that covers it also starts anywhere else.

Suffixes are compared at anchors only: the anchor of a string is the place
of the smallest hash in its first places (``window``), so equal strings have their anchors
at equal distances.  Tasks list their own suffixes; the lists are merged by refining
blocks of suffixes that agree: first on the context that all strings of an anchor
share, then on the context that covers them all, and last, where the two disagree, on
each string.  A suffix that is alone in its block drops out, so the last step
only sees the ends of repeated passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.arrays import SpanHash, joined, mix, repeats, slices, texts_of, word_spans
from farelens.llm.cells import membership
from farelens.llm.storage import stored
from farelens.sources.tables import read_table

PLACE = np.uint64((1 << 28) - 1)
SPANS = "key long, low int, high int, shared long, whole long, role int"
ASKS, SPEAKS, KNOWN = range(3)


@dataclass(frozen=True)
class Measure:
    """From which ``length`` on a repeated string is cut, in bytes or in words.

    Anchors are chosen among ``window`` places by hashes of ``gram`` symbols.
    """

    length: int
    window: int
    gram: int
    words: bool

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The bytes or hashed words of all texts one after another, and where each text begins (and the last ends)."""
        data, offsets = joined(texts)
        if not self.words:
            return data, offsets
        starts, ends, bounds = word_spans(data, offsets)
        return SpanHash(data)(starts, ends), bounds


BYTES = Measure(length=400, window=128, gram=12, words=False)
WORDS = Measure(length=51, window=24, gram=2, words=True)


def anchors(size: int, offsets: np.ndarray, spans: SpanHash, measure: Measure) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each anchor with the first and last start of the strings that it stands for."""
    if size < measure.length:
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(size - measure.gram + 1)
    least = (spans(at, at + measure.gram) & ~PLACE) | (at.astype(np.uint64) & PLACE)
    width = 1
    while width < measure.window:
        step = min(width, measure.window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    lengths = np.diff(offsets)
    fits = lengths >= measure.length
    sizes = lengths[fits] - measure.length + 1
    starts = np.repeat(offsets[:-1][fits] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3
    place = starts + (((least[starts] & PLACE) - starts.astype(np.uint64)) & PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    return place[first], starts[first], starts[np.append(first[1:], len(starts)) - 1]


def question(keys: np.ndarray, low: np.ndarray, high: np.ndarray, shared: np.ndarray, whole: np.ndarray) -> pa.RecordBatch:
    """Rows that ask whether others have the same contexts.

    What repeats within the batch is already KNOWN to repeat: such ranges of starts
    are joined up, and the first of equal ones SPEAKS for them before the other tasks.  So a
    passage that very many documents have sends one row a batch.
    """
    again, later = repeats(whole)
    open_rows, witness, known = np.flatnonzero(~again), np.flatnonzero(again & ~later), np.flatnonzero(again)
    begin = np.flatnonzero(np.concatenate([[True], (keys[known[1:]] != keys[known[:-1]]) | (low[known[1:]] != high[known[:-1]] + 1)])) if len(known) else known
    run_low, run_keys = low[known[begin]], keys[known[begin]]
    run_high = high[known[np.append(begin[1:], len(known)) - 1]] if len(known) else run_low
    own = mix(run_keys.view(np.uint64) + run_low.astype(np.uint64)).view(np.int64)
    n, w, k = len(open_rows), len(witness), len(begin)
    join = lambda *parts, kind: pa.array(np.concatenate(parts).astype(kind))
    return pa.RecordBatch.from_arrays(
        [join(keys[open_rows], keys[witness], run_keys, kind=np.int64), join(low[open_rows], low[witness], run_low, kind=np.int32),
         join(high[open_rows], high[witness], run_high, kind=np.int32), join(shared[open_rows].view(np.int64), shared[witness].view(np.int64), own, kind=np.int64),
         join(whole[open_rows].view(np.int64), whole[witness].view(np.int64), own, kind=np.int64), pa.array(np.repeat([ASKS, SPEAKS, KNOWN], [n, w, k]).astype(np.int32))],
        [x.split()[0] for x in SPANS.split(", ")])


def answers(questions: DataFrame) -> DataFrame:
    """Ranges of starts (``key``, ``low``, ``high``) whose shared context repeats.

    ``sure`` holds if all strings in a range repeat.  Where a block has ranges that aren't sure, ``read``
    marks these and one of each kind of sure ones: the strings in them tell.
    """
    shared, whole = Window.partitionBy("shared"), Window.partitionBy("shared", "whole")
    sure = (F.col("role") != ASKS) | (F.col("n_whole") > 1)
    counted = (questions.withColumns({"n_shared": F.count("*").over(shared), "n_whole": F.count("*").over(whole), "rank": F.row_number().over(whole.orderBy("key", "low"))})
               .where((F.col("role") == KNOWN) | (F.col("n_shared") > 1)).withColumn("sure", sure).withColumn("all_sure", F.min("sure").over(shared)))
    return counted.select("key", "low", "high", "sure", (~F.col("all_sure") & (~F.col("sure") | (F.col("rank") == 1))).alias("read"))


def repeated_starts(keyed: DataFrame, measure: Measure) -> DataFrame:
    """Where repeated strings start in each text: ranges (``low``, ``high``) of its bytes or words.

    ``keyed`` has ``key``, a 64-bit hash of the row, and ``text``.
    """

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(1))
            for start, stop in slices(texts):
                symbols, offsets = measure.symbols(texts[start:stop])
                spans = SpanHash(symbols)
                place, low, high = anchors(len(symbols), offsets, spans, measure)
                row = np.searchsorted(offsets, low, "right") - 1
                yield question(batch.column(0).to_numpy()[start + row], low - offsets[row], high - offsets[row],
                               spans(place, place + measure.length - measure.window + 1), spans(low, high + measure.length))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(1))
            for start, stop in slices(texts):
                symbols, offsets = measure.symbols(texts[start:stop])
                ranges = batch.column(2)[start:stop]
                flat = pc.list_flatten(ranges)
                low, high = (pc.struct_field(flat, i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
                row = np.repeat(np.arange(stop - start), pc.list_value_length(ranges).to_numpy(zero_copy_only=False))
                sizes = high - low + 1
                row, at = np.repeat(row, sizes), np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                codes = SpanHash(symbols)(at + offsets[row], at + offsets[row] + measure.length)
                yield question(batch.column(0).to_numpy()[start + row], at, at, codes, codes)

    ranges = stored(answers(keyed.select("key", "text").mapInArrow(suffixes, SPANS)), "repeated-ranges")
    unsure = stored(ranges.where("read").select("key", "low", "high").distinct().groupBy("key").agg(F.collect_list(F.struct("low", "high")).alias("ranges")), "unsure-ranges")
    may_hold = membership(unsure.select("key"))
    # Repeated rows are needed as often as they occur: each is an occurrence of its strings.
    read = keyed.select("key", "text").where(may_hold("key")).join(unsure, "key").select("key", "text", "ranges")
    exact = answers(read.mapInArrow(strings, SPANS))
    return ranges.where("sure").select("key", "low", "high").union(exact.select("key", "low", "high")).distinct()


def covered(size: int, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in any of the given spans."""
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, begins, 1)
    np.add.at(edge, ends, -1)
    return np.cumsum(edge)[:-1] > 0


def cut_repeats(documents: DataFrame, by_words: bool = False) -> DataFrame:
    """All columns of ``documents``, with what remains of ``text``.

    Strings of 400 bytes that occur elsewhere are cut, and with ``by_words`` also passages of more than 50 words.
    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept_sha256`` (of the
    remaining bytes, put together) and ``n_repeated_words`` (words in such passages, whether they are
    cut or not).  Columns of these names are replaced.  Every row stays, also
    if nothing is left of its text; a null text counts as empty.  Where a cut runs
    through a character, ``text`` lacks all of it.
    """
    added = ("n_bytes", "n_removed", "n_spans", "kept_sha256", "n_repeated_words")
    names = [c for c in documents.columns if c not in added]
    rows = documents.select(*(F.coalesce("text", F.lit("")).alias("text") if c == "text" else F.col(c) for c in names))
    # Names that no input column has.
    key, found = ("_" * (1 + max(map(len, names))) + x for x in ("key", "starts"))
    keyed = rows.withColumn(key, F.xxhash64("doc_id", "text"))
    texts = keyed.select(F.col(key).alias("key"), "text")
    ranges = repeated_starts(texts, BYTES).withColumn("words", F.lit(False)).union(repeated_starts(texts, WORDS).withColumn("words", F.lit(True)))
    starts = stored(ranges.groupBy("key").agg(F.collect_list(F.struct("words", "low", "high")).alias("starts")), "repeated-starts")
    may_hold = membership(starts.select("key"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, removed, runs, digests, in_passages = [], [], [], [], []
            for text, found in zip(batch.column(at), batch.column(len(names))):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                spans = np.array([tuple(x.values()) for x in found.as_py() or ()], np.int64).reshape(-1, 3)
                words, low, high = spans[spans[:, 0] == 1], *spans[spans[:, 0] == 0, 1:].T
                gone = covered(len(data), low, high + BYTES.length)
                begins, ends, _ = word_spans(data, np.array([0, len(data)]))
                in_passages.append(int(covered(len(begins), words[:, 1], words[:, 2] + WORDS.length).sum()))
                if by_words:
                    gone |= covered(len(data), begins[words[:, 1]], ends[words[:, 2] + WORDS.length - 1])
                kept = data[~gone].tobytes()
                left.append(b"".join(x.tobytes().decode(errors="ignore").encode() for x in np.split(data, np.flatnonzero(gone[1:] != gone[:-1]) + 1)[int(gone[:1].any())::2]).decode())
                removed.append(int(gone.sum()))
                runs.append(int(gone[:1].any()) + int((gone[1:] & ~gone[:-1]).sum()))
                digests.append(hashlib.sha256(kept).hexdigest())
            columns = [pa.array(left, batch.column(at).type) if i == at else batch.column(i) for i in range(len(names))]
            sizes = pc.cast(pc.binary_length(batch.column(at)), pa.int64())
            yield pa.RecordBatch.from_arrays([*columns, sizes, pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(digests, pa.string()), pa.array(in_passages, pa.int64())], [*names, *added])

    at = names.index("text")
    whole = keyed.where(~may_hold(key)).select(*names, F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
                                                 F.lit(0).cast("long").alias("n_spans"), F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"),
                                                 F.lit(0).cast("long").alias("n_repeated_words"))
    return whole.union(keyed.where(may_hold(key)).join(starts.toDF(key, found), key, "left").select(*names, found).mapInArrow(cut, whole.schema))


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What repeated passages take from each of the whole ``documents`` table."""
    return cut_repeats(read_table(spark, tables, "documents").select("doc_id", "text")).drop("text")
