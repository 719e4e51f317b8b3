"""Score texts with a language model whose counts lie in a Bloom filter.

Counts of words and word pairs are quantised to powers of two.  The filter stores
a pair once for each power that its count reaches, so that repeated membership
probes read the count back: a few bits per pair, no keys.  A probability is
interpolated between the pair's relative frequency and the word's own one.

The filter grows with the counts, and each of its segments has the size that its own
counts need.  A filter that fits is sent to every worker.  A larger one stays
in its segments: the texts' pairs travel to them and the counts back.  Word
counts are exact and of any number: frequent words' travel to the workers,
others' are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.arrays import LOWER, SpanHash, distinct, joined, mix, slices, sums_by, texts_of, word_spans
from farelens.llm.storage import stored
from farelens.sources.tables import read_table

SEGMENT_BITS = 11  # the filter is built in 2^11 segments or more
PROBES = 3
ROOM = 16  # bits for each stored power: one in 200 absent pairs seems present
LEVELS = 48
SHARED_BYTES = 128 << 20  # the largest filter that every worker gets whole
FREQUENT_WORDS = 1 << 18
WEIGHTS = np.array([0.01, 0.03, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9])
END = np.uint64(0x5851F42D4C957F2D)
SLICE = 12 << 20


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens (lower-case words, then one end per text) and the bounds of each text's."""
    data, offsets = joined(texts)
    starts, ends, bounds = word_spans(data, offsets)
    codes = np.full(len(starts) + len(texts), END, np.uint64)
    codes[np.arange(len(starts)) + np.repeat(np.arange(len(texts)), np.diff(bounds))] = SpanHash(LOWER[data])(starts, ends)
    return codes, bounds + np.arange(len(bounds))


def pair_codes(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each token, the hash of it after its predecessor; a text's first follows an end."""
    before = np.empty_like(codes)
    before[1:] = codes[:-1]
    before[bounds[:-1]] = END
    return mix(before * np.uint64(3) + codes)


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    return values[first], np.diff(np.append(first, len(values)))


def places(spread: np.ndarray, probe: int, size: np.ndarray | int) -> np.ndarray:
    """The bit, of ``size`` ones, that a scattered code has for a probe."""
    low = np.uint64(0xFFFFFFFF)
    return (((spread & low) + np.uint64(probe) * (spread >> np.uint64(32))) & low) * size >> np.uint64(32)


class CountFilter:
    """Quantised counts: level j holds what occurs ``2^(j-1)`` times or more.

    ``sizes`` has the bits of each segment, which the first bits of a code name.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray) -> None:
        self.sizes, self.bits = sizes.astype(np.uint64), bits
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.shift = np.uint64(65 - len(sizes).bit_length())

    def levels(self, codes: np.ndarray) -> np.ndarray:
        """The highest unbroken level of each code, 0 if it isn't there."""
        found = np.zeros(len(codes), np.uint8)
        segment = codes >> self.shift
        left = np.flatnonzero(self.sizes[segment])
        for level in range(1, LEVELS + 1):
            spread = mix(codes[left] + np.uint64(level))
            for probe in range(PROBES):
                part = segment[left]
                at = self.begins[part] + places(spread, probe, self.sizes[part])
                hit = (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                left, spread = left[hit], spread[hit]
            if not len(left):
                break
            found[left] = level
        return found


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (a hash) and how often it occurs (``times``), ends of texts included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = texts_of(batch.column(0))
            for start, stop in slices(column, SLICE):
                words, times = counted(tokens(column[start:stop])[0])
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], ["word", "times"])

    return texts.select("text").mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))


def segment_bits(spark: SparkSession) -> int:
    return max(SEGMENT_BITS, (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length())


def by_segment(grams: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """Each segment that sorted codes reach, with the begin and end of its codes."""
    cuts = np.searchsorted(grams, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).tolist()
    return [(i, a, b) for i, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(grams)])) if b > a]


def build_filter(texts: DataFrame, parts: int) -> DataFrame:
    """Count words and pairs of all texts and put the counts in a filter of 2^``parts``
    segments: one row for each that isn't empty.

    Tasks send the counts of each segment as one block, sorted by hash, so that
    a pair costs nine bytes of shuffle instead of a row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = texts_of(batch.column(0))
            for start, stop in slices(column, SLICE):
                codes, bounds = tokens(column[start:stop])
                grams, times = counted(np.concatenate([codes, pair_codes(codes, bounds)]))
                ranges = by_segment(grams, parts)
                small = np.minimum(times, 255).astype(np.uint8)
                large = np.flatnonzero(times >= 255)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i for i, _, _ in ranges], pa.int32()), pa.array([grams[a:b].tobytes() for _, a, b in ranges], pa.binary()),
                     pa.array([small[a:b].tobytes() for _, a, b in ranges], pa.binary()),
                     pa.array([times[large[np.searchsorted(large, a):np.searchsorted(large, b)]].tobytes() for _, a, b in ranges], pa.binary())],
                    ["segment", "grams", "times", "large"])

    def add(blocks: pd.DataFrame) -> pd.DataFrame:
        grams = np.concatenate([np.frombuffer(x, np.uint64) for x in blocks["grams"]])
        times = np.concatenate([np.frombuffer(x, np.uint8) for x in blocks["times"]]).astype(np.int64)
        times[times == 255] = np.concatenate([np.frombuffer(x, np.int64) for x in blocks["large"]])
        order = np.argsort(grams)
        grams, times = grams[order], times[order]
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        grams, times = grams[first], np.add.reduceat(times, first)
        top = np.frexp(times)[1]
        size = -(-ROOM * int(top.sum()) // 8) * 8
        bits = np.zeros(size, np.bool_)
        for level in range(1, int(top.max()) + 1):
            spread = mix(grams[top >= level] + np.uint64(level))
            for probe in range(PROBES):
                bits[places(spread, probe, np.uint64(size))] = True
        return pd.DataFrame({"segment": [blocks["segment"].iloc[0]], "size": [size], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    blocks = texts.select("text").mapInArrow(count, "segment int, grams binary, times binary, large binary")
    return stored(blocks.groupBy("segment").applyInPandas(add, "segment int, size long, bits binary"), "pair-counts")


def gathered(segments: DataFrame, sizes: np.ndarray) -> CountFilter:
    """The whole filter in one piece."""
    ends = np.cumsum(sizes) // 8
    whole = np.zeros(int(ends[-1]), np.uint8)
    for row in segments.select("segment", "bits").toLocalIterator():
        whole[ends[row.segment] - len(row.bits):ends[row.segment]] = np.frombuffer(row.bits, np.uint8)
    return CountFilter(sizes, whole)


def _gains(levels: np.ndarray, bounds: np.ndarray, times: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """What the pairs add to each text's log10 probability, for each of WEIGHTS: as
    counted, and as if a pair's own occurrence had not been seen.

    ``levels`` are those of the pairs, ``times`` the counts of the words.
    """
    before = np.empty_like(times)
    before[1:] = times[:-1]
    before[bounds[:-1]] = times[bounds[1:] - 1]
    # No pair occurs more often than its words, so the chances after a word stay within 1.
    pairs = np.minimum(np.where(levels > 0, 2.0 ** (levels.astype(np.int64) - 1), 0), np.minimum(before, times))
    hit = np.flatnonzero(pairs)
    pair, ratio = pairs[hit], total / before[hit] / times[hit]

    def gain(count: np.ndarray, ratio: np.ndarray, hit: np.ndarray) -> np.ndarray:
        cuts = np.searchsorted(hit, bounds)
        missed = (np.diff(bounds) - np.diff(cuts))[:, None] * np.log10(1 - WEIGHTS)
        return missed + np.stack([sums_by(cuts, np.log10(1 - w + w * count * ratio)) for w in WEIGHTS], 1)

    again = pair > 1
    return gain(pair, ratio, hit), gain(pair[again] - 1, ratio[again], hit[again])


def _scored_by_segment(numbered: DataFrame, segments: DataFrame, parts: int, wanted: Callable, score: Callable, schema: str) -> DataFrame:
    """Scores with a filter that no worker holds whole.

    Each slice of texts sends its distinct codes to their segments and gets their
    levels back in the same order.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(texts_of(batch.column(3))):
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(stop - start, part.column(0)[0].as_py())), *part.columns], ["slice", *part.schema.names])

    def texts(table: pa.Table) -> pa.Array:
        return texts_of(table["text"].combine_chunks())

    def ask(table: pa.Table) -> pa.Table:
        grams = distinct(wanted(texts(table)))
        ranges = by_segment(grams, parts)
        return pa.table({"slice": pa.array([table["slice"][0].as_py()] * len(ranges), pa.int64()), "segment": pa.array([i for i, _, _ in ranges], pa.int32()),
                         "grams": pa.array([grams[a:b].tobytes() for _, a, b in ranges], pa.binary())})

    def answer(asked: pa.Table, segment: pa.Table) -> pa.Table:
        model = CountFilter(segment["size"].to_numpy(), np.frombuffer(segment["bits"][0].as_buffer(), np.uint8)) if len(segment) else None
        codes = [np.frombuffer(x.as_buffer(), np.uint64) for x in asked["grams"]]
        levels = [(model.levels(x) if model else np.zeros(len(x), np.uint8)).tobytes() for x in codes]
        return pa.table({"slice": asked["slice"], "segment": asked["segment"], "levels": pa.array(levels, pa.binary())})

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        levels = np.frombuffer(b"".join(answers.sort_by("segment")["levels"].to_pylist()), np.uint8)
        levels_of = lambda codes: levels[np.searchsorted(distinct(codes), codes)]
        return pa.Table.from_batches([score([table[x].combine_chunks() for x in ("row", "doc_id", "held_out")], texts(table), levels_of)])

    cut_texts = stored(numbered.mapInArrow(cut, "slice long, " + ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in numbered.schema)), "slices")
    asked = cut_texts.groupBy("slice").applyInArrow(ask, "slice long, segment int, grams binary")
    answers = asked.groupBy("segment").cogroup(segments.groupBy("segment")).applyInArrow(answer, "slice long, segment int, levels binary")
    return cut_texts.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(finish, schema)


def score_texts(documents: DataFrame, held_out: Column, shared_bytes: int = SHARED_BYTES) -> DataFrame:
    """Log10 probability of every text, learning from those that aren't held out.

    Reads ``doc_id`` and ``text``.  ``base_score`` uses word counts with one added
    to each, ``score`` the pairs as well; the weight of the pairs is the one that suits the
    training texts best when each pair is judged by its other occurrences.  A null or empty
    text is its end token.  Without training texts every token has probability 1.
    A filter of more than ``shared_bytes`` is asked segment by segment, with equal results.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), held_out.alias("held_out"))
    training = rows.where("not held_out")
    words = stored(word_counts(training), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    top = words.orderBy(F.desc("times"), "word").limit(FREQUENT_WORDS).orderBy("word").toArrow()
    parts = segment_bits(spark)
    segments = build_filter(training, parts)
    sizes = np.zeros(1 << parts, np.int64)
    for row in segments.select("segment", "size").collect():
        sizes[row.segment] = row["size"]
    whole = sizes.sum() <= 8 * shared_bytes
    words_shared = spark.sparkContext.broadcast((top["word"].to_numpy(), top["times"].to_numpy()))
    arrow_kind = rows.schema["doc_id"].dataType.simpleString()
    schema = (f"row long, doc_id {arrow_kind}, held_out boolean, n_tokens long, n_known long, known_logs double, "
              "gains array<double>, fair_gains array<double>, rare array<long>, rare_times array<int>")

    def looked_up(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Tokens, bounds, which tokens are frequent words, their counts, and the codes to ask the filter for."""
        frequent, times = words_shared.value
        codes, bounds = tokens(texts)
        signed = codes.view(np.int64)
        at = np.minimum(np.searchsorted(frequent, signed), max(0, len(frequent) - 1))
        known = frequent[at] == signed if len(frequent) else np.zeros(len(codes), bool)
        count = np.where(known, times[at], 0.0) if len(frequent) else np.zeros(len(codes))
        return codes, bounds, known, count, np.concatenate([codes[~known], pair_codes(codes, bounds)])

    def score(ids: list[pa.Array], texts: pa.Array, levels_of: Callable[[np.ndarray], np.ndarray]) -> pa.RecordBatch:
        codes, bounds, known, count, wanted = looked_up(texts)
        value = np.log10(count + 1)
        levels = levels_of(wanted)
        n_rare = len(levels) - len(codes)
        count[~known] = 2.0 ** levels[:n_rare].astype(np.int64) - 1
        gains, fair = _gains(levels[n_rare:], bounds, count, max(1, total))
        rare, rare_times = zip(*(counted(codes[a:b][~known[a:b]]) for a, b in zip(bounds[:-1], bounds[1:])))
        edges = np.cumsum([0, *map(len, rare)])
        lists = lambda parts, kind: pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.concatenate(parts).astype(kind)))
        return pa.RecordBatch.from_arrays(
            [*ids, pa.array(np.diff(bounds)), pa.array(sums_by(bounds, known)), pa.array(sums_by(bounds, value)),
             pa.array(list(gains)), pa.array(list(fair)), lists(rare, np.int64), lists(rare_times, np.int32)],
            [x.split()[0] for x in schema.split(", ")])

    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text")
    if whole:
        shared = spark.sparkContext.broadcast(gathered(segments, sizes))

        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                column = texts_of(batch.column(3))
                for start, stop in slices(column):
                    yield score([batch.column(i)[start:stop] for i in range(3)], column[start:stop], shared.value.levels)

        scored = stored(numbered.mapInArrow(score_batches, schema), "scores")
    else:
        scored = stored(_scored_by_segment(numbered, segments, parts, lambda texts: looked_up(texts)[-1], score, schema), "scores")
    fits = scored.where("not held_out").agg(*(F.coalesce(F.sum(F.get("fair_gains", F.lit(i))), F.lit(0.0)) for i in range(len(WEIGHTS)))).first()
    best = int(np.argmax(fits))
    seen = (scored.select("row", F.explode(F.arrays_zip("rare", "rare_times")).alias("x")).select("row", F.col("x.rare").alias("word"), F.col("x.rare_times").alias("n"))
            .join(words, "word").groupBy("row").agg(F.sum("n").alias("more"), F.sum(F.col("n") * F.log10(F.col("times") + 1)).alias("more_logs")))
    base = F.col("known_logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(total + distinct + 1))
    return scored.drop("rare", "rare_times").join(seen, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"), (base + F.get("gains", F.lit(best))).alias("score"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of the whole ``documents`` table; a seventh of the ids, by checksum, is held out."""
    check = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return score_texts(read_table(spark, tables, "documents"), check % 7 == 2)
