"""Keep or drop documents by the joint verdict of weak quality rules.

Each rule looks at one signal of a document and votes good, bad or abstains.
Expectation-maximisation over all documents' votes estimates how often each
rule is right about good and about bad documents, without labels.  A document
is kept if the resulting probability of being good is at least one half, so one
unreliable rule can't drop it.  Votes have at most 3^rules patterns; EM works on
the patterns' counts, which stay small however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.arrays import SPACE, SpanHash, joined, mix, owners, repeats, slices, sums_by, texts_of, word_spans
from farelens.llm.storage import stored
from farelens.sources.tables import read_table

WINDOW = 8
SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marked_words", "n_marks", "n_stutters")
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
MARKS = np.isin(np.arange(256), [x for x in range(33, 127) if not chr(x).isalnum()])


def _counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The signals of each text of a slice, in the order of SIGNALS."""
    starts, ends, bounds = word_spans(data, offsets)
    bytes_hash = SpanHash(data)
    own = owners(bounds).astype(np.uint64)
    in_word = sums_by(offsets, ((data & 0xC0) != 0x80) & ~SPACE[data])

    n = len(starts)
    words = bytes_hash(starts, ends)
    stutters = np.zeros(n, bool)
    stutters[1:] = (words[1:] == words[:-1]) & (own[1:] == own[:-1])
    begins = np.arange(max(0, n - WINDOW + 1))
    begins = begins[own[begins] == own[begins + WINDOW - 1]] if len(begins) else begins
    windows = SpanHash(words)(begins, begins + WINDOW)
    repeated, _ = repeats(mix(windows + own[begins]))
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, begins[repeated], 1)
    np.add.at(edge, begins[repeated] + WINDOW, -1)
    covered = np.cumsum(edge)[:n] > 0

    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(offsets[:-1], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    cuts = np.append(line_starts, len(data))
    line_ends = cuts[1:] - (data[cuts[1:] - 1] == 10)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    lines = np.searchsorted(line_starts, offsets)
    _, again = repeats(mix(bytes_hash(line_starts, line_ends) + owners(lines).astype(np.uint64)))
    marked = sums_by(np.stack([starts, ends], 1).ravel(), SYMBOLS[data])[::2] > 0 if n else np.zeros(0, bool)
    return [np.diff(bounds), in_word, sums_by(offsets, SYMBOLS[data]), sums_by(lines, again), sums_by(bounds, covered),
            np.diff(lines), sums_by(offsets, (data >= 65) & (data <= 90)), sums_by(bounds, marked), sums_by(offsets, MARKS[data]), sums_by(bounds, stutters)]


def quality_signals(documents: DataFrame) -> DataFrame:
    """Counts over each whole text: ``doc_id`` and SIGNALS, one row per input row.

    Words are runs without ASCII white space; ``n_repeat_words`` counts words
    in eight-word windows that the text has twice or more, ``n_dup_lines`` lines
    that equal an earlier one.  A null or empty text has zeros.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(1))
            for start, stop in slices(texts):
                counts = _counts(*joined(texts[start:stop]))
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:stop], *(pa.array(x, pa.int64()) for x in counts)], ["doc_id", *SIGNALS])

    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(measure, f"doc_id {kind}, " + ", ".join(f"{x} long" for x in SIGNALS))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """The rules: 1 for good, -1 for bad, 0 to abstain.  All read SIGNALS."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "length": _vote(F.col("n_words") >= 50, F.col("n_words") < 20),
        "word_length": _vote((chars / words).between(3, 9), ~(chars / words).between(2, 14)),
        "symbols": _vote(F.col("n_symbols") * 50 <= words, F.col("n_symbols") * 10 > words),
        "lines": _vote(F.col("n_dup_lines") * 10 <= F.col("n_lines"), F.col("n_dup_lines") * 10 > 3 * F.col("n_lines")),
        "phrases": _vote(F.col("n_repeat_words") * 20 <= words, F.col("n_repeat_words") * 10 > 3 * words),
        "capitals": _vote(F.col("n_capitals") * 8 <= chars, F.col("n_capitals") * 10 > 3 * chars),
        "marked_words": _vote(F.col("n_marked_words") * 50 <= words, F.col("n_marked_words") * 10 > words),
        "punctuation": _vote(F.col("n_marks") * 16 <= chars, F.col("n_marks") * 10 > chars),
        "stutter": _vote(F.col("n_stutters") * 50 <= words, F.col("n_stutters") * 5 > words),
    }


def posterior_quality(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability of being good for each pattern of votes (patterns x rules).

    Starts from a soft majority; each rule keeps its own chance of each vote
    for good and for bad documents, smoothed by one document's worth of the belief
    that it is right nine times out of ten.
    """
    if not len(votes):
        return np.zeros(0)
    good = 1 / (1 + np.exp(-2.0 * (votes.sum(1) - 2 * (votes < 0).sum(1))))
    prior = np.array([[0.09, 0.01, 0.9], [0.9, 0.01, 0.09]])
    for _ in range(rounds):
        odds = np.log((counts @ good + 1) / (counts @ (1 - good) + 1)) + np.zeros(len(votes))
        for rule in votes.T:
            chance = np.array([[(counts * side)[rule == v].sum() for v in (-1, 0, 1)] for side in (good, 1 - good)]) + prior
            chance /= chance.sum(1, keepdims=True)
            # Abstaining says nothing about quality.
            odds += np.where(rule == 0, 0, np.log(chance[0] / chance[1])[rule + 1])
        before, good = good, 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        if np.abs(good - before).max() < 1e-9:
            break
    return good


def judge_quality(documents: DataFrame) -> DataFrame:
    """``quality_signals`` with ``base_failed``, ``quality`` (the probability of
    being good) and ``kept``.

    ``base_failed`` holds for under 20 words or over 30 % repeated words; such
    documents are never kept.  An empty table gives an empty result.
    """
    signals = stored(quality_signals(documents), "quality-signals")
    votes = rule_votes()
    pattern = F.concat_ws(",", *(x.cast("string") for x in votes.values()))
    found = signals.groupBy(pattern.alias("pattern")).count().collect()
    table = np.array([[int(v) for v in r.pattern.split(",")] for r in found]).reshape(-1, len(votes))
    chances = posterior_quality(table, np.array([r["count"] for r in found], float))
    verdicts = documents.sparkSession.createDataFrame([(r.pattern, float(p)) for r, p in zip(found, chances)], "pattern string, quality double")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (signals.withColumns({"pattern": pattern, "base_failed": failed})
            .join(F.broadcast(verdicts), "pattern").drop("pattern")
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality verdicts on the whole ``documents`` table."""
    judged = judge_quality(read_table(spark, tables, "documents"))
    first = ["doc_id", *SIGNALS[:5], "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))
