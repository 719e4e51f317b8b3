"""Severity of toxic language by cumulative-link ordinal regression.

The chance that a document's grade is above k is ``sigmoid(w.x - threshold_k)``:
all grades share the weights w of sparse text features and differ by ordered
thresholds only.  Features are a document's shares of words and of the first
four and five letters of words, which also catch unseen forms of a stem, hashed
into a fixed table.  The weights, at most ``2^FEATURE_BITS`` numbers, are fitted
on the whole texts of a bounded sample of labelled documents and applied to every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelens.llm.arrays import LOWER, SpanHash, joined, owners, slices, texts_of, word_spans
from farelens.sources.tables import read_table

FEATURE_BITS = 20
SAMPLE_ROWS = 6000
STEMS = (4, 5)
LEAST_ROWS = 8


@dataclass(frozen=True)
class Severity:
    """A fitted model: one weight per feature and a rising threshold per grade above 0."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Chance of a grade above 0, 1, ... for each score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -500, 500)))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words (one row per word: the word and its stems)
    and the bounds of each text's words."""
    data, offsets = joined(texts)
    data = LOWER[data]
    starts, ends, bounds = word_spans(data, offsets)
    spans = SpanHash(data)
    codes = [spans(starts, ends)] + [spans(starts, np.minimum(ends, starts + n)) + np.uint64(n) for n in STEMS]
    return np.stack([(x >> np.uint64(64 - FEATURE_BITS)).astype(np.int32) for x in codes], 1), bounds


def mean_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean over each text's words, in percent's scale (100 x), 0 for a text without words."""
    sums = np.bincount(owners(bounds), values, len(bounds) - 1)
    return 100 * sums / np.maximum(1, np.diff(bounds))


def sparse_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts as a sparse matrix: row, feature, and the feature's share of the row's words in percent."""
    size, found = 1 << FEATURE_BITS, []
    for start, stop in slices(texts, 1 << 20):
        codes, bounds = features(texts[start:stop])
        pairs, times = np.unique((owners(bounds)[:, None] * size + codes).ravel(), return_counts=True)
        row = pairs // size
        found.append(((start + row).astype(np.int32), (pairs % size).astype(np.int32), (100 * times / np.diff(bounds)[row]).astype(np.float32)))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32))


def severity_grades(row: np.ndarray, code: np.ndarray, value: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades 0, 1 and 2 from labels that only say toxic or not.

    Toxic documents are graded by how densely they use features that are over
    ten times as common in toxic documents as in others; the denser half gets 2.
    """
    if not toxic.any():
        return np.zeros(len(toxic), int)
    hits, all_rows = np.bincount(code[toxic[row]], minlength=1 << FEATURE_BITS), np.bincount(code, minlength=1 << FEATURE_BITS)
    marked = (hits >= 5) & (hits / toxic.sum() > 10 * (all_rows - hits + 1) / max(1, (~toxic).sum()))
    density = np.bincount(row, value * marked[code], len(toxic))
    return np.where(toxic, 1 + (density > np.median(density[toxic])), 0)


def fit_severity(row: np.ndarray, code: np.ndarray, value: np.ndarray, grades: np.ndarray, rounds: int = 150, decay: float = 0.01, rate: float = 0.5) -> Severity:
    """Maximum likelihood of the grades with an L1 penalty on the weights, by
    proximal gradient steps with momentum.  Features of fewer than LEAST_ROWS documents get no weight."""
    size, n, top = 1 << FEATURE_BITS, len(grades), int(grades.max(initial=0))
    if not top or not (grades == 0).any():
        return Severity(np.zeros(size, np.float32), np.array([-500.0 if top else 500.0]))
    common = np.bincount(code, minlength=size)[code] >= LEAST_ROWS
    row, value = row[common], value[common]
    used, code = np.unique(code[common], return_inverse=True)
    weights = np.zeros(len(used))
    share = np.array([(grades > k).mean() for k in range(top)])
    first, gaps = -np.log(share[0] / (1 - share[0])), np.log(np.maximum(0.1, np.diff(-np.log(share / (1 - share)))))
    state = np.concatenate([weights, [first], gaps])
    # The curvature of the loss along each feature bounds its step.
    scale = np.concatenate([np.sqrt(np.bincount(code, value ** 2, len(used)) / n) + 0.05, np.ones(top)])
    speed = np.zeros_like(state)
    for _ in range(rounds):
        weights, first, gaps = state[:len(used)], state[len(used)], np.exp(state[len(used) + 1:])
        cuts = np.concatenate([[-np.inf], first + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        scores = np.bincount(row, value * weights[code], n)
        low, high = (1 / (1 + np.exp(np.clip(cuts[grades + k] - scores, -500, 500))) for k in (0, 1))
        chance = np.maximum(low - high, 1e-12)
        down, up = low * (1 - low) / chance, high * (1 - high) / chance
        slope = -(down - up) / n
        by_cut = np.array([(down[grades == k + 1].sum() - up[grades == k].sum()) / n for k in range(top)])
        later = np.cumsum(by_cut[::-1])[::-1]
        gradient = np.concatenate([np.bincount(code, value * slope[row], len(used)), [later[0]], later[1:] * gaps])
        speed = 0.9 * speed - rate * gradient / scale
        state = state + speed
        shrink = rate * decay / scale[:len(used)]
        state[:len(used)] = np.sign(state[:len(used)]) * np.maximum(np.abs(state[:len(used)]) - shrink, 0)
    full = np.zeros(size, np.float32)
    full[used] = state[:len(used)]
    return Severity(full, state[len(used)] + np.concatenate([[0], np.cumsum(np.exp(state[len(used) + 1:]))]))


def learn_severity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_ROWS) -> Severity:
    """Fit on the whole texts of at most ``sample`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are ignored, a document
    with several labels is toxic if one says so).  The sample is picked by a hash of the
    id.  Without any toxic label the model finds nothing toxic.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(3))
            for start, stop in slices(texts):
                row, code, value = sparse_rows(texts[start:stop])
                edges = pa.array(np.searchsorted(row, np.arange(stop - start + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([*(batch.column(i)[start:stop] for i in range(3)), *(pa.ListArray.from_arrays(edges, pa.array(x)) for x in (code, value))],
                                                 ["doc_id", "toxic", "pick", "codes", "shares"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if parts:
            table = pa.Table.from_batches(parts).combine_chunks()
            codes, shares = (table[x].combine_chunks() for x in ("codes", "shares"))
            row = np.repeat(np.arange(len(table)), pc.list_value_length(codes).to_numpy(zero_copy_only=False))
            matrix = row, codes.flatten().to_numpy(), shares.flatten().to_numpy()
            model = fit_severity(*matrix, severity_grades(*matrix, table["toxic"].to_numpy() > 0))
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (model.weights, model.thresholds)], ["weights", "thresholds"])

    # Texts become features where they are read.  Of rows with one id, the text with the lowest hash counts.
    encoded = (rows.select("doc_id", "toxic", F.xxhash64("text").alias("pick"), "text")
               .mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, toxic {rows.schema['toxic'].dataType.simpleString()}, pick long, codes array<int>, shares array<float>")
               .groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min(F.struct("pick", "codes", "shares")).alias("x")))
    # One task fits the model, whose data are bounded; the driver only gets the weights.
    fitted = encoded.select("toxic", "x.codes", "x.shares").repartition(1).mapInArrow(fit, "weights binary, thresholds binary").first()
    if fitted is None:
        return Severity(np.zeros(1 << FEATURE_BITS, np.float32), np.array([500.0]))
    return Severity(np.frombuffer(fitted.weights, np.float32), np.frombuffer(fitted.thresholds))


def score_severity(documents: DataFrame, model: Severity) -> DataFrame:
    """All columns of ``documents`` with ``severity`` (the expected grade) and ``toxic``.

    ``toxic`` holds if a grade above 0 is more likely than not.  Existing columns of these
    names are replaced; a null or empty text has the severity of a text without evidence.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.drop("severity", "toxic")
    names, at = [*rows.columns, "severity", "toxic"], rows.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value.weights
        for batch in batches:
            texts = texts_of(batch.column(at))
            for start, stop in slices(texts):
                codes, bounds = features(texts[start:stop])
                above = shared.value.above(mean_by_text(weights[codes].sum(1), bounds))
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(above.sum(1)), pa.array(above[:, 0] > 0.5)], names)

    schema = StructType(list(rows.schema)).add("severity", "double").add("toxic", "boolean")
    return rows.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Severity of each of the whole ``documents`` table, learnt from ``labels``."""
    documents = read_table(spark, tables, "documents")
    return score_severity(documents.select("doc_id", "text"), learn_severity(documents, read_table(spark, tables, "labels"))).drop("text")
