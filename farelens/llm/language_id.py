"""The language of documents and of the passages inside them.

A word's script (Latin, Cyrillic, Arabic, ...) leaves only the languages that are written
in it.  Among those, the word and its first and last letters score each language by how
common they are in labelled texts.  The best sequence of languages over all words of a
text, where each switch costs a penalty, labels its passages, so a stray foreign
word changes nothing and a foreign paragraph is found.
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

from farelens.llm.arrays import SpanHash, joined, owners, slices, texts_of, word_spans
from farelens.sources.tables import read_table

UNKNOWN = "und"
FEATURE_BITS = 18
AFFIXES = (2, 4)
SAMPLE_ROWS = 3000
PENALTY = 6.0
CHUNK_WORDS = 256
# First code point of each block of letters and the script it is written in; 0 is none of these.
SCRIPTS = ((0, 0), (0xC0, 1), (0x370, 2), (0x400, 3), (0x530, 4), (0x590, 5), (0x600, 6), (0x900, 7), (0x980, 8), (0xA00, 9), (0xA80, 10), (0xB00, 11),
           (0xB80, 12), (0xC00, 13), (0xC80, 14), (0xD00, 15), (0xD80, 16), (0xE00, 17), (0xE80, 18), (0xF00, 19), (0x1000, 20), (0x10A0, 21), (0x1100, 22),
           (0x1200, 23), (0x1380, 0), (0x1780, 24), (0x1800, 0), (0x1E00, 1), (0x1F00, 2), (0x2000, 0), (0x3040, 25), (0x3100, 0), (0x3400, 26), (0xA000, 0), (0xAC00, 22), (0xD7B0, 0))
SCRIPT_STARTS, SCRIPT_NUMBERS = (np.array(x) for x in zip(*SCRIPTS))
SCRIPT_COUNT = int(SCRIPT_NUMBERS.max()) + 1
RESULT = "lang_pred string, score double, passages array<struct<lang:string,start:bigint,words:bigint>>"


@dataclass(frozen=True)
class Languages:
    """Learnt languages, commonest first: scores of features (features x languages) and the scripts they use (scripts x languages)."""

    names: list[str]
    scores: np.ndarray
    written: np.ndarray


def letter_scripts(data: np.ndarray) -> np.ndarray:
    """For each byte that begins a letter: its script; 0 for all others."""
    found = (((data | 32) >= 97) & ((data | 32) <= 122)).astype(np.int8)
    at = np.flatnonzero(data >= 0xC3)
    lead, tail = data[at].astype(np.int64), [data[np.minimum(at + i, len(data) - 1)].astype(np.int64) & 0x3F for i in (1, 2)]
    points = np.where(lead < 0xE0, (lead & 0x1F) << 6 | tail[0], np.where(lead < 0xF0, (lead & 0x0F) << 12 | tail[0] << 6 | tail[1], 0xFFFF))
    found[at] = SCRIPT_NUMBERS[np.searchsorted(SCRIPT_STARTS, points, "right") - 1]
    return found


def word_features(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of all words (one array per kind of feature), each word's script and length, and the bounds of each text's words."""
    data, offsets = joined(pc.utf8_lower(texts))
    starts, ends, bounds = word_spans(data, offsets)
    spans, scripts = SpanHash(data), letter_scripts(data)
    parts = [(starts, ends), *((starts, np.minimum(ends, starts + n)) for n in AFFIXES), *((np.maximum(starts, ends - n), ends) for n in AFFIXES)]
    codes = [((spans(a, b) + np.uint64(i << 40)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32) for i, (a, b) in enumerate(parts)]
    # The highest script number in a word: Han with kana counts as kana only if there is no Han, which both its languages use.
    script = np.maximum.reduceat(scripts, starts) if len(starts) else np.zeros(0, np.int8)
    return codes, script, ends - starts, bounds


def learn_languages(documents: DataFrame, sample: int = SAMPLE_ROWS) -> Languages:
    """Learn from ``text`` and ``lang`` of documents; rows without either are ignored.

    About ``sample`` documents of each language count, picked by a hash of their ids;
    a language with fewer counts whole.
    """
    rows = documents.where("lang is not null and text is not null").select("lang", "text", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)).alias("pick"))
    shares = rows.groupBy("lang").agg((F.lit(float(sample)) / F.count("*")).alias("share"))
    picked = F.col("pick") < F.col("share") * (1 << 30)
    chosen = rows.join(F.broadcast(shares), "lang").where(picked).select("lang", "text").repartition("lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[np.ndarray]] = {}
        for batch in batches:
            names, texts = np.array(batch.column(0).to_pylist(), object), texts_of(batch.column(1))
            for name in set(names):
                own = texts.filter(pa.array(names == name))
                times = found.setdefault(name, [np.zeros(1 << FEATURE_BITS, np.int64), np.zeros(SCRIPT_COUNT, np.int64)])
                for start, stop in slices(own):
                    codes, script, _, _ = word_features(own[start:stop])
                    for part in codes:
                        times[0] += np.bincount(part[script > 0], minlength=1 << FEATURE_BITS)
                    times[1] += np.bincount(script, minlength=SCRIPT_COUNT)
        for name, (features, scripts) in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (name, features.tobytes(), scripts.tobytes())], ["lang", "features", "scripts"])

    found = chosen.mapInArrow(count, "lang string, features binary, scripts binary").collect()
    found.sort(key=lambda r: (-np.frombuffer(r.scripts, np.int64).sum(), r.lang))
    if not found:
        return Languages([], np.zeros((1 << FEATURE_BITS, 0), np.float32), np.zeros((SCRIPT_COUNT, 0), bool))
    times = np.stack([np.frombuffer(r.features, np.int64) for r in found], 1).astype(np.float64)
    chances = np.log((times / np.maximum(1, times.sum(0)) + 1e-6))
    scripts = np.stack([np.frombuffer(r.scripts, np.int64) for r in found], 1)
    written = scripts > 0.01 * scripts[1:].sum(0)
    return Languages([r.lang for r in found], (chances - chances.max(1, keepdims=True)).astype(np.float32), written)


def _advance(value: np.ndarray, penalty: float) -> np.ndarray:
    """The best score before each language's next word, staying or switching to it."""
    return np.maximum(value, value.max(-1, keepdims=True) - penalty)


def best_languages(scores: np.ndarray, bounds: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """For each word, its language in the best sequence for its text.

    ``scores`` has a row per word; ``bounds`` is where each text's words begin.  Long texts
    are cut into chunks.  What a chunk does to any language before it is worked out for all chunks at
    once; these tables then fix the languages at the cuts, and every chunk is followed on its own.
    """
    size = scores.shape[1]
    chunks = -(-np.diff(bounds) // CHUNK_WORDS)
    text = np.repeat(np.arange(len(chunks)), chunks)
    first = bounds[text] + CHUNK_WORDS * (np.arange(len(text)) - np.repeat(np.cumsum(chunks) - chunks, chunks))
    words = np.minimum(CHUNK_WORDS, bounds[text + 1] - first)
    # Language before each chunk (-1: any), and the one at its end (-1: the best).
    before, last = np.full(len(text), -1), np.full(len(text), -1)

    long = np.flatnonzero(chunks > 1)
    long = long[np.argsort(-chunks[long], kind="stable")]
    if len(long):
        parted = np.flatnonzero(chunks[text] > 1)
        parted = parted[np.argsort(-words[parted], kind="stable")]
        change = np.where(np.eye(size, dtype=bool), 0, -np.inf)[None].repeat(len(parted), 0).astype(np.float32)
        for t in range(CHUNK_WORDS):
            live = np.searchsorted(-words[parted], -t, "left")
            change[:live] = _advance(change[:live], penalty) + scores[first[parted[:live]] + t][:, None]
        table = np.zeros((len(text), size, size), np.float32)
        table[parted] = change
        begin = (np.cumsum(chunks) - chunks)[long]
        value, came = np.zeros((len(long), size)), np.zeros((len(text), size), np.int64)
        for n in range(chunks.max()):
            live = np.searchsorted(-chunks[long], -n, "left")
            paths = value[:live, :, None] + table[begin[:live] + n]
            came[begin[:live] + n], value[:live] = paths.argmax(1), paths.max(1)
        state = value.argmax(1)
        for n in range(chunks.max() - 1, -1, -1):
            live = np.searchsorted(-chunks[long], -n, "left")
            now = begin[:live] + n
            last[now] = state[:live]
            state[:live] = came[now, state[:live]]
            before[now] = state[:live] if n else -1

    order = np.argsort(-words, kind="stable")
    first, words, before, last = first[order], words[order], before[order], last[order]
    value = np.where((before[:, None] < 0) | (before[:, None] == np.arange(size)), 0, -np.inf).astype(np.float32)
    stays, best = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int64)
    for t in range(words.max(initial=0)):
        live = np.searchsorted(-words, -t, "left")
        at, old = first[:live] + t, value[:live]
        best[at] = old.argmax(1)
        stays[at] = old >= old.max(1, keepdims=True) - penalty
        value[:live] = _advance(old, penalty) + scores[at]
    state, found = np.where(last < 0, value.argmax(1), last), np.zeros(len(scores), np.int64)
    for t in range(words.max(initial=0) - 1, -1, -1):
        live = np.searchsorted(-words, -t, "left")
        at, now = first[:live] + t, state[:live]
        found[at] = now
        state[:live] = np.where(stays[at, now], now, best[at])
    return found


def _judged(texts: pa.Array, model: Languages) -> list[pa.Array]:
    """The columns of RESULT for one slice of texts."""
    size, count = len(model.names), len(texts)
    codes, script, length, bounds = word_features(texts)
    scores = sum(model.scores[x] for x in codes) / len(codes) if len(script) else np.zeros((0, size), np.float32)
    # Words without letters, or in a script that no learnt language uses, say nothing.
    possible = model.written[script]
    silent = (script == 0) | ~possible.any(1)
    scores = np.where(silent[:, None], 0, np.where(possible, scores, -1e3)).astype(np.float32)
    labels, own = best_languages(scores, bounds), owners(bounds)
    covered = np.bincount(own * size + labels, length * ~silent, count * size).reshape(count, size)
    lang = covered.argmax(1)
    inside = labels == lang[own]
    evidence = np.stack([np.bincount(own, scores[:, i] * inside, count) for i in range(size)], 1)
    chance = np.exp(np.maximum(evidence - evidence.max(1, keepdims=True), -700))
    share = np.where(covered.sum(1) > 0, covered.max(1) / np.maximum(1, covered.sum(1)), 1)
    score = share * chance[np.arange(count), lang] / chance.sum(1)
    new = np.ones(len(own), bool)
    new[1:] = (own[1:] != own[:-1]) | (labels[1:] != labels[:-1])
    begins = np.flatnonzero(new)
    passages = pa.StructArray.from_arrays([pa.array(model.names).take(pa.array(labels[begins])), pa.array(begins - bounds[own[begins]]), pa.array(np.diff(np.append(begins, len(own))))], ["lang", "start", "words"])
    lettered = pc.and_(pc.match_substring_regex(texts, r"\p{L}"), model.names != [UNKNOWN])
    return [pc.if_else(lettered, pa.array(model.names).take(pa.array(lang)), UNKNOWN), pc.if_else(lettered, pa.array(score), 0.0),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, bounds), pa.int32()), passages)]


def identify_languages(documents: DataFrame, model: Languages) -> DataFrame:
    """All columns of ``documents`` with ``lang_pred``, ``score`` and ``passages``.

    ``lang_pred`` is the language of the largest part of the text, ``score`` that part's share
    times the chance that it is in this language.  ``passages`` lists runs of words by language: the
    number of the first word, and of words.  A text without letters, empty or null is 'und' with score 0,
    as is any text if no language was learnt.
    Existing columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.drop("lang_pred", "score", "passages")
    at, schema = rows.columns.index("text"), StructType(list(rows.schema) + list(StructType.fromDDL(RESULT)))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value if shared.value.names else Languages([UNKNOWN], np.zeros((1 << FEATURE_BITS, 1), np.float32), np.ones((SCRIPT_COUNT, 1), bool))
        for batch in batches:
            texts = texts_of(batch.column(at))
            for start, stop in slices(texts):
                yield pa.RecordBatch.from_arrays([*batch.slice(start, stop - start).columns, *_judged(texts[start:stop], known)], schema.names)

    return rows.mapInArrow(identify, schema)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document; a quarter of the documents, ``held_out``, isn't learnt from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, tables, "documents").withColumn("held_out", held_out)
    model = learn_languages(documents.where(~F.col("held_out")))
    return identify_languages(documents.select("doc_id", "held_out", "text"), model).drop("text")
