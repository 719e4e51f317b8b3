"""Encode texts as the best-scoring SentencePiece segmentation, and decode them.

The best segmentation is a longest path over the text's characters.  Strings are cut
into chunks; for each chunk the scores of all ways from one of its first places, where
a piece from before may end, to one of the places after it form a transfer matrix.
Matrices combine associatively in the max-plus algebra (add along a way, take the best of
several), which gives the place where each chunk is entered, and then every chunk is traced
back by itself.  All chunks of a batch take each step together.

No piece continues over a space, so chunks also end there with a single place to enter at;
such strings are segmented once for all texts of a slice.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.arrays import SpanHash, slices, texts_of
from farelens.llm.token_counts import MARK, MODEL, load_model, pretokens
from farelens.sources.tables import read_table

CHUNK = 32
ROWS = 4096
SLICE = 24 << 20
NEVER = np.float32(-1e30)
SLOTS = 22


class Pieces:
    """The vocabulary as a table from the hash of some characters to the piece that they
    make, with its id and score, or to the fact that a piece begins with them."""

    def __init__(self, path: str) -> None:
        model = load_model(path)
        usual = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.text = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.longest = max(len(self.text[i]) for i in usual)
        self.first_byte = model.piece_to_id("<0x00>")
        self.plain = [chr(i - self.first_byte) if 0 <= i - self.first_byte < 128 else x.replace(MARK, " ") for i, x in enumerate(self.text)]
        known = {self._hash(self.text[i]): (i, model.get_score(i)) for i in usual}
        scores = np.array([score for _, score in known.values()])
        # A character without a piece is spelt in bytes; that never beats a piece.
        self.unknown = scores[scores > -1e8].min(initial=0) - 10
        begins = {self._hash(self.text[i][:n]) for i in usual for n in range(1, len(self.text[i]) + 1)}
        self.codes = np.array([0, *begins], np.uint64)
        self.ids, self.scores = np.zeros(len(self.codes), np.int32), np.full(len(self.codes), NEVER)
        for at, code in enumerate(self.codes.tolist()):
            if code in known:
                self.ids[at], self.scores[at] = known[code]
        # Each hash has two places in the table; entry 0 stands for none.
        self.slots = np.zeros((2, 1 << SLOTS), np.int32)
        for at, code in enumerate(self.codes.tolist()):
            first, second = code >> (64 - SLOTS), code & ((1 << SLOTS) - 1)
            side, slot = (0, first) if not self.slots[0, first] else (1, second)
            if self.slots[side, slot]:
                raise ValueError("two parts of pieces share both of their places")
            self.slots[side, slot] = at

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Where each hash is in the table, 0 if it isn't."""
        at = self.slots[0, codes >> np.uint64(64 - SLOTS)]
        other = np.flatnonzero((at > 0) & (self.codes[at] != codes))
        at[other] = self.slots[1, codes[other] & np.uint64((1 << SLOTS) - 1)]
        at[other[self.codes[at[other]] != codes[other]]] = 0
        return at

    @staticmethod
    def _hash(text: str) -> int:
        symbols = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        return int(SpanHash(symbols)(np.array([0]), np.array([len(symbols)]))[0])

    def edges(self, symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and id of the piece of each length at each place; ``ends`` is where each place's string ends."""
        spans = SpanHash(symbols)
        scores = np.full((self.longest, len(symbols)), NEVER)
        ids = np.zeros((self.longest, len(symbols)), np.int32)
        scores[0], ids[0] = self.unknown, -symbols.astype(np.int64)
        live = np.arange(len(symbols))
        for n in range(1, self.longest + 1):
            live = live[live + n <= ends[live]]
            at = self.find(spans(live, live + n))
            live, at = live[at > 0], at[at > 0]
            hit = self.scores[at] > NEVER
            scores[n - 1, live[hit]], ids[n - 1, live[hit]] = self.scores[at[hit]], self.ids[at[hit]]
        return scores, ids


@lru_cache(maxsize=2)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


def chunk_paths(scores: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best score of reaching each place of each chunk from its entry, and the last piece's length.

    ``scores`` is lengths x chunks x places; places beyond the chunk are where pieces may end.
    """
    longest, n, size = scores.shape
    best = np.full((size + longest, n), NEVER)
    last = np.zeros((size + longest, n), np.int8)
    best[entry, np.arange(n)] = 0
    scores = np.ascontiguousarray(scores.transpose(2, 0, 1))
    for place, length in zip(*np.nonzero((scores > NEVER).any(2))):
        new = best[place] + scores[place, length]
        better = new > best[place + length + 1]
        np.copyto(best[place + length + 1], new, where=better)
        np.copyto(last[place + length + 1], np.int8(length + 1), where=better)
    return best.T, last.T


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The transfer matrix of two neighbouring stretches: the best way through any place between them."""
    return (first[:, :, None] + second[None, :, :]).max(1)


def entries(matrices: np.ndarray) -> list[int]:
    """Where each chunk of one string is entered and, last, where the string ends.

    Prefixes of the product of ``matrices`` give the best score of reaching every place between
    chunks; suffixes that of going on from it.  The best sum lies on the best path.
    """
    ahead = [matrices[-1][:, :1]]
    for matrix in matrices[-2::-1]:
        ahead.append(combine(matrix, ahead[-1]))
    places, at = [0], 0
    for matrix, rest in zip(matrices[:-1], ahead[-2::-1]):
        at = int(np.argmax(matrix[at] + rest[:, 0]))
        places.append(at)
    return [*places, 0]


def segment(strings: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all strings end to end, the number of each string's, and each string's score."""
    symbols = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    begins = np.cumsum(sizes) - sizes
    counts, totals = np.zeros(len(strings), np.int64), np.zeros(len(strings))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    order = np.argsort(sizes, kind="stable")
    short = order[:np.searchsorted(sizes[order], CHUNK, "right")]

    def take(begin: np.ndarray, stop: np.ndarray, enter: np.ndarray, leave: np.ndarray, size: int, end: np.ndarray, owner: np.ndarray) -> None:
        """Trace chunks back from ``leave`` to ``enter`` and note (string, place, id)."""
        scores, ids = look(begin, stop, size, end)
        best, last = chunk_paths(scores, enter)
        rows, at = np.arange(len(begin)), leave.copy()
        np.add.at(totals, owner, best[rows, at])
        while len(rows):
            length = last[rows, at].astype(np.int64)
            at = at - length
            found.append((owner[rows], begin[rows] + at, ids[length - 1, rows, at]))
            on = at > enter[rows]
            rows, at = rows[on], at[on]

    def look(begin: np.ndarray, stop: np.ndarray, size: int, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces from each place of each chunk; the text that pieces may reach into is read too."""
        wide = size + pieces.longest - 1
        places = begin[:, None] + np.arange(wide)
        scores, ids = pieces.edges(symbols[np.minimum(places, len(symbols) - 1)].ravel(), (np.arange(len(begin)) * wide + np.minimum(end - begin, wide)).repeat(wide))
        scores, ids = (x.reshape(pieces.longest, len(begin), wide)[:, :, :size] for x in (scores, ids))
        return np.where(places[:, :size] < stop[:, None], scores, NEVER), ids

    for i in range(0, len(short), ROWS):
        rows = short[i:i + ROWS]
        rows = rows[sizes[rows] > 0]
        if len(rows):
            end = begins[rows] + sizes[rows]
            take(begins[rows], end, np.zeros(len(rows), np.int64), sizes[rows], int(sizes[rows].max()), end, rows)
    for string in order[len(short):]:
        end = begins[string] + sizes[string]
        begin = np.arange(begins[string], end, CHUNK)
        stop, ends = np.minimum(begin + CHUNK, end), np.full(len(begin), end)
        matrices = np.full((len(begin), pieces.longest, pieces.longest), NEVER)
        for i in range(0, len(begin), ROWS):
            scores, _ = look(begin[i:i + ROWS], stop[i:i + ROWS], CHUNK, ends[i:i + ROWS])
            for enter in range(pieces.longest):
                best, _ = chunk_paths(scores, np.full(scores.shape[1], enter))
                matrices[i:i + ROWS, enter] = best[np.arange(len(best))[:, None], (stop - begin)[i:i + ROWS, None] + np.arange(pieces.longest)]
        places = np.array(entries(matrices))
        for i in range(0, len(begin), ROWS):
            part = slice(i, i + ROWS)
            busy = places[:-1][part] < (stop - begin)[part]
            take(begin[part][busy], stop[part][busy], places[:-1][part][busy], ((stop - begin) + places[1:])[part][busy], CHUNK, ends[part][busy], np.full(busy.sum(), string))
    if not found:
        return np.zeros(0, np.int32), counts, totals
    owner, place, ids = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(place, kind="stable")
    owner, ids = owner[order], ids[order]
    spelt = np.flatnonzero(ids <= 0)
    raw = [chr(-i).encode("utf-8", "surrogatepass") for i in ids[spelt].tolist()]
    repeat = np.ones(len(ids), np.int64)
    repeat[spelt] = [len(x) for x in raw]
    place = np.cumsum(repeat) - repeat
    flat = np.repeat(ids, repeat)
    flat[np.repeat(place[spelt], repeat[spelt]) + np.concatenate([np.arange(len(x)) for x in raw] or [np.zeros(0, int)]).astype(int)] = np.frombuffer(b"".join(raw), np.uint8) + np.int32(pieces.first_byte)
    np.add.at(counts, owner, repeat)
    return flat, counts, totals


def decode(ids: np.ndarray, pieces: Pieces) -> str:
    """The text that was encoded; a space mark becomes a space."""
    if not ((ids >= pieces.first_byte + 128) & (ids < pieces.first_byte + 256)).any():
        return "".join(map(pieces.plain.__getitem__, ids.tolist()))[1:]
    parts = [bytes([i - pieces.first_byte]) if 0 <= i - pieces.first_byte < 256 else pieces.text[i].encode() for i in ids.tolist()]
    return b"".join(parts).decode("utf-8", "replace").replace(MARK, " ")[1:]


def encode_texts(texts: pa.Array, pieces: Pieces) -> Iterator[tuple[np.ndarray, float]]:
    """Ids and score of each text."""
    parts, sizes = pretokens(texts)
    coded = parts.dictionary_encode()
    flat, counts, totals = segment([MARK + x.replace(" ", MARK) for x in coded.dictionary.to_pylist()], pieces)
    begins = np.cumsum(counts) - counts
    at = coded.indices.to_numpy(zero_copy_only=False)
    stops = np.concatenate([[0], np.cumsum(counts[at])])
    ids = flat[np.repeat(begins[at] - stops[:-1], counts[at]) + np.arange(stops[-1])]
    scores = np.concatenate([[0], np.cumsum(totals[at])])
    done = 0
    for size in sizes.tolist():
        yield ids[stops[done]:stops[done + size]], float(scores[done + size] - scores[done])
        done += size


def encode_documents(documents: DataFrame, model_path: str, keep_ids: bool = True) -> DataFrame:
    """Each document's segmentation: ``doc_id``, ``n_pieces``, ``ids_crc32`` (little-endian 32-bit
    ids), ``score``, ``restored`` (decoding gives the text back) and, with ``keep_ids``, ``ids``.

    One row per input row.  A null or empty text has no pieces.  A text with the space mark
    itself (U+2581) is restored with spaces.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model_path)
        for batch in batches:
            texts = texts_of(batch.column(1))
            for start, stop in slices(texts, SLICE):
                ids, scores = zip(*encode_texts(texts[start:stop], pieces))
                columns = [batch.column(0)[start:stop], pa.array([len(x) for x in ids], pa.int64()), pa.array([zlib.crc32(x.astype("<u4")) for x in ids], pa.int64()), pa.array(scores, pa.float64()),
                           pa.array([decode(x, pieces) == t for x, t in zip(ids, texts[start:stop].to_pylist())])]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(list(ids), pa.list_(pa.int32()))] * keep_ids, names)

    rows = documents.select("doc_id", "text")
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_pieces long, ids_crc32 long, score double, restored boolean" + ", ids array<int>" * keep_ids
    names = [x.split()[0] for x in schema.split(", ")]
    return rows.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``ids``; no ids give an empty text."""

    @F.pandas_udf("string")
    def text(ids):
        pieces = load_pieces(model_path)
        return ids.map(lambda x: "" if x is None else decode(np.asarray(x), pieces))

    return encoded.select("doc_id", text("ids").alias("text"))


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Segmentation of the whole ``documents`` table."""
    return encode_documents(read_table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
