"""Pack tokenised documents into training sequences by powers of two.

A document of n tokens is cut into full sequences and then into pieces whose
lengths are the binary digits of the rest (1,500 = 1,024 + 256 + 128 + 64 +
16 + 8 + 4).  Pieces of one length form a bucket, from which batches are drawn
whole.  Every piece is a sequence by itself: none crosses documents and
none needs padding, and no piece has to meet another, so packing is part of
the scan and shuffles nothing.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.arrays import slices, texts_of
from farelens.sources.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"
CONTEXT = 2048
DOCUMENT_END = 1
SPECIAL = {"<|endoftext|>": 50256}
# Texts are encoded in slices of this many bytes; the arrays made for one are some twenty times as large.
SLICE = 4 << 20

# The published split pattern of this vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def load_encoding(path: str):
    """A byte-level BPE from a file of ranks, kept by the Python worker that loaded it."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=4)
def token_bytes(encoding) -> np.ndarray:
    """How many bytes each id stands for."""
    return np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])


def spaced_ids(words: list[str], encoding) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of all words, each after a space, with the begin and length of each word's.

    The words are encoded as one text: none is cut by a token, since each
    begins with a space and none but the empty one, moved to the end, leaves two together.
    """
    text = "".join([f" {x}" for x in words if x])
    flat = encoding.encode_to_numpy(text, allowed_special=set(encoding.special_tokens_set))
    sizes = np.fromiter((len(x.encode()) + 1 if x else 0 for x in words), np.int64, len(words))
    tokens = np.cumsum(token_bytes(encoding)[flat])
    begins = np.searchsorted(tokens, np.cumsum(sizes) - sizes, "right")
    lengths = np.searchsorted(tokens, np.cumsum(sizes), "right") - begins
    if "" in words:
        empty = words.index("")
        begins[empty], lengths[empty] = len(flat), 1
        flat = np.append(flat, encoding.encode_single_token(" "))
    return flat.astype(np.uint32), begins, lengths


def token_ids(texts: pa.Array, encoding) -> Iterator[np.ndarray]:
    """The ids of each text.

    A single space always begins a token, so the strings between spaces are
    encoded once for all texts of the slice.  Runs of spaces are tokens of
    their own; texts that have them are encoded whole.
    """
    special = set(encoding.special_tokens_set)
    whole = pc.match_substring(texts, "  ").to_numpy(zero_copy_only=False)
    parts = pc.split_pattern(texts.filter(pa.array(~whole)), " ")
    sizes = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    words = pc.list_flatten(parts)
    first = np.zeros(len(words), dtype=bool)
    first[(ends - sizes)[sizes > 0]] = True
    coded = words.dictionary_encode()
    at = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    distinct = coded.dictionary.to_pylist()
    opening, at_opening = np.unique(at[first], return_inverse=True)
    at[first] = len(distinct) + at_opening
    flat, begins, lengths = spaced_ids(distinct, encoding)
    heads = [encoding.encode(distinct[i], allowed_special=special) for i in opening]
    more = np.fromiter(map(len, heads), np.int64, len(heads))
    begins = np.concatenate([begins, len(flat) + np.cumsum(more) - more])
    lengths = np.concatenate([lengths, more])
    flat = np.concatenate([flat, np.fromiter((i for ids in heads for i in ids), np.uint32, int(more.sum()))])
    counts = lengths[at]
    stops = np.concatenate([[0], np.cumsum(counts)])
    ids = flat[np.repeat(begins[at] - stops[:-1], counts) + np.arange(stops[-1])]
    row = 0
    for i, alone in enumerate(whole):
        if alone:
            yield np.asarray(encoding.encode(texts[i].as_py(), allowed_special=special), np.uint32)
        else:
            yield ids[stops[ends[row] - sizes[row]]:stops[ends[row]]]
            row += 1


def binary_pieces(n: int, context: int = CONTEXT) -> list[int]:
    """Lengths that add up to ``n``: full contexts, then falling powers of two."""
    full, rest = divmod(n, context)
    return [context] * full + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack(documents: DataFrame, ranks_path: str, context: int = CONTEXT, keep_ids: bool = False) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence.

    ``context`` is a power of two.  ``length`` names the bucket; ``ids_crc32``
    is the checksum of the piece's ids as little-endian 32-bit integers, which
    ``keep_ids`` adds as a column.  Each row of the input is packed, repeated
    ids included; a null or empty text gives one piece, its end token.
    """
    if context & (context - 1):
        raise ValueError("context must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in batches:
            texts = texts_of(batch.column(1))
            for start, stop in slices(texts, SLICE):
                part = texts[start:stop]
                row, begin, length, check, total, kept = [], [], [], [], [], []
                for i, ids in enumerate(token_ids(part, encoding)):
                    ids = np.append(ids, np.uint32(DOCUMENT_END))
                    at = 0
                    for size in binary_pieces(len(ids), context):
                        piece = ids[at:at + size].astype("<u4")
                        row.append(start + i)
                        begin.append(at)
                        length.append(size)
                        check.append(zlib.crc32(piece))
                        total.append(len(ids))
                        if keep_ids:
                            kept.append(piece)
                        at += size
                columns = [batch.column(0).take(pa.array(row, pa.int64())), *(pa.array(x, pa.int64()) for x in (begin, length, check, total))]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                if keep_ids:
                    columns.append(pa.array(kept, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    pieces = rows.mapInArrow(cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * keep_ids)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pieces of the whole ``documents`` table in sequences of at most 2,048 tokens."""
    return pack(read_table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
