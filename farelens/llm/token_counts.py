"""Number of SentencePiece tokens of every document, without making its ids.

No piece of the vocabulary continues over a space, so a text falls apart into
pre-tokens (a run of spaces and what follows) that are encoded alike wherever
they stand.  Each task counts the pieces of every distinct pre-token of a
slice of documents once, joins these counts to the documents' pre-token
frequencies and adds them up.  Nothing is shuffled: a global table of distinct
pre-tokens would be joined to most of the text, for the same sums.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from farelens.llm.arrays import slices, texts_of
from farelens.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
LIMIT = 4096
MARK = "▁"
SPACED = re.compile(" +[^ ]*")
SLICE = 24 << 20


@lru_cache(maxsize=4)
def load_model(path: str):
    """The SentencePiece model, kept by the Python worker that loaded it.

    Raises ValueError if a piece continues over a space, since texts could
    then not be counted by pre-token.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if any(MARK in model.id_to_piece(i).lstrip(MARK) for i in range(model.get_piece_size())):
        raise ValueError(f"{path} has pieces that continue over a space")
    return model


def pretokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pre-tokens of all texts without their first space, and the number of each text's."""
    texts = pc.replace_substring(texts, MARK, " ")
    plain = pc.split_pattern(texts, " ")
    sizes = pc.list_value_length(plain).to_numpy(zero_copy_only=False).astype(np.int64)
    sizes[pc.equal(texts, "").to_numpy(zero_copy_only=False)] = 0
    runs = pc.match_substring_regex(texts, "  |^ | $").to_numpy(zero_copy_only=False)
    if not runs.any() and sizes.all():
        return pc.list_flatten(plain), sizes
    found = []
    for i in np.flatnonzero(runs):
        own = [x[1:] for x in SPACED.findall(" " + texts[int(i)].as_py())]
        sizes[i] = len(own)
        found.append(own)
    others = pc.list_flatten(plain.filter(pa.array(~runs & (sizes > 0))))
    order = np.concatenate([np.flatnonzero(~runs & (sizes > 0)), np.flatnonzero(runs)])
    pieces = pa.concat_arrays([others, pa.array([x for own in found for x in own], pa.large_string())])
    begins = np.zeros(len(sizes), np.int64)
    begins[order] = np.cumsum(sizes[order]) - sizes[order]
    at = np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    return pieces.take(pa.array(at)), sizes


def count_tokens(texts: pa.Array, model) -> np.ndarray:
    """Tokens of each text, as ``len(model.encode(text))`` gives them."""
    parts, sizes = pretokens(texts)
    coded = parts.dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    # A space at the end of a text is a piece of its own, which an empty string doesn't show.
    pieces = np.fromiter((len(x) for x in model.encode(distinct, num_threads=1)), np.int64, len(distinct))
    pieces[[i for i, x in enumerate(distinct) if not x]] = 1
    sums = np.concatenate([[0], np.cumsum(pieces[coded.indices.to_numpy(zero_copy_only=False)])])
    ends = np.cumsum(sizes)
    return sums[ends] - sums[ends - sizes]


def token_counts(documents: DataFrame, model_path: str, limit: int = LIMIT) -> DataFrame:
    """Bytes and tokens of each document, and whether it has over ``limit`` tokens.

    Reads ``doc_id`` and ``text`` only.  One row per input row, repeated ids
    included; a null or empty text has 0 bytes and 0 tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_path)
        for batch in batches:
            texts = texts_of(batch.column(1))
            for start, stop in slices(texts, SLICE):
                part = texts[start:stop]
                tokens = count_tokens(part, model)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:stop], pc.cast(pc.binary_length(part), pa.int64()), pa.array(tokens), pa.array(tokens > limit)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of the whole ``documents`` table, to plan a training budget."""
    return token_counts(read_table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
