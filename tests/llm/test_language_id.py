"""Language identification: the best path against a plain search, and documents in invented languages."""

from __future__ import annotations

import random

import numpy as np
import pytest

from farelens.llm.language_id import CHUNK_WORDS, best_languages, identify_languages, learn_languages

SCHEMA = "doc_id long, text string, lang string, score string, pick long"


def _worth(scores: np.ndarray, path: np.ndarray, penalty: float) -> float:
    return float(scores[np.arange(len(path)), path].sum() - penalty * (path[1:] != path[:-1]).sum())


def _best(scores: np.ndarray, penalty: float) -> float:
    """The worth of the best path, one word after another."""
    value = np.zeros(scores.shape[1])
    for i, row in enumerate(scores.astype(float)):
        value = (np.maximum(value, value.max() - penalty) if i else value) + row
    return value.max()


@pytest.mark.parametrize("size", [1, 2, 5])
def test_best_languages_is_the_best_path(size):
    rnd = np.random.default_rng(size)
    lengths = [0, 1, 2, CHUNK_WORDS, 0, CHUNK_WORDS + 1, 5 * CHUNK_WORDS + 17, 40, 2 * CHUNK_WORDS]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    scores = np.round(rnd.normal(size=(bounds[-1], size)), 1).astype(np.float32)
    found = best_languages(scores, bounds, 2.0)
    for start, stop in zip(bounds[:-1], bounds[1:]):
        if stop > start:
            assert _worth(scores[start:stop], found[start:stop], 2.0) == pytest.approx(_best(scores[start:stop], 2.0), abs=0.01)


# Invented languages: three share the Latin letters, the others have their own.
LETTERS = {"aa": "abcde", "bb": "aboru", "cc": "iknosté", "el": "αβγδε", "ru": "абвгд"}


def _text(rnd: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rnd.choices(LETTERS[lang], k=rnd.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rnd = random.Random(3)
    rows = [(i, _text(rnd, lang, 60), lang, "own", 1) for i, lang in enumerate([*LETTERS] * 60)]
    return learn_languages(spark.createDataFrame(rows + [(None, None, "aa", "", 1), (900, "abc", None, "", 1)], SCHEMA))


def test_unseen_documents(spark, model):
    rnd = random.Random(4)
    rows = [(i, _text(rnd, lang, 30), lang, "own", 1) for i in range(20) for lang in LETTERS]
    found = identify_languages(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 99
    assert all(0 <= r.score <= 1 for r in found)


def test_passages_of_mixed_text(spark, model):
    rnd = random.Random(5)
    text = " ".join([_text(rnd, "aa", 400), "... 12", _text(rnd, "cc", 90), _text(rnd, "ru", 30)])
    row = identify_languages(spark.createDataFrame([(1, text, None, None, None)], SCHEMA), model).first()
    assert row.lang_pred == "aa" and row.score < 0.9
    assert [p.lang for p in row.passages] == ["aa", "cc", "ru"]
    assert sum(p.words for p in row.passages) == len(text.split()) and abs(row.passages[1].start - 401) <= 3 and row.passages[2].start == 492


def test_odd_rows(spark, model):
    texts = [None, "", " \n", "12 ... 34", "日本語", "x" * 100_000, "abcde"]
    found = identify_languages(spark.createDataFrame([(i, t, "aa", "own", 1) for i, t in enumerate(texts)], SCHEMA), model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in found] == [True] * 4 + [False] * 3
    assert [r.score for r in found[:4]] == [0] * 4 and found[0].passages == [] and found[3].lang == "aa"


def test_empty_tables(spark, model):
    empty = spark.createDataFrame([], SCHEMA)
    assert identify_languages(empty, model).count() == 0
    unlearnt = identify_languages(spark.createDataFrame([(1, "abc", None, None, None)], SCHEMA), learn_languages(empty)).first()
    assert (unlearnt.lang_pred, unlearnt.score) == ("und", 0.0)
