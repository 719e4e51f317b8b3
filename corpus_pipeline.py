"""From raw documents to packed training sequences, one stage after another.

Each stage reads what the one before it kept, as Parquet in the shared folder that
the session names, so a stage that fails is repeated without the earlier ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.packing import RANKS, pack
from farelens.llm.repeated_text import cut_repeats
from farelens.llm.secret_ledger import redact_secrets
from farelens.llm.shingle_join import keep_one_per_group
from farelens.llm.storage import stored
from farelens.llm.toxicity import learn_severity, score_severity
from farelens.session import work_dir
from farelens.sources.tables import read_table


def _measured(changed: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` true of the text again."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*columns) if "n_chars" in columns else changed.select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose expected grade of toxicity is 0, judged by the ``labels`` table."""
    model = learn_severity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return score_severity(docs, model).where("not toxic").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of 400 bytes or of more than 50 words that repeat; a document goes if that leaves no word of it."""
    cut = cut_repeats(docs, by_words=True).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return _measured(cut, docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with keys, passwords and tokens masked."""
    return _measured(redact_secrets(docs, work_dir(spark, "secret-ledger")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining texts as training sequences, with their token ids."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
