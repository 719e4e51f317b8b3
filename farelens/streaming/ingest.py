"""Structured Streaming ingestion of captures arriving in an inbox.

The stream reads the inbox with the ``binaryFile`` source, or captures that arrive
as rows of a growing table; the source's checkpoint remembers which files were
processed, across restarts.  Each
micro-batch is parsed once and written by ``foreachBatch`` to the offer and
error tables, one ``batch_id`` partition each: a micro-batch replayed after a
failure replaces its own partition, so the sinks hold every capture exactly
once.  Captures that cannot be decoded go to a quarantine table in the same
way, with the reason.  ``in_both`` is computed within the micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farelens.plans.captures import OUTPUT_COLUMNS, capture_outputs, parse_inbox
from farelens.rules import DEFAULT_RULES, Rules
from farelens.schemas import ERROR_COLUMNS, OFFER_COLUMNS, OFFER_SCHEMA, ERROR_SCHEMA
from farelens.sources.captures import CAPTURE_SCHEMA, EMPTY, empty_captures
from farelens.sources.history import write_run
from farelens.sources.tables import read_or_empty

CYCLE_SECONDS = 600
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

QUARANTINE_SCHEMA = T.StructType([*(f for f in CAPTURE_SCHEMA.fields if f.name != "content"), T.StructField("reason", T.StringType())])


@dataclass(frozen=True)
class StreamPaths:
    """Where a capture stream keeps its outputs and its progress."""

    out: str
    checkpoint: str

    @property
    def offers(self) -> str:
        return f"{self.out}/offers"

    @property
    def errors(self) -> str:
        return f"{self.out}/errors"

    @property
    def quarantine(self) -> str:
        return f"{self.out}/quarantine"


def capture_stream(spark: SparkSession, inbox: str, glob: str = "*.pdf", max_files: int | None = None) -> DataFrame:
    """The inbox as a stream of capture rows, oldest files first.

    The source ignores files that are older than its newest one by more than its
    age limit; the limit here is longer than any file time spans.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", glob)
              .option("latestFirst", "false").option("maxFileAge", "100000d"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(inbox).withColumnRenamed("modificationTime", "modification_time")


def capture_table_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A growing Parquet dataset of captures (``path, modification_time, length, content``) as a stream, for
    deployments that land captures in tables rather than as single files."""
    reader = spark.readStream.schema(CAPTURE_SCHEMA).option("maxFileAge", "100000d")
    return (reader.option("maxFilesPerTrigger", str(max_files)) if max_files else reader).parquet(path)


def write_batch(batch: DataFrame, batch_id: int, paths: StreamPaths, rules: Rules = DEFAULT_RULES,
                decoder: Callable | None = None, empty: DataFrame | None = None) -> None:
    """Parse one micro-batch once and write its offers, its errors and the captures that can't be decoded.

    ``empty`` are the inbox's files without bytes, which Spark leaves out of micro-batches; those
    that no other micro-batch has set aside are quarantined with this one.

    Only the columns both outputs need are cached, not the capture bytes and
    line arrays; a lost cached block is recomputed from the batch's files.
    """
    tried = parse_inbox(batch, rules, decoder, keep_undecoded=True).select(*QUARANTINE_SCHEMA.names[:3], F.col("decode_error").alias("reason"), *OUTPUT_COLUMNS).persist()
    try:
        broken = tried.where("reason is not null").select(*QUARANTINE_SCHEMA.names)
        if empty is not None:
            done = read_or_empty(batch.sparkSession, paths.quarantine, _with_batch(QUARANTINE_SCHEMA)).where(F.col("batch_id") != batch_id)
            broken = broken.union(empty.join(done.select("path"), "path", "left_anti").select("path", "modification_time", "length", F.lit(EMPTY)))
        write_run(broken, paths.quarantine, batch_id, "batch_id")
        offers, errors = capture_outputs(tried.where("reason is null"), rules)
        write_run(offers, paths.offers, batch_id, "batch_id")
        write_run(errors, paths.errors, batch_id, "batch_id")
    finally:
        tried.unpersist()


def start_ingest(spark: SparkSession, inbox: str | DataFrame, paths: StreamPaths, once: bool = True,
                 max_files: int | None = None, rules: Rules = DEFAULT_RULES,
                 decoder: Callable | None = None) -> StreamingQuery:
    """Start the ingestion stream: drain the backlog once (``availableNow``) or
    run a micro-batch every 600 seconds.  ``inbox`` is a folder of files, or a stream of captures."""
    folder = inbox if isinstance(inbox, str) else None
    captures = capture_stream(spark, folder, max_files=max_files) if folder else inbox
    writer = (captures.writeStream
              .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, paths, rules, decoder, empty_captures(spark, folder) if folder else None))
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=f"{CYCLE_SECONDS} seconds")
    return writer.start()


def ingest_once(spark: SparkSession, inbox: str | DataFrame, paths: StreamPaths, max_files: int | None = None,
                rules: Rules = DEFAULT_RULES, decoder: Callable | None = None) -> None:
    """Process everything that has arrived, then stop."""
    query = start_ingest(spark, inbox, paths, True, max_files, rules, decoder)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])


def read_offers(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """All offers the stream has written, in the 13-column layout."""
    return read_or_empty(spark, paths.offers, _with_batch(OFFER_SCHEMA)).select(*OFFER_COLUMNS)


def read_errors(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_or_empty(spark, paths.errors, _with_batch(ERROR_SCHEMA)).select(*ERROR_COLUMNS)


def read_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Captures the stream could not decode, each once, with the reason."""
    return read_or_empty(spark, paths.quarantine, _with_batch(QUARANTINE_SCHEMA)).select(*QUARANTINE_SCHEMA.names)
