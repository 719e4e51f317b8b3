"""Capture files: listing, scanning and decoding.

A capture table has the columns a ``binaryFile`` listing gives
(``path, modification_time, length, content``).  :func:`read_capture_folder`
produces one from a folder; any Parquet table with those columns works too.
``content`` is read lazily: a plan that never selects it never reads file
bytes.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.functions.text import base_name

CAPTURE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# Why a capture could not be decoded; longer messages of decoders are cut.
EMPTY = "empty file"
REASON_CHARS = 300


def read_capture_folder(spark: SparkSession, folder: str, glob: str = "*.pdf",
                        recursive: bool = False) -> DataFrame:
    """List the files of ``folder`` matching ``glob`` as a capture table, empty ones included.

    Not recursive unless asked; the glob is case-sensitive.  Like every Spark
    file listing, names starting with '_' or '.' are skipped.
    """
    files = _listing(spark, folder, glob, recursive)
    return files.withColumnRenamed("modificationTime", "modification_time").union(empty_captures(spark, folder, glob, recursive))


def _listing(spark: SparkSession, folder: str, glob: str, recursive: bool) -> DataFrame:
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob)
    return (reader.option("recursiveFileLookup", "true") if recursive else reader).load(folder)


def empty_captures(spark: SparkSession, folder: str, glob: str = "*.pdf", recursive: bool = False) -> DataFrame:
    """The files of ``folder`` without any bytes, as a capture table.

    Spark's file sources list such files but give no row for them, so they are those of the listing that lack one.
    """
    files = _listing(spark, folder, glob, recursive)
    plain = lambda path: re.sub("^file:/+", "file:/", path)
    names = spark.createDataFrame([(plain(unquote(x)),) for x in files.inputFiles()], "path string")
    empty = names.join(files.select("path"), "path", "left_anti").collect()
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    times = [(r.path, (at := jvm.org.apache.hadoop.fs.Path(r.path)).getFileSystem(conf).getFileStatus(at).getModificationTime()) for r in empty]
    found = spark.createDataFrame(times, "path string, time bigint")
    return found.select("path", F.timestamp_millis("time").alias("modification_time"), F.lit(0).cast("long").alias("length"), F.lit(b"").alias("content"))


def read_capture_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet capture table.  If it has fewer files than the cluster has cores, its rows
    are dealt out by path, as a file may be a single row group that one task would parse alone."""
    files = spark.read.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    return files.repartition(cores, "path") if len(files.inputFiles()) < cores else files


def scan_captures(files: DataFrame, folder: str, suffix: str = ".pdf") -> DataFrame:
    """Keep the files lying directly in ``folder`` whose name ends with ``suffix``.

    The suffix is case-sensitive, so '.PDF' and '.pdf.part' are left out, as
    are files in subfolders.  Empty files are kept (decoding quarantines them).
    """
    prefix = folder.rstrip("/") + "/"
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    return files.where(F.col("path").startswith(prefix) & ~rest.contains("/")
                       & F.col("path").endswith(suffix))


def with_signature(files: DataFrame) -> DataFrame:
    """Add ``signature``: '<length>-<modification time in whole seconds>'."""
    return files.withColumn(
        "signature",
        F.concat_ws("-", F.col("length").cast("string"),
                    F.unix_seconds(F.col("modification_time")).cast("string")))


def python_decoder(decode: Callable[[bytes], list[str]]):
    """Wrap a ``bytes -> list[str]`` page decoder (for example a PDF library)
    as a column function returning ``struct<pages, decode_error>``.

    Captures reach Python in small groups of rows, not in Arrow batches, which would hold
    thousands of whole files at once.  Used only when captures are real PDFs; text-layer
    captures decode on the JVM without Python.
    """
    result = T.StructType([T.StructField("pages", T.ArrayType(T.StringType())),
                           T.StructField("decode_error", T.StringType())])

    def run(blob: bytes | None) -> tuple[list[str] | None, str | None]:
        if not blob:
            return None, EMPTY
        try:
            pages = [p or "" for p in decode(bytes(blob))]
            return (pages, None) if pages else (None, "no pages")
        except Exception as exc:  # a broken file is quarantined, not fatal
            return None, f"{type(exc).__name__}: {exc}"[:REASON_CHARS]

    # An optimiser may evaluate a deterministic function again for every filter on its result.
    return F.udf(run, result, useArrow=False).asNondeterministic()


def extract_pages(files: DataFrame, decoder: Callable | None = None) -> DataFrame:
    """Decode each capture into ordered page texts.

    Adds ``file_name`` (base name), ``pages`` (split at every form feed,
    empty pages kept), ``decoded`` and ``decode_error``.  Empty or non-UTF-8
    content is quarantined: ``decoded`` is false, ``pages`` null and
    ``decode_error`` says why; the batch never fails on a bad file.
    """
    out = files.withColumn("file_name", base_name(F.col("path")))
    if decoder is not None:
        got = python_decoder(decoder)(F.col("content"))
        return (out.withColumn("_decoded", got)
                .withColumn("pages", F.col("_decoded.pages"))
                .withColumn("decode_error", F.col("_decoded.decode_error"))
                .withColumn("decoded", F.col("pages").isNotNull())
                .drop("_decoded"))
    text = F.col("content").cast("string")
    error = (F.when(F.col("content").isNull() | (F.length("content") == 0), F.lit(EMPTY))
             .when(~F.is_valid_utf8(text), F.lit("invalid utf-8")))
    return (out.withColumn("decode_error", error)
            .withColumn("decoded", F.col("decode_error").isNull())
            .withColumn("pages", F.when(F.col("decoded"), F.split(text, "\f", -1))))
