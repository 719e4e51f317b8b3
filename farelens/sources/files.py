"""File listings for display and exploration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.text import base_name
from farelens.operators.merge import number_rows


def read_file_listing(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Path, modification time and size of every file under ``folder`` (bytes not read)."""
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return (reader.load(folder).select("path", F.col("modificationTime").alias("modification_time"), "length"))


def catalog_files(files: DataFrame, folder: str, types: Sequence[str] = ("parquet", "csv", "pdf"),
                  prefix: str = "") -> DataFrame:
    """Files under ``folder`` whose base name has one of ``types`` as extension
    and starts with the trimmed ``prefix`` (both without regard to case),
    newest first: ``position`` orders by modification time descending, then path."""
    root = folder.rstrip("/") + "/"
    name = F.lower(base_name(F.col("path")))
    wanted = F.lit(False)
    for t in types:
        wanted = wanted | name.endswith("." + t.lower())
    start = prefix.strip().lower()
    kept = (files.where(F.col("path").startswith(root) & wanted & name.startswith(start))
            .select("path", F.substring_index(name, ".", -1).alias("file_type"), "modification_time"))
    return number_rows(kept, [F.desc("modification_time"), F.asc("path")]).select(
        "path", "file_type", "modification_time", "position")


def file_inventory(files: DataFrame, root: str, tz: str = "America/Sao_Paulo") -> DataFrame:
    """Relative path, local modification time (yyyy-MM-dd HH:mm:ss, in ``tz``)
    and size in KiB rounded half-to-even to one decimal, whatever the
    session's own time zone."""
    prefix = root.rstrip("/") + "/"
    rel = F.when(F.col("path").startswith(prefix), F.substring(F.col("path"), len(prefix) + 1, 1 << 30)).otherwise(F.col("path"))
    wall = F.convert_timezone(F.current_timezone(), F.lit(tz), F.col("modification_time").cast("timestamp_ntz"))
    local = F.substring(wall.cast("string"), 1, 19)
    return files.select(rel.alias("relative_path"), local.alias("modified_local"),
                        F.bround(F.col("length") / 1024.0, 1).alias("size_kib"))
