"""Incremental selection: which remote and local files still need work.

The decisions of the remote clients (which files to fetch, which to mirror)
and of the capture cycle (which files changed) are joins of listing tables
against state tables.  Only metadata columns take part, so file bytes are
never shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.operators.merge import POSITION, number_rows
from farelens.sources.captures import with_signature

RESERVED_NAME_CHARS = r'[\\/:*?"<>|]+'


def filter_manifest(listing: DataFrame, folder: str, cutoff_local: str, tz: str = "America/Sao_Paulo",
                    mime_type: str = "application/pdf") -> DataFrame:
    """Untrashed files of ``mime_type`` in ``folder`` created at or after the
    local cutoff (``yyyy-MM-dd HH:mm[:ss]``, 'T' or space between date and time).

    Repeated listing rows stay as they are.
    """
    local = dt.datetime.fromisoformat(cutoff_local).replace(tzinfo=ZoneInfo(tz))
    cutoff = F.timestamp_seconds(F.lit(int(local.timestamp())))
    return listing.where((F.col("mime_type") == mime_type) & (~F.col("trashed"))
                         & F.coalesce(F.array_contains("parents", folder), F.lit(False))
                         & (F.col("created_time") >= cutoff))


def unseen_files(eligible: DataFrame, seen: DataFrame) -> DataFrame:
    """Eligible files never fetched before, one row per file id.

    An id listed twice keeps its row with the smallest name, then the
    earliest creation time.
    """
    fresh = eligible.join(seen.select("file_id").distinct(), "file_id", "left_anti")
    first = F.min_by(F.struct("name", "created_time"), F.struct("name", "created_time"))
    return (fresh.groupBy("file_id").agg(first.alias("_f"))
            .select("file_id", F.col("_f.name").alias("name"), F.col("_f.created_time").alias("created_time")))


def landing_names(unseen: DataFrame) -> DataFrame:
    """Each file's local name (runs of reserved characters become one '_');
    files that land on the same name leave only the newest (then the greater id)."""
    named = unseen.withColumn("landing_name", F.regexp_replace("name", RESERVED_NAME_CHARS, "_"))
    newest = F.max_by(F.struct("created_time", "file_id"), F.struct("created_time", "file_id"))
    return (named.groupBy("landing_name").agg(newest.alias("_n"))
            .select("landing_name", F.col("_n.file_id").alias("file_id"),
                    F.col("_n.created_time").alias("created_time")))


def advance_seen_ids(seen: DataFrame, fetched: DataFrame) -> DataFrame:
    """The fetch state plus the ids fetched now; no id is ever removed."""
    return seen.select("file_id").unionByName(fetched.select("file_id")).distinct()


def changed_files(files: DataFrame, state: DataFrame) -> DataFrame:
    """Files that are new or whose '<size>-<mtime seconds>' signature differs
    from the recorded one; content is not compared."""
    current = with_signature(files.select("path", "length", "modification_time")).select("path", "signature")
    return current.join(state.select("path", "signature"), ["path", "signature"], "left_anti")


def limit_batch(pending: DataFrame, n: int | None) -> DataFrame:
    """The first ``n`` pending files in path order; ``None`` or ``n <= 0`` means all."""
    if n is None or n <= 0:
        return pending
    return pending.orderBy("path").limit(n)


def upsert_signatures(state: DataFrame, processed: DataFrame) -> DataFrame:
    """The state with every processed path at its current signature.

    The old state keeps every path the batch did not touch (a left anti join
    against the batch, which adaptive execution broadcasts when the batch is
    small), and the batch's rows are added; no entry is ever removed.
    """
    batch = processed.select("path", "signature")
    return state.select("path", "signature").join(batch.select("path"), "path", "left_anti").unionByName(batch)


def latest_signatures(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Each path's signature from its latest run; both tables have ``path``, ``signature`` and ``run_id``."""
    rows = state.select("path", "signature", "run_id").unionByName(changes.select("path", "signature", "run_id"))
    return rows.groupBy("path").agg(F.max_by("signature", "run_id").alias("signature"))


def path_ranges(pending: DataFrame, n: int) -> list[tuple[str, str]]:
    """The first and last path of each batch of ``n`` pending files in path order.

    Sorted by ranges on the executors; the driver gets one row per batch.
    """
    placed = number_rows(pending.select("path"), [F.asc("path")])
    ends = placed.groupBy(F.floor(F.col(POSITION) / n).alias("batch")).agg(F.min("path").alias("first"), F.max("path").alias("last"))
    return [(r["first"], r["last"]) for r in ends.orderBy("batch").collect()]


def mirror_plan(remote: DataFrame, local: DataFrame, folder: str,
                extensions: Sequence[str] = (".parquet", ".csv", ".pdf")) -> DataFrame:
    """Remote blobs under ``folder/`` with a wanted extension (any case) that
    are missing locally, differ in size, or have no known size."""
    prefix = folder.rstrip("/") + "/"
    low = F.lower(F.col("path"))
    wanted = F.lit(False)
    for ext in extensions:
        wanted = wanted | low.endswith(ext.lower())
    blobs = remote.where((F.col("type") == "blob") & F.col("path").startswith(prefix) & wanted).select("path", "size")
    same = local.select("path", F.col("size").alias("_local"))
    return (blobs.join(same, "path", "left")
            .where(F.col("_local").isNull() | F.col("size").isNull() | (F.col("size") != F.col("_local")))
            .select("path", "size"))
