"""Remote folders: which captures to fetch and which repository files to mirror.

The remote listings are tables (one row per listed file); the decisions are
filters and joins against the fetch state, which is itself a table.
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import incremental as inc
from farelens.plans import inbox
from farelens.schemas import SEEN_IDS_SCHEMA
from farelens.session import work_dir
from farelens.sources import history as hs
from farelens.sources.captures import read_capture_table
from farelens.sources.tables import read_or_empty, read_table, table_path

WATCHED_FOLDER = "0AfaresInboxMainFolderQx7"
CUTOFF = "2025-08-26 14:00:00"
TIME_ZONE = "America/Sao_Paulo"


@dataclass
class PullResult:
    """A pull: files listed as eligible, files new to the state, and the landing plan."""

    found: int
    new: int
    landed: DataFrame
    state_path: str


def read_seen_ids(spark: SparkSession, path: str) -> DataFrame:
    """The fetch state; a missing or damaged state reads as empty, so that everything is fetched again."""
    seen = read_or_empty(spark, path, SEEN_IDS_SCHEMA)
    try:
        seen.agg(F.max("file_id")).collect()  # reads every file, so damage shows here
    except Py4JJavaError as exc:
        if "CANNOT_READ_FILE_FOOTER" not in str(exc.java_exception) and "FAILED_READ_FILE" not in str(exc.java_exception):
            raise
        return spark.createDataFrame([], SEEN_IDS_SCHEMA)
    return seen


def pull(spark: SparkSession, listing: DataFrame, seen: DataFrame, out: str, folder: str = WATCHED_FOLDER,
         cutoff: str = CUTOFF, tz: str = TIME_ZONE) -> PullResult:
    """Plan a pull: the files to land under safe names, written as the landing
    manifest, then the advanced fetch state (written after the landing)."""
    eligible = inc.filter_manifest(listing, folder, cutoff, tz)
    unseen = inc.unseen_files(eligible, seen).checkpoint(eager=True)
    landed = inc.landing_names(unseen)
    landed.write.mode("overwrite").parquet(f"{out}/landed")
    state_path = f"{out}/state/fetched_ids"
    inc.advance_seen_ids(seen, unseen).write.mode("overwrite").parquet(state_path)
    return PullResult(eligible.count(), unseen.count(), spark.read.parquet(f"{out}/landed"), state_path)


def _listing(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "drive_listing")


def _seen(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "fetched_ids")


FILTER_MANIFEST_SQL = f"""
SELECT file_id, name, created_time FROM drive_listing
WHERE mime_type = 'application/pdf' AND NOT trashed AND coalesce(list_contains(parents, '{WATCHED_FOLDER}'), false)
  AND created_time >= TIMESTAMPTZ '2025-08-26 17:00:00+00'
"""


def filter_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Listed untrashed PDFs of the watched folder created since the cutoff."""
    return inc.filter_manifest(_listing(spark, tables), WATCHED_FOLDER, CUTOFF, TIME_ZONE).select(
        "file_id", "name", "created_time")


UNSEEN_FILES_SQL = f"""
SELECT file_id, arg_min(name, (name, created_time)) AS name, arg_min(created_time, (name, created_time)) AS created_time
FROM ({FILTER_MANIFEST_SQL}) m WHERE file_id NOT IN (SELECT file_id FROM fetched_ids) GROUP BY file_id
"""


def unseen_files(spark: SparkSession, tables: str) -> DataFrame:
    """Eligible files never fetched, one row per id."""
    eligible = inc.filter_manifest(_listing(spark, tables), WATCHED_FOLDER, CUTOFF, TIME_ZONE)
    return inc.unseen_files(eligible, _seen(spark, tables))


LANDING_NAMES_SQL = f"""
WITH u AS (SELECT regexp_replace(name, '[\\\\/:*?"<>|]+', '_', 'g') AS landing_name, file_id, created_time
           FROM ({UNSEEN_FILES_SQL}) x)
SELECT landing_name, arg_max(file_id, (created_time, file_id)) AS file_id, max(created_time) AS created_time
FROM u GROUP BY landing_name
"""


def landing_names(spark: SparkSession, tables: str) -> DataFrame:
    """Local landing names of the unseen files; name clashes keep the newest."""
    return inc.landing_names(unseen_files(spark, tables))


ADVANCE_SEEN_IDS_SQL = f"""
SELECT file_id FROM fetched_ids UNION SELECT file_id FROM ({UNSEEN_FILES_SQL}) u
"""


def advance_seen_ids(spark: SparkSession, tables: str) -> DataFrame:
    """The fetch state after a pull, written as a table and read back."""
    result = pull(spark, _listing(spark, tables), _seen(spark, tables), work_dir(spark, "pull"))
    return read_seen_ids(spark, result.state_path)


PULL_REMOTE_CAPTURES_SQL = LANDING_NAMES_SQL


def pull_remote_captures(spark: SparkSession, tables: str) -> DataFrame:
    """The files a pull lands (also written, with the advanced state)."""
    return pull(spark, _listing(spark, tables), _seen(spark, tables), work_dir(spark, "pull")).landed


MIRROR_REPO_FILES_SQL = """
SELECT r.path, r.size FROM repo_tree r LEFT JOIN mirror_files m ON r.path = m.path
WHERE r.type = 'blob' AND starts_with(r.path, 'data/')
  AND (lower(r.path) LIKE '%.parquet' OR lower(r.path) LIKE '%.csv' OR lower(r.path) LIKE '%.pdf')
  AND (m.path IS NULL OR r.size IS NULL OR r.size <> m.size)
"""


def mirror_repo_files(spark: SparkSession, tables: str) -> DataFrame:
    """Remote repository files under data/ to download into the local mirror."""
    return inc.mirror_plan(read_table(spark, tables, "repo_tree"), read_table(spark, tables, "mirror_files"), "data")


def run_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One row for a pull and a cycle: files found and new, offers and errors added."""
    pulled = pull(spark, _listing(spark, tables), _seen(spark, tables), work_dir(spark, "pull"))
    store = hs.HistoryStore(work_dir(spark, "cycle"))
    cycle = inbox.run_cycle(spark, read_capture_table(spark, table_path(tables, "capture_files")), store,
                            read_table(spark, tables, "capture_signatures"), run_id="2026-02-01_09-00-00")
    counts = (pulled.found, pulled.new, cycle.offers.count(), cycle.errors.count())
    return spark.createDataFrame([counts], "files_found bigint, files_new bigint, offers_new bigint, errors_new bigint")
