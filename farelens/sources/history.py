"""The offer and error stores and the datasets published from them.

History is kept as two Parquet tables partitioned by ``run_id``.  A run
writes only its own partition, so retrying a run with the same id replaces
that partition instead of duplicating rows, even if the retry has none, and no
cycle rewrites the whole history.  Published datasets (current offers, run
snapshots, reports, merged tables) are separate outputs.

A ledger records what became of each capture of a run.  It is also the
processed-file state: the latest signature of a path counts.  An index of the
file names that have offers tells which errors concern files that also succeeded.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.operators.errors import flag_in_both
from farelens.operators.incremental import latest_signatures
from farelens.operators.offers import conform_schema, filter_routes, rename_columns
from farelens.rules import DEFAULT_RULES, Rules
from farelens.schemas import (ERROR_COLUMNS, ERROR_EXPORT_NAMES, ERROR_HISTORY_SCHEMA, OFFER_COLUMNS,
                              OFFER_EXPORT_NAMES, OFFER_HISTORY_SCHEMA, SIGNATURE_SCHEMA)
from farelens.sources.tables import read_or_empty


def write_partition(df: DataFrame, path: str, column: str = "run_id", mode: str = "dynamic") -> None:
    """Write ``df`` into ``path`` partitioned by ``column``, replacing only the
    partitions it holds, or with the mode 'static' all.

    The rows are rebalanced by the partition column first: adaptive execution
    coalesces small partition values into few files and splits a large one
    over several tasks, so neither many runs nor one huge run produces a flood
    of small files or a single straggling writer.
    """
    (df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy(column).parquet(path))


def write_run(df: DataFrame, path: str, run: str | int, column: str = "run_id") -> None:
    """Replace the partition ``column=run`` of the dataset at ``path`` by ``df``, even by no rows."""
    folder = re.sub(r"[\x00-\x1f\x7f\"#%'*/:=?\\{\[\]^]", lambda m: f"%{ord(m[0]):02X}", str(run))
    (df.drop(column).hint("rebalance").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .parquet(f"{path}/{column}={folder}"))


def stored_runs(dataset: DataFrame, column: str = "run_id") -> set[str]:
    """The partition values of a dataset, from its file listing (no job runs)."""
    return {unquote(m[1]) for f in dataset.inputFiles() for m in [re.search(rf"/{column}=([^/]+)/", unquote(f))] if m}


# What became of each capture of a run; ``reason`` says why one could not be decoded.
OUTCOME_SCHEMA = "path string, outcome string, reason string, pages bigint, offers bigint, errors bigint"
LEDGER_SCHEMA = f"{OUTCOME_SCHEMA}, signature string, run_id string"
PROCESSED, QUARANTINED = "processed", "quarantined"
# The state is written whole again after this many runs; in between each run only adds its own captures.
RUNS_PER_STATE = 100


@dataclass(frozen=True)
class HistoryStore:
    """Folders of one deployment: history, publications and processed-file state."""

    root: str

    @property
    def offers_path(self) -> str:
        return f"{self.root}/history/offers"

    @property
    def errors_path(self) -> str:
        return f"{self.root}/history/errors"

    @property
    def current_path(self) -> str:
        return f"{self.root}/current"

    @property
    def snapshots_path(self) -> str:
        return f"{self.root}/snapshots"

    @property
    def reports_path(self) -> str:
        return f"{self.root}/reports"

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/ledger"

    @property
    def state_path(self) -> str:
        return f"{self.root}/state/signatures"

    @property
    def names_path(self) -> str:
        return f"{self.root}/index/offer_names"

    def read_offers(self, spark: SparkSession) -> DataFrame:
        """Every stored offer with the fixed history schema; empty if none yet."""
        return read_or_empty(spark, self.offers_path, OFFER_HISTORY_SCHEMA).select(*OFFER_HISTORY_SCHEMA.names)

    def read_errors(self, spark: SparkSession) -> DataFrame:
        """Every stored error; ``in_both`` says whether its file has offers by now."""
        errors = read_or_empty(spark, self.errors_path, ERROR_HISTORY_SCHEMA)
        return flag_in_both(errors, self.read_offer_names(spark)).select(*ERROR_HISTORY_SCHEMA.names)

    def append_offers(self, offers: DataFrame, run_id: str | None = None) -> None:
        """Append conformed offers under their runs, or all under ``run_id``, without dedupe.

        One run replaces what it stored before, and its file names enter the index.  After loading
        several runs at once, publish the whole history (``publish_current``) to index their names.
        """
        offers = conform_schema(offers, OFFER_HISTORY_SCHEMA)
        if run_id is None:
            write_partition(offers, self.offers_path)
        else:
            write_run(offers, self.offers_path, run_id)
            if self._names(offers.sparkSession).inputFiles():
                self.index_offer_names(offers.sparkSession, run_id)

    def append_errors(self, errors: DataFrame, run_id: str | None = None) -> None:
        """Append errors under their runs, or all under ``run_id``; ``in_both`` is not stored but found when they are read."""
        errors = conform_schema(errors, ERROR_HISTORY_SCHEMA).drop("in_both")
        if run_id is None:
            write_partition(errors, self.errors_path)
        else:
            write_run(errors, self.errors_path, run_id)

    def _names(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, self.names_path, T.StructType([OFFER_HISTORY_SCHEMA["file_name"], OFFER_HISTORY_SCHEMA["run_id"]]))

    def index_offer_names(self, spark: SparkSession, run_id: str | None = None) -> None:
        """Index the names of files with offers: of one run, or of the whole history anew."""
        offers = self.read_offers(spark).select("run_id", "file_name").where("file_name is not null")
        if run_id is None:
            write_partition(offers.select("file_name").distinct().withColumn("run_id", F.lit("all")), self.names_path, mode="static")
        else:
            write_run(offers.where(F.col("run_id") == run_id).select("file_name").distinct(), self.names_path, run_id)

    def read_offer_names(self, spark: SparkSession) -> DataFrame:
        """The distinct names of files with offers; without an index, from the offers themselves."""
        names = self._names(spark)
        return (names if names.inputFiles() else self.read_offers(spark)).select("file_name").distinct()

    def read_ledger(self, spark: SparkSession) -> DataFrame:
        """What became of every capture, by run: outcome, reason, and counts of pages, offers and errors."""
        return read_or_empty(spark, self.ledger_path, T.StructType.fromDDL(LEDGER_SCHEMA))

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        """Captures that could not be decoded, with the reason and the run that met them."""
        return self.read_ledger(spark).where(F.col("outcome") == QUARANTINED).select("path", "reason", "run_id")

    def _state_base(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, self.state_path, T.StructType([*SIGNATURE_SCHEMA.fields, T.StructField("version", T.StringType())]))

    def read_state(self, spark: SparkSession, retried: str | None = None) -> DataFrame:
        """The latest signature of every processed path (``path``, ``signature``).

        For a run that is ``retried``, the state from before it: the run then selects all
        its captures again, so that replacing its output loses none.  Only the latest run can be retried.
        Run ids sort in the order of the runs.
        """
        base, ledger = self._state_base(spark), self.read_ledger(spark)
        runs = stored_runs(ledger)
        if retried in runs and retried != max(runs):
            raise ValueError(f"{retried} is not the latest run, so it can't be repeated")
        version = max((v for v in stored_runs(base, "version") if retried is None or v < retried), default="")
        later = sorted(r for r in runs if r > version and r != retried)
        whole = base.where(F.col("version") == version)
        return latest_signatures(whole.withColumnRenamed("version", "run_id"), ledger.where(F.col("run_id").isin(later))) if later else whole.select("path", "signature")

    def start_state(self, initial: DataFrame) -> None:
        """Take over processed paths from elsewhere (``path``, ``signature``) unless this store has a state."""
        spark = initial.sparkSession
        if not self._state_base(spark).inputFiles() and not self.read_ledger(spark).inputFiles():
            write_run(initial.select("path", "signature"), self.state_path, "0", "version")

    def record_run(self, outcomes: DataFrame, run_id: str) -> None:
        """Enter a run's captures in the ledger; this makes them processed."""
        spark = outcomes.sparkSession
        write_run(outcomes, self.ledger_path, run_id)
        version = max(stored_runs(self._state_base(spark), "version"), default="")
        if sum(r > version for r in stored_runs(self.read_ledger(spark))) >= RUNS_PER_STATE:
            write_run(self.read_state(spark), self.state_path, run_id, "version")


def published_offers(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The consolidated current offers: all history on published routes, 13 columns."""
    return filter_routes(history, rules.published_routes).select(*OFFER_COLUMNS)


def publish_offers(store: HistoryStore, spark: SparkSession, rules: Rules = DEFAULT_RULES,
                   run_id: str | None = None) -> DataFrame:
    """Publish the current offers: all history on published routes.

    The published dataset is partitioned by run like the history, so a
    cycle publishes only its own run's partition (dynamic overwrite) and the
    dataset still equals the filtered whole history; without ``run_id``
    every partition is rebuilt (for example after the route list changed).
    Returns the published dataset with the 13 offer columns.
    """
    offers = store.read_offers(spark)
    published = filter_routes(offers, rules.published_routes)
    if run_id is not None:
        write_run(published.where(F.col("run_id") == run_id), f"{store.current_path}/offers", run_id)
    else:
        write_partition(published, f"{store.current_path}/offers", mode="static")
        store.index_offer_names(spark)
    return read_current(store, spark)


def read_current(store: HistoryStore, spark: SparkSession) -> DataFrame:
    """The published current offers (13 columns); empty before the first publication."""
    return read_or_empty(spark, f"{store.current_path}/offers", OFFER_HISTORY_SCHEMA).select(*OFFER_COLUMNS)


def publish_errors(store: HistoryStore, spark: SparkSession) -> DataFrame:
    """Overwrite the published error history, unfiltered, with ``in_both`` as of now
    (offers on any route count); nothing is written when there are no errors."""
    errors = store.read_errors(spark)
    if not errors.isEmpty():
        errors.write.mode("overwrite").parquet(f"{store.current_path}/errors")
    return errors


def publish_current(store: HistoryStore, spark: SparkSession, rules: Rules = DEFAULT_RULES,
                    run_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Publish current offers (only ``run_id``'s partition when given) and the flagged error history."""
    return publish_offers(store, spark, rules, run_id), publish_errors(store, spark)


def write_run_snapshot(store: HistoryStore, published: DataFrame, errors: DataFrame, run_id: str,
                       snapshot: bool = True, report: bool = True, delta: DataFrame | None = None,
                       original_names: bool = False) -> None:
    """The run's snapshot of published offers (its own ``run_id`` partition)
    and a CSV report of offers and errors with dates as dd/MM/yyyy.

    The snapshot is cumulative (all published history) unless ``delta``, the
    run's own published offers, is given.  With ``original_names`` the report
    uses the original Portuguese column names.
    """
    if delta is not None:
        published = delta
    if snapshot:
        write_run(published.select(*OFFER_COLUMNS), store.snapshots_path, run_id)
    if report:
        base = f"{store.reports_path}/run_id={run_id}"
        opts = {"header": "true", "dateFormat": "dd/MM/yyyy", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
        offers_out, errors_out = published.select(*OFFER_COLUMNS), errors
        if original_names:
            offers_out = rename_columns(offers_out, OFFER_EXPORT_NAMES)
            errors_out = rename_columns(errors_out, ERROR_EXPORT_NAMES)
        offers_out.write.mode("overwrite").options(**opts).csv(f"{base}/offers")
        errors_out.write.mode("overwrite").options(**opts).csv(f"{base}/errors")


def write_combined(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Save a table, all columns, as one Parquet dataset replacing any earlier
    one; a single file only on request."""
    (df.coalesce(1) if single_file else df).write.mode("overwrite").parquet(path)
