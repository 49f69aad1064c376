"""The written stages of the retention flow and where they live.

Stage 1 cleans the two log exports into the clean event table (and the
rejects); stage 2 turns clean events into the user feature table; stage 3
trains and stores the model (``plans.model``). Each stage writes its output
and the next one reads it back, so any stage can be rerun alone from the
previous stage's written output, and every query derived from a stage reuses
it instead of recomputing it.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_FEATURES, FeatureConfig
from churnwise.operators import cleaning, features
from churnwise.session import dataset_workspace, ensure_utc
from churnwise.sources import readers, storage
from churnwise.sources.schemas import EVENT_SCHEMA

def _code_digest() -> str:
    """Digest of this package's source: outputs of other code versions are never reused."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as fh:
                    digest.update(name.encode("utf-8") + fh.read())
    return digest.hexdigest()[:8]


LAYOUT = f"v1-{_code_digest()}"


@dataclass(frozen=True)
class Inputs:
    """Locations of the raw tables of one data folder."""

    full_log: str
    mini_log: str
    user_batch: str
    score_requests: str

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> Inputs:
        return cls(
            full_log=readers.table_path(spark, data_dir, "listen_log"),
            mini_log=readers.table_path(spark, data_dir, "listen_log_mini"),
            user_batch=readers.table_path(spark, data_dir, "user_batch"),
            score_requests=readers.table_path(spark, data_dir, "score_requests"),
        )


@dataclass(frozen=True)
class Workspace:
    """Output locations for one data folder.

    Derived tables lie under ``root``, which names a fingerprint of the logs, so that changed logs
    never meet old results. Models and logs lie under ``home``, which stays the same.
    """

    root: str
    home: str

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> Workspace:
        """The workspace of a data folder as its logs are now."""
        inputs, home = Inputs.of(spark, data_dir), dataset_workspace(spark, data_dir)
        return cls(f"{home}/{LAYOUT}-{storage.signature(spark, [inputs.full_log, inputs.mini_log])}", home)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def events(self) -> str:
        """Clean and rejected events, one table partitioned by ``__kind``."""
        return self.path("events")

    @property
    def clean_events(self) -> str:
        return f"{self.events}/__kind=clean"

    @property
    def rejected_events(self) -> str:
        return f"{self.events}/__kind=rejected"

    @property
    def clean_report(self) -> str:
        return self.path("clean_report")

    @property
    def user_features(self) -> str:
        return self.path("user_features")

    @property
    def snapshot_info(self) -> str:
        return self.path("user_features_snapshot.json")

    @property
    def snapshot(self) -> str:
        return self.path("snapshot.json")

    @property
    def models(self) -> str:
        return f"{self.home}/models"

    @property
    def training_runs(self) -> str:
        return f"{self.home}/training_runs"

    @property
    def monitor_decisions(self) -> str:
        return f"{self.home}/monitor_decisions"

    @property
    def trained_model(self) -> str:
        """Names the model of the latest training run on these logs."""
        return self.path("trained_model")

    def candidate_model(self, spark: SparkSession, batch: str) -> str:
        """Names the model that was last fitted on the user table and this batch, as both are now."""
        return self.path(f"candidate_model-{storage.signature(spark, [batch])}")


def merged_logs(spark: SparkSession, inputs: Inputs, with_source: bool = False) -> DataFrame:
    full = readers.read_full_log(spark, inputs.full_log)
    mini = readers.read_mini_log(spark, inputs.mini_log)
    return cleaning.union_logs(full, mini, source_names=["full", "mini"] if with_source else None)


def run_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1: write rejects and the clean event table (both overwritten), and a run report.

    Rerunning after a stop rewrites the same tables from the same inputs; an
    export holding no rejects leaves no rejected partition, read as empty.
    Returns the one-row report of input, merged, rejected, duplicate and
    clean row counts.
    """
    ensure_utc(spark)
    inputs = Inputs.of(spark, data_dir)
    ws = Workspace.of(spark, data_dir)
    full = cleaning.with_row_key(readers.read_full_log(spark, inputs.full_log))
    mini = cleaning.with_row_key(readers.read_mini_log(spark, inputs.mini_log))
    split = cleaning.split_clean_and_rejected(cleaning.union_logs(full, mini))
    # One scan of the exports and one shuffle write both tables (partitions of one folder).
    split.write.mode("overwrite").partitionBy("__kind").parquet(ws.events)
    full_rows = readers.read_full_log(spark, inputs.full_log).count()
    mini_rows = readers.read_mini_log(spark, inputs.mini_log).count()
    rejected = rejected_events(spark, data_dir).count()
    clean = spark.read.parquet(ws.clean_events)
    counts = clean.agg(F.count(F.lit(1)).alias("c"), F.count_distinct("userId").alias("u")).first()
    merged_rows = full_rows + mini_rows
    report = spark.createDataFrame(
        [
            (
                full_rows,
                mini_rows,
                merged_rows,
                len(EVENT_SCHEMA.fields),
                rejected,
                merged_rows - rejected - counts["c"],
                counts["c"],
                counts["u"],
            )
        ],
        "full_rows LONG, mini_rows LONG, merged_rows LONG, merged_columns INT, rejected_rows LONG, "
        "duplicate_rows LONG, clean_rows LONG, clean_users LONG",
    )
    report.coalesce(1).write.mode("overwrite").parquet(ws.clean_report)
    return spark.read.parquet(ws.clean_report)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written clean event table, cleaning first when it is not there yet."""
    ws = Workspace.of(spark, data_dir)
    if not storage.is_complete(spark, ws.events) or not storage.is_complete(spark, ws.clean_report):
        run_cleaning(spark, data_dir)
    return readers.read_table(spark, ws.clean_events, EVENT_SCHEMA)


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejected rows of the last cleaning run (an empty table when there were none)."""
    ws = Workspace.of(spark, data_dir)
    rows = readers.read_optional(spark, ws.rejected_events, EVENT_SCHEMA)
    return rows if rows is not None else spark.createDataFrame([], EVENT_SCHEMA)


def clean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    clean_events(spark, data_dir)
    return spark.read.parquet(ws.clean_report)


def snapshot(spark: SparkSession, data_dir: str, cfg: FeatureConfig = DEFAULT_FEATURES) -> tuple[int | None, int]:
    """(history cut-off in microseconds, timed clean events), computed once per workspace."""
    ws = Workspace.of(spark, data_dir)
    key = str(cfg.snapshot_quantile_tenths)
    stored = storage.read_text(spark, ws.snapshot)
    known = json.loads(stored) if stored else {}
    if key not in known:
        snap, n = features.snapshot_us(clean_events(spark, data_dir), cfg)
        known[key] = [snap, n]
        storage.write_text(spark, ws.snapshot, json.dumps(known))
    snap, n = known[key]
    return snap, n


def run_user_features(spark: SparkSession, data_dir: str, cfg: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """Stage 2: snapshot, 23 features and the label per user, written (overwriting).

    Returns the users per churn value, read back from the written table.
    """
    ensure_utc(spark)
    ws = Workspace.of(spark, data_dir)
    events = clean_events(spark, data_dir)
    snap, n = snapshot(spark, data_dir, cfg)
    if snap is None:
        raise ValueError("no timed clean events: the snapshot is undefined")
    table = features.user_features(events, snap, cfg)
    table.write.mode("overwrite").parquet(ws.user_features)
    storage.write_text(spark, ws.snapshot_info, json.dumps({"snapshot_us": snap, "n_events": n}))
    written = spark.read.parquet(ws.user_features)
    return written.groupBy("churn").agg(F.count(F.lit(1)).alias("n_users"))


def user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written user feature table, building it when it is not there yet."""
    ws = Workspace.of(spark, data_dir)
    if not storage.is_complete(spark, ws.user_features) or storage.read_text(spark, ws.snapshot_info) is None:
        run_user_features(spark, data_dir)
    return spark.read.parquet(ws.user_features)


def snapshot_of(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """(snapshot in microseconds, timed clean events) used by the written user table."""
    ws = Workspace.of(spark, data_dir)
    user_table(spark, data_dir)
    info = json.loads(storage.read_text(spark, ws.snapshot_info))
    return info["snapshot_us"], info["n_events"]
