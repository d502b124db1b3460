"""Incremental upsert of newly loaded stay records into a stored panel.

The store keeps, under one folder:

* ``panel/<version>``: the panel after each committed batch (panel-sized, so a
  new version per batch is cheap next to the records);
* ``ledger/attempt=<tag>``: the record ids that an attempt at a batch merged;
* ``commits``: one row per batch naming its panel version and the tag of its
  ledger part. Only committed outputs are ever read.

A batch adds only stays whose record_id is not in the ledger, so repeated
deliveries and reruns of a batch change nothing, and the final panel does not
depend on how late rows are split into batches. Every attempt writes to fresh
paths and the commit row is written last: a stop mid-batch leaves outputs no
reader sees, and the batch simply runs again on restart.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.operators.panel import county_age_panel, county_group_counts
from epipanel.operators.records import distinct_stays
from epipanel.session import checked_broadcast
from epipanel.study import DEFAULT_STUDY, Study

PANEL_COLUMNS = ("period", "epoch", "county", "age_group", "label", "n", "population")
STAY_COLUMNS = ("record_id", "zip", "age_band", "season", "admit_month", "rsv", "rsv_prim")


class PanelStore:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        xwalk: DataFrame,
        lookup: DataFrame,
        acs: DataFrame,
        study: Study = DEFAULT_STUDY,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.xwalk, self.lookup, self.acs, self.study = xwalk, lookup, acs, study

    # State ----------------------------------------------------------------

    def commits(self) -> DataFrame:
        """One row per committed batch: batch, panel_path, attempt."""
        schema = "batch int, panel_path string, attempt string"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/commits")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def is_committed(self, batch: int) -> bool:
        return not self.commits().where(F.col("batch") == batch).isEmpty()

    def current(self) -> DataFrame:
        last = self.commits().agg(F.max_by("panel_path", "batch")).first()[0]
        if last is None:
            raise RuntimeError("store has no committed panel")
        return self.spark.read.parquet(last).select(*PANEL_COLUMNS)

    def ledger(self) -> DataFrame:
        """The ids of all stays merged by committed batches."""
        parts = self.spark.read.schema("record_id bigint, attempt string").parquet(f"{self.path}/ledger")
        return parts.join(self.commits().select("attempt"), "attempt", "left_semi").select("record_id")

    def _commit(self, batch: int, panel: DataFrame, merged: DataFrame) -> None:
        """Write a batch's outputs to fresh paths, then the row that makes them count."""
        tag = uuid.uuid4().hex
        panel_path = f"{self.path}/panel/{batch}-{tag}"
        panel.write.mode("errorifexists").parquet(panel_path)
        merged.write.mode("errorifexists").parquet(f"{self.path}/ledger/attempt={tag}")
        row = self.spark.createDataFrame([(batch, panel_path, tag)], "batch int, panel_path string, attempt string")
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    # Batches --------------------------------------------------------------

    def initialize(self, records: DataFrame) -> None:
        """Batch 0: the panel of ``records`` and the ledger of their record ids."""
        if self.is_committed(0):
            return
        panel = county_age_panel(records, self.xwalk, self.lookup, self.acs, self.study).select(*PANEL_COLUMNS)
        self._commit(0, panel, records.select("record_id").distinct())

    def merge(self, batch: int, records: DataFrame) -> None:
        """Add the stays of ``records`` not merged before; a committed batch is skipped."""
        if self.is_committed(batch):
            return
        # The batch is read once; its ids and its new stays both come from the stored copy.
        stays = distinct_stays(records.select(*STAY_COLUMNS)).persist()
        # A batch's ids go to the ledger, so that the ledger, which keeps growing, is scanned but not shuffled.
        merged = self.ledger().join(checked_broadcast(stays.select("record_id").distinct()), "record_id", "left_semi").persist()
        fresh = stays.join(merged, "record_id", "left_anti")
        delta = county_group_counts(fresh, self.xwalk, self.lookup, self.study).select(
            F.col("admit_month").alias("period"), "county", "age_group", F.col("n").alias("_dn")
        )
        updated = self.current().join(delta, ["period", "county", "age_group"], "left").select(
            "period", "epoch", "county", "age_group", "label",
            (F.col("n") + F.coalesce("_dn", F.lit(0))).cast("long").alias("n"), "population",
        )
        self._commit(batch, updated, fresh.select("record_id"))
        merged.unpersist()
        stays.unpersist()
