"""Streaming counts of cases per month, county and age group from arriving stay records.

A stay counts once, however often and however late its copies arrive: the
query's state holds the id of every stay counted so far, with no age limit. That
state grows with the stays, so it lives in RocksDB on the executors' disks, spread
by id, and is saved to the checkpoint. The counts themselves are as
small as the panel. Each micro-batch writes them whole to a new folder and then
commits that folder, so readers never see half a batch, and a stop at any point
leaves only folders that no commit names. A restart runs the open batch again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epipanel.functions.cases import case_flag, recode_age_group
from epipanel.operators.geography import resolve_zone_county
from epipanel.session import checked_broadcast
from epipanel.study import DEFAULT_STUDY, Study

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Every partition has stores of its own, and reserved space would outweigh what small ones hold.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

CHANGE_LOGS = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def counts_stream(stream: DataFrame, xwalk: DataFrame, lookup: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """The streaming aggregate: period, county, age_group, n, records."""
    kept = stream.where(
        F.col("season").isin(study.seasons)
        & F.col("zip").isNotNull()
        & F.col("age_band").isin(study.bands)
        & F.col("admit_month").between(F.lit(study.start), F.lit(study.end))
    ).select("record_id", "zip", "age_band", "admit_month", "rsv", "rsv_prim")
    zones = checked_broadcast(
        resolve_zone_county(xwalk, lookup, study.state)
        .where(F.col("county").isin(list(study.counties)))
        .select(F.col("zone").alias("zip"), "county")
    )
    mapped = kept.join(zones, "zip").dropDuplicates(["record_id"]).select(
        F.col("admit_month").alias("period"),
        "county",
        recode_age_group("age_band", study.band_to_group).alias("age_group"),
        case_flag().alias("case"),
    )
    return mapped.groupBy("period", "county", "age_group").agg(
        F.coalesce(F.sum("case"), F.lit(0)).cast("long").alias("n"), F.count(F.lit(1)).alias("records")
    )


def write_counts(counts: DataFrame, batch_id: int, sink: str) -> None:
    """Store the counts after a batch in a new folder, then commit it."""
    path = f"{sink}/counts/{batch_id}-{uuid.uuid4().hex}"
    counts.write.mode("errorifexists").parquet(path)
    commit = counts.sparkSession.createDataFrame([(batch_id, path)], "batch long, path string")
    commit.coalesce(1).write.mode("append").parquet(f"{sink}/commits")


def start_counts(
    stream: DataFrame,
    xwalk: DataFrame,
    lookup: DataFrame,
    checkpoint: str,
    sink: str,
    study: Study = DEFAULT_STUDY,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the query, or resume it from ``checkpoint``; the counts go to ``sink``."""
    counts = counts_stream(stream, xwalk, lookup, study)
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_counts(df, batch_id, sink))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    # A run that ends with its input saves whole files of state: the next run would have to replay change logs.
    settings = STATE_STORE | {CHANGE_LOGS: "false" if available_now else "true"}
    # A query keeps the settings of its session at the start; the session gets its own back.
    conf = stream.sparkSession.conf
    before = {key: conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def current_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The counts after the last committed batch; none before the first."""
    schema = "period date, county string, age_group string, n bigint, records bigint"
    try:
        last = spark.read.schema("batch long, path string").parquet(f"{sink}/commits").agg(F.max_by("path", "batch")).first()[0]
    except AnalysisException:
        last = None
    return spark.createDataFrame([], schema) if last is None else spark.read.schema(schema).parquet(last)
