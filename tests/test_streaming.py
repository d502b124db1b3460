"""The streaming counts and the panel store on late, repeated and interrupted deliveries."""

from __future__ import annotations

from pathlib import Path

import pytest
from oracle import data_dir
from pyspark.sql import functions as F

from epipanel.operators.panel import county_age_panel, county_group_counts
from epipanel.session import run_dir
from epipanel.sources import tables
from epipanel.sources.schemas import CASE_RECORDS
from epipanel.streaming import monthly_counts
from epipanel.streaming.upsert import PANEL_COLUMNS, PanelStore


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_stream_counts_late_stays_and_survives_a_stop(spark, monkeypatch):
    t = tables(spark, data_dir("sf0.001"))
    base = run_dir(spark, "stream_test")
    newest = F.col("loaded_at") >= F.lit("2012-01-01").cast("timestamp_ntz")

    def run() -> None:
        stream = spark.readStream.schema(CASE_RECORDS).option("recursiveFileLookup", "true").parquet(f"{base}/landing")
        monthly_counts.start_counts(stream, t.zone_county_xwalk, t.zip_lookup, f"{base}/checkpoint", f"{base}/sink").awaitTermination()

    assert monthly_counts.current_counts(spark, f"{base}/sink").isEmpty()
    # The newest rows come first, so all others are years late; then some come again.
    t.case_records.where(newest).write.parquet(f"{base}/landing/1")
    run()
    first = monthly_counts.current_counts(spark, f"{base}/sink")
    assert not first.isEmpty()

    def stop_before_commit(counts, batch_id, sink):
        counts.write.parquet(f"{sink}/counts/{batch_id}-stopped")
        raise RuntimeError("stopped")

    t.case_records.where(~newest).write.parquet(f"{base}/landing/2")
    t.case_records.where(F.col("record_id") % 3 == 0).write.parquet(f"{base}/landing/3")
    with monkeypatch.context() as m:
        m.setattr(monthly_counts, "write_counts", stop_before_commit)
        with pytest.raises(Exception, match="stopped"):
            run()
    assert same(monthly_counts.current_counts(spark, f"{base}/sink"), first)
    run()
    want = county_group_counts(t.case_records, t.zone_county_xwalk, t.zip_lookup)
    want = want.select(F.col("admit_month").alias("period"), "county", "age_group", "n", "records")
    assert same(monthly_counts.current_counts(spark, f"{base}/sink"), want)


def test_store_ignores_repeats_and_outputs_without_commit(spark):
    t = tables(spark, data_dir("sf0.001"))
    parts = (t.zone_county_xwalk, t.zip_lookup, t.acs_estimates)
    path = run_dir(spark, "store_test")
    store = PanelStore(spark, path, *parts)
    with pytest.raises(RuntimeError, match="no committed panel"):
        store.current()
    early = t.case_records.where("record_id % 2 = 0")
    store.initialize(early)
    # What an attempt that stopped before its commit leaves behind.
    t.case_records.select("record_id").write.parquet(f"{path}/ledger/attempt=stopped")
    store.merge(1, t.case_records)
    store.merge(1, t.case_records)
    store.merge(2, early)
    assert same(store.current(), county_age_panel(t.case_records, *parts).select(*PANEL_COLUMNS))


def counted_parts(spark, base: str, parts: int) -> None:
    """Land the records part by part and count each part in a run of its own."""
    t = tables(spark, data_dir("sf0.001"))
    for i in range(parts):
        t.case_records.where(F.col("record_id") % parts == i).write.parquet(f"{base}/landing/{i}")
        stream = spark.readStream.schema(CASE_RECORDS).option("recursiveFileLookup", "true").parquet(f"{base}/landing")
        monthly_counts.start_counts(stream, t.zone_county_xwalk, t.zip_lookup, f"{base}/checkpoint", f"{base}/sink").awaitTermination()


def test_state_reserves_no_disk_space(spark):
    counted_parts(spark, run_dir(spark, "stream_test"), 1)
    options = [*Path(spark.sparkContext._temp_dir).parent.glob("StateStoreId*/workingDir-*/OPTIONS-*")]
    assert options and all("allow_fallocate=false" in file.read_text() for file in options)


def test_next_run_replays_no_changes(spark):
    base = run_dir(spark, "stream_test")
    counted_parts(spark, base, 2)
    state = Path(base.removeprefix("file:")) / "checkpoint/state/0"
    assert [*state.glob("*/2.zip")] and not [*state.glob("*/*.changelog")]


def test_store_reads_a_batch_once(spark):
    t = tables(spark, data_dir("sf0.001"))
    store = PanelStore(spark, run_dir(spark, "store_test"), t.zone_county_xwalk, t.zip_lookup, t.acs_estimates)
    store.initialize(t.case_records.where("record_id % 2 = 0"))
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    store.merge(1, t.case_records.mapInArrow(counted, t.case_records.schema))
    assert reads.value == t.case_records.count()
    assert store.ledger().count() == t.case_records.select("record_id").distinct().count()
