"""Final case counts of months whose records are still arriving.

Past months show how counts grow as records come in late: month by month after
admission, by which factor did the cases loaded so far still rise? What a recent
month has so far is multiplied by the factors of the delays that it has yet to see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.cases import case_flag, recode_age_group
from epipanel.functions.mathx import safe_div
from epipanel.operators.records import distinct_stays
from epipanel.session import reliable_checkpoint
from epipanel.study import DEFAULT_STUDY, Study


def _months(first: Column, last: Column) -> Column:
    """Calendar months from one date to another."""
    return ((F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first)).cast("int")


def nowcast(records: DataFrame, cutoff: dt.date, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Cases per admission month before ``cutoff`` and age group: loaded by then, expected in the end, and in the table.

    ``cutoff`` is the start of a month. Returns admit_month, age_group, observed (loaded before the
    cutoff), factor, expected (observed times factor) and final (all cases in the table). Rows loaded
    from the cutoff on change ``final`` alone.

    The records are reduced once to counts by month, group and delay; all else works
    on that table, whose size is set by the calendar.
    """
    group = recode_age_group("age_band", study.band_to_group)
    kept = records.where((case_flag() == 1) & group.isNotNull() & (F.col("admit_month") < F.lit(cutoff)))
    stays = distinct_stays(kept.select("record_id", "admit_month", group.alias("age_group"), "loaded_at"))
    delay = F.greatest(_months(F.col("admit_month"), F.col("loaded_at")), F.lit(0))
    counts = stays.groupBy(F.trunc("admit_month", "month").alias("admit_month"), "age_group", delay.alias("delay"), (F.col("loaded_at") < F.lit(cutoff)).alias("known"))
    counts = reliable_checkpoint(counts.count().withColumn("age", _months(F.col("admit_month"), F.lit(cutoff)) - 1))

    # A month of age a has seen the steps 0 to a. Cases with delay d are there after step d, and before all later ones.
    steps = counts.where("known").select("count", "delay", F.explode(F.sequence(F.lit(0), "age")).alias("step"))
    grown = steps.groupBy("step").agg(F.sum(F.expr("if(step >= delay, count, 0)")).alias("after"), F.sum(F.expr("if(step > delay, count, 0)")).alias("before"))
    later = Window.orderBy(F.desc("step"))
    factor = F.coalesce(safe_div(F.col("after"), F.col("before")), F.lit(1.0))
    ahead = grown.select((F.col("step") - 1).alias("age"), F.exp(F.sum(F.ln(factor)).over(later)).alias("factor"))

    totals = counts.groupBy("admit_month", "age_group", "age").agg(
        F.coalesce(F.sum(F.when(F.col("known"), F.col("count"))), F.lit(0)).alias("observed"), F.sum("count").alias("final")
    )
    factor = F.coalesce("factor", F.lit(1.0))
    return totals.join(F.broadcast(ahead), "age", "left").select(
        "admit_month", "age_group", "observed", factor.alias("factor"), (F.col("observed") * factor).alias("expected"), "final"
    )
