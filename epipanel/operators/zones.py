"""Comparison of any number of patient zones by the chance that a stay is a case.

The logistic model has an effect for every zone, and a dozen parameters that all zones
share: age groups and their seasons. For given shared parameters each zone's effect
follows from the zone's own stays, so a task finds it there and hands on only what the
shared parameters need: sums of a fixed size. The driver never sees a zone, and the steps
are those of Newton's method on all parameters together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.functions.cases import case_flag, level_of, recode_age_group
from epipanel.functions.mathx import TWO_PI
from epipanel.operators.records import distinct_stays
from epipanel.session import run_dir, write_table
from epipanel.study import DEFAULT_STUDY, Study


def zone_cells(records: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """One row per zone: stays, cases, and both for each age group and calendar month.

    Stays without a zone, a decided flag or a known age group take no part.
    """
    level = level_of(recode_age_group("age_band", study.band_to_group), study.groups)
    kept = records.select("record_id", "zip", level.alias("level"), F.month("admit_month").alias("month"), case_flag().alias("case"))
    stays = distinct_stays(kept.dropna(subset=["zip", "level", "month", "case"]))
    cells = stays.groupBy("zip", ((F.col("level") - 1) * 12 + F.col("month") - 1).alias("cell")).agg(F.count("*").alias("stays"), F.sum("case").alias("cases"))
    return cells.groupBy("zip").agg(
        F.sum("stays").alias("stays"), F.sum("cases").alias("cases"), F.collect_list(F.struct("cell", "stays", "cases")).alias("cells")
    )


def shared_design(groups: int) -> np.ndarray:
    """Covariates of every cell (group x calendar month): group but the first, then a sine and a cosine per group."""
    group = np.repeat(np.eye(groups), 12, axis=0)
    angle = np.tile(TWO_PI * np.arange(1, 13) / 12, groups)[:, None]
    return np.hstack([group[:, 1:], group * np.sin(angle), group * np.cos(angle)])


def zone_effects(stays: np.ndarray, cases: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """The effect of each zone that makes its expected cases equal to those seen, by Newton steps kept within a bracket."""
    wanted = cases.sum(1)
    share = np.log(wanted / (stays.sum(1) - wanted))
    low, high = share - offset.max(), share - offset.min()
    effect = (low + high) / 2
    for _ in range(200):
        p = 1 / (1 + np.exp(-(effect[:, None] + offset)))
        over = (stays * p).sum(1) - wanted
        low, high = np.where(over < 0, effect, low), np.where(over > 0, effect, high)
        new = effect - over / (stays * p * (1 - p)).sum(1)
        new = np.where((new >= low) & (new <= high), new, (low + high) / 2)
        moved, effect = np.abs(new - effect).max(initial=0), new
        if moved < 1e-12:
            break
    return effect


def _dense(cells: pd.Series, size: int) -> tuple[np.ndarray, np.ndarray]:
    stays, cases = np.zeros((len(cells), size)), np.zeros((len(cells), size))
    for i, held in enumerate(cells):
        for cell in held:
            stays[i, cell["cell"]], cases[i, cell["cell"]] = cell["stays"], cell["cases"]
    return stays, cases


def _parts(cells: pd.Series, x: np.ndarray, theta: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stays, cases, effect, chance of a case, information on the effect, and how the effect follows the shared parameters."""
    stays, cases = _dense(cells, len(x))
    effect = zone_effects(stays, cases, x @ theta)
    p = 1 / (1 + np.exp(-(effect[:, None] + x @ theta)))
    weight = stays * p * (1 - p)
    own = weight.sum(1)
    return stays, cases, effect, p, weight, own, (weight @ x) / own[:, None]


def _summed(zones: DataFrame, function, size: int) -> np.ndarray:
    """Sum over all zones of the arrays that ``function`` makes of a batch of them."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for batch in batches:
            if len(batch):
                total += function(batch)
        yield pd.DataFrame({"at": np.arange(size), "value": total})

    sums = zones.mapInPandas(run, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    return sums.toPandas().sort_values("at")["value"].to_numpy()


def fit_shared(zones: DataFrame, x: np.ndarray, most: int = 60) -> tuple[np.ndarray, np.ndarray] | None:
    """The shared parameters at the maximum of the likelihood and their information, or None without a unique finite maximum."""
    n = x.shape[1]

    def evaluate(theta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def part(batch: pd.DataFrame) -> np.ndarray:
            stays, cases, effect, p, weight, own, follows = _parts(batch["cells"], x, theta)
            eta = effect[:, None] + x @ theta
            value = (cases * eta - stays * np.logaddexp(0, eta)).sum()
            information = x.T @ (weight.sum(0)[:, None] * x) - (follows * own[:, None]).T @ follows
            return np.concatenate([[value], (cases - stays * p).sum(0) @ x, information.ravel()])

        sums = _summed(zones, part, 1 + n + n * n)
        return sums[0], sums[1 : n + 1], sums[n + 1 :].reshape(n, n)

    theta = np.zeros(n)
    value, slope, information = evaluate(theta)
    for _ in range(most):
        curve = np.linalg.eigvalsh(information)
        if curve[0] <= 1e-9 * max(curve[-1], 1e-300):
            return None
        step = np.linalg.solve(information, slope)
        if np.abs(step).max() < 1e-8:
            return theta, information
        found = evaluate(theta + step)
        while found[0] < value - 1e-9 * (1 + abs(value)):  # overshot
            step = step / 2
            found = evaluate(theta + step)
        theta, (value, slope, information) = theta + step, found
    return None


def zone_risk(records: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Odds of a case in every zone against the average zone, allowing for age group and time of year.

    Returns zip, stays, cases, ratio and se (of the ratio's logarithm). The average weighs
    zones by their stays. Zones with only cases or none stay out of the fit and have
    neither ratio nor se; nor has any zone if the fit has no unique finite maximum.
    """
    every = write_table(zone_cells(records, study), run_dir(records.sparkSession, "zones"))
    varied = every.where("cases > 0 and cases < stays")
    x = shared_design(len(study.groups))
    fitted = None if varied.isEmpty() else fit_shared(varied, x)
    if fitted is None:
        return every.select("zip", "stays", "cases", F.lit(None).cast("double").alias("ratio"), F.lit(None).cast("double").alias("se"))
    theta, covariance = fitted[0], np.linalg.inv(fitted[1])

    def averages(batch: pd.DataFrame) -> np.ndarray:
        stays, _, effect, _, _, own, follows = _parts(batch["cells"], x, theta)
        n = stays.sum(1)
        return np.array([n.sum(), n @ effect, (n * n / own).sum(), *(n @ follows)])

    total, effects, own_part, *follow = _summed(varied, averages, 3 + len(theta))
    mean, own_part, follow = effects / total, own_part / total**2, np.array(follow) / total

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = batch[["zip", "stays", "cases"]].assign(ratio=np.nan, se=np.nan)
            held = ((batch["cases"] > 0) & (batch["cases"] < batch["stays"])).to_numpy()
            if held.any():
                stays, _, effect, _, _, own, follows = _parts(batch["cells"][held], x, theta)
                # The effect's own error, that of the average, and what both share.
                apart = follows - follow
                variance = (1 - 2 * stays.sum(1) / total) / own + own_part + np.einsum("zi,ij,zj->z", apart, covariance, apart)
                out.loc[held, "ratio"], out.loc[held, "se"] = np.exp(effect - mean), np.sqrt(variance)
            yield out

    return every.mapInPandas(compare, "zip string, stays long, cases long, ratio double, se double")
