"""Queries on posterior draws: pooling, summaries, peak timing, convergence and plots' numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from epipanel.operators import draws as D
from epipanel.operators import reshape
from epipanel.sources import tables
from epipanel.study import GROUPS


def _draws(spark: SparkSession, root: str) -> DataFrame:
    return tables(spark, root).posterior_draws


def pool_draws(
    spark: SparkSession, root: str, burn: int | None = None, thin: int = 10, params: Sequence[str] | None = ("trans",)
) -> DataFrame:
    """Draws after warm-up and thinning for the chosen parameters, chains pooled."""
    return D.pool_draws(_draws(spark, root), burn, thin, params)


def posterior_summary(spark: SparkSession, root: str, burn: int | None = None, thin: int = 10) -> DataFrame:
    """Mean, variance, sd and quantiles of every parameter's pooled draws."""
    return D.posterior_summary(D.pool_draws(_draws(spark, root), burn, thin, None))


def peak_timing(spark: SparkSession, root: str, burn: int | None = None, thin: int = 10) -> DataFrame:
    """Peak-month distribution per age group from the phase draws."""
    return D.peak_timing(D.pool_draws(_draws(spark, root), burn, thin, ("trans",)))


def gelman_rubin(spark: SparkSession, root: str, later_half: bool = True) -> DataFrame:
    """Potential scale reduction factor per parameter across chains."""
    return D.gelman_rubin(_draws(spark, root), later_half)


def running_gelman_rubin(spark: SparkSession, root: str, count: int = 50) -> DataFrame:
    """Scale reduction at a growing series of iteration cut-offs."""
    return D.running_gelman_rubin(_draws(spark, root), count)


def effective_sample_size(spark: SparkSession, root: str, warmup: float = 0.5) -> DataFrame:
    """Effective sample size, Monte Carlo error and split scale reduction per parameter."""
    return D.effective_sample_size(_draws(spark, root), warmup)


def _peaks(spark: SparkSession, root: str, burn: int | None, thin: int) -> DataFrame:
    return D.peaks(D.pool_draws(_draws(spark, root), burn, thin, ("trans",)))


def draw_histogram(spark: SparkSession, root: str, width: float = 0.01, burn: int | None = None, thin: int = 10) -> DataFrame:
    """Histogram counts of peak-month draws per group with bins centred on multiples of ``width``."""
    return D.draw_histogram(_peaks(spark, root, burn, thin), width)


def draw_boxplot(spark: SparkSession, root: str, burn: int | None = None, thin: int = 10) -> DataFrame:
    """Box-plot statistics of peak-month draws per group."""
    return D.draw_boxplot(_peaks(spark, root, burn, thin))


def draw_density(spark: SparkSession, root: str, burn: int | None = None, thin: int = 10) -> DataFrame:
    """Gaussian kernel density of peak-month draws per group on a 512-point grid."""
    return D.draw_density(_peaks(spark, root, burn, thin))


def draws_wide(
    spark: SparkSession, root: str, param: str = "trans", burn: int | None = None, thin: int = 10, groups: Sequence[str] = GROUPS
) -> DataFrame:
    """One row per draw with one column per series of a parameter."""
    pooled = D.pool_draws(_draws(spark, root), burn, thin, (param,))
    return reshape.draws_wide(pooled, param, groups)


def draws_long(spark: SparkSession, root: str) -> DataFrame:
    """Wide output of all sampler runs as long rows of peak months per age group."""
    return D.runs_long(tables(spark, root).sampler_runs)


def sampler_report(spark: SparkSession, root: str) -> DataFrame:
    """Convergence and peak month per sampler run and age group."""
    return D.run_report(tables(spark, root).sampler_runs)
