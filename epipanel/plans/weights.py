"""Queries on contact structure, county geometry, spatial and transmission weights,
and the endemic-epidemic model at given parameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.operators import contacts, design, panel, population, scoring, spatial, transmission
from epipanel.session import reliable_checkpoint, run_dir, write_table
from epipanel.sources import tables
from epipanel.study import DEFAULT_STUDY, Study


def _block(spark: SparkSession, root: str) -> DataFrame:
    return contacts.contact_block_sum(tables(spark, root).contact_rates)


def _weights_parts(spark: SparkSession, root: str, study: Study, rho: float = 2.0, maxlag: int = 5):
    t = tables(spark, root)
    kernel = transmission.normalise_kernel(transmission.distance_kernel(t.county_hops, study.counties, rho, maxlag))
    mix = transmission.normalise_mixing(_block(spark, root), "share")
    return kernel, mix


def _panel(spark: SparkSession, root: str, study: Study, stored: DataFrame | None) -> DataFrame:
    """The stored panel if given, else one built and checkpointed: model queries read
    it several times, and the records behind it are the only large input."""
    if stored is not None:
        return stored
    t = tables(spark, root)
    p = panel.county_age_panel(t.case_records, t.zone_county_xwalk, t.zip_lookup, t.acs_estimates, study)
    return reliable_checkpoint(p)


# Contacts ------------------------------------------------------------------


def contact_block_sum(spark: SparkSession, root: str) -> DataFrame:
    """The 18-band contact matrix collapsed to the four groups and row-normalised."""
    return _block(spark, root)


def mixing_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Observed, no-mixing and homogeneous group-to-group weights."""
    return contacts.mixing_scenarios(_block(spark, root))


def contact_power(spark: SparkSession, root: str, kappas: Sequence[float] = (0.0, 0.5, 1.0, 2.0)) -> DataFrame:
    """The row-normalised group contact matrix raised to real powers."""
    return contacts.contact_power(_block(spark, root), kappas)


# Geometry and spatial weights ----------------------------------------------


def county_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Planar area-weighted centroid and area of each county shape."""
    return spatial.county_centroids(tables(spark, root).county_shapes)


def haversine_pairs(spark: SparkSession, root: str, max_m: float | None = None) -> DataFrame:
    """Great-circle distance between the centroids of every ordered pair of counties."""
    return spatial.haversine_pairs(spatial.county_centroids(tables(spark, root).county_shapes), max_m)


def inverse_distance_weights(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Reciprocal centroid distance between the study counties."""
    pairs = spatial.within(haversine_pairs(spark, root), study.counties)
    return spatial.inverse_distance_weights(pairs)


def power_law_weights(
    spark: SparkSession, root: str, rho: float = 2.0, maxlag: int = 5, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Power-law decay of weight with adjacency order between the study counties."""
    return spatial.power_law_weights(tables(spark, root).county_hops, study.counties, rho, maxlag)


def per_hop_weights(
    spark: SparkSession, root: str, maxlag: int = 2, omega: dict[int, float] | None = None, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """One free weight per adjacency order up to ``maxlag``."""
    return spatial.per_hop_weights(tables(spark, root).county_hops, study.counties, maxlag, omega)


def grouped_power_law(
    spark: SparkSession, root: str, rho: dict[str, float] | None = None, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Power-law unit weights with one decay exponent per class of source group."""
    return spatial.grouped_power_law(tables(spark, root).county_hops, study.counties, study.groups, rho=rho)


def expand_unit_neighbours(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """County adjacency order repeated for every pair of groups."""
    return spatial.expand_unit_neighbours(tables(spark, root).county_hops, study.counties, study.groups)


# Transmission --------------------------------------------------------------


def build_transmission_weights(
    spark: SparkSession, root: str, rho: float = 2.0, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Normalised spread weight between every ordered pair of units, written and read back."""
    kernel, mix = _weights_parts(spark, root, study, rho)
    w = transmission.unit_weights(kernel, mix, study.groups)
    return write_table(w, f"{run_dir(spark, 'transmission_weights')}/weights")


def epidemic_pressure(
    spark: SparkSession, root: str, rho: float = 2.0, study: Study = DEFAULT_STUDY, stored: DataFrame | None = None
) -> DataFrame:
    """Weighted sum of last month's counts arriving at each unit, within and between."""
    kernel, mix = _weights_parts(spark, root, study, rho)
    return transmission.epidemic_pressure(_panel(spark, root, study, stored), kernel, mix)


def _fixed_components(spark: SparkSession, root: str, study: Study, params: scoring.LinearParams, rho: float, stored: DataFrame | None):
    t = tables(spark, root)
    p = _panel(spark, root, study, stored)
    kernel, mix = _weights_parts(spark, root, study, rho)
    pressure = transmission.epidemic_pressure(p, kernel, mix)
    units = params.unit_table(population.share_of_total(t.acs_estimates, study))
    return scoring.components(p, pressure, units)


def model_loglik_fixed(
    spark: SparkSession,
    root: str,
    params: scoring.LinearParams = scoring.LinearParams(),
    k: int = 38,
    rho: float = 2.0,
    study: Study = DEFAULT_STUDY,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Negative-binomial log-likelihood, parameter count and AIC at given parameters."""
    ll = scoring.negbin_loglik(_fixed_components(spark, root, study, params, rho, stored))
    return ll.select("loglik", F.lit(k).cast("int").alias("k"), (-2.0 * F.col("loglik") + 2.0 * k).alias("aic"))


def fitted_components(
    spark: SparkSession,
    root: str,
    params: scoring.LinearParams = scoring.LinearParams(),
    rho: float = 2.0,
    study: Study = DEFAULT_STUDY,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Endemic, within-unit and between-unit parts of the mean per month at three grains."""
    return scoring.components_by_grain(_fixed_components(spark, root, study, params, rho, stored))


def dominant_eigenvalue(
    spark: SparkSession,
    root: str,
    params: scoring.LinearParams = scoring.LinearParams(),
    rho: float = 2.0,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Spectral radius of the epidemic transmission matrix at given parameters."""
    t = tables(spark, root)
    kernel, mix = _weights_parts(spark, root, study, rho)
    units = params.unit_table(population.share_of_total(t.acs_estimates, study))
    phi = units.select("county", "age_group", F.exp("log_phi").alias("phi"))
    value = transmission.spectral_radius(phi, kernel, mix, study.groups)
    return spark.range(1).select(F.lit(value).alias("max_ev"), (F.lit(value) < 1).alias("below_one"))


# Design --------------------------------------------------------------------


def indicator_design(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Intercept, group and county indicators and log population share per unit."""
    shares = population.share_of_total(tables(spark, root).acs_estimates, study)
    return design.indicator_design(shares, study.counties, study.groups)


def seasonal_design(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Group-specific annual sine and cosine terms for every month and unit."""
    cells = panel.unit_grid(spark, study).join(
        population.share_of_total(tables(spark, root).acs_estimates, study).select("county", "age_group"),
        ["county", "age_group"],
        "left_semi",
    )
    return design.seasonal_design(cells)


def harmonic_score(
    spark: SparkSession,
    root: str,
    params: dict[str, tuple[float, float, float]] | None = None,
    use_fraction: bool = False,
    study: Study = DEFAULT_STUDY,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Poisson log-likelihood of the harmonic model per group series at given parameters.

    ``params`` maps a group to (beta0, beta1, trans); groups default to (-10, 0, 0).
    """
    t = tables(spark, root)
    params = params or {}
    rows = [(g, *params.get(g, (-10.0, 0.0, 0.0))) for g in study.groups]
    par = spark.createDataFrame(rows, "age_group string, beta0 double, beta1 double, trans double")
    series = panel.area_age_series(_panel(spark, root, study, stored), t.reporting_rates, study)
    return scoring.harmonic_score(series, par, use_fraction)
