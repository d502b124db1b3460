"""Queries on the stored panels of many infections.

All queries on the fitted model take ``fits``, the result of ``fit_infections`` stored
earlier; without it they fit every infection themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epipanel.operators import contacts, infections, spread
from epipanel.sources import tables
from epipanel.study import DEFAULT_STUDY, Study


def _setting(spark: SparkSession, root: str, study: Study) -> spread.Setting:
    t = tables(spark, root)
    return infections.study_setting(t.acs_estimates, t.county_hops, contacts.contact_block_sum(t.contact_rates), study)


def _panels(spark: SparkSession, root: str, study: Study) -> DataFrame:
    return infections.dense_panels(tables(spark, root).infection_counts, study)


def fit_infections(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """The model of spread fitted to every infection, stored for the reports below."""
    return infections.fit_panels(_panels(spark, root, study), _setting(spark, root, study), study)


def spread_by_infection(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY, fits: DataFrame | None = None) -> DataFrame:
    """How far and how strongly each infection spreads between groups and counties."""
    return infections.spread_summary(fits or fit_infections(spark, root, study), _setting(spark, root, study), study)


def spread_coefficients_by_infection(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY, fits: DataFrame | None = None) -> DataFrame:
    """Every coefficient of each infection's model on its natural scale, with standard errors."""
    return infections.spread_coefficients(fits or fit_infections(spark, root, study), _setting(spark, root, study), study)


def monthly_sources_by_infection(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY, fits: DataFrame | None = None) -> DataFrame:
    """Fitted cases per month from the seasonal baseline, from the same unit and from other units."""
    return infections.monthly_sources(fits or fit_infections(spark, root, study), _setting(spark, root, study), study)


def who_infects_whom_by_infection(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY, fits: DataFrame | None = None) -> DataFrame:
    """Which age groups and counties cause the cases of which others."""
    return infections.sources_of_cases(fits or fit_infections(spark, root, study), _setting(spark, root, study), study)


def season_outlook_by_infection(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY, fits: DataFrame | None = None) -> DataFrame:
    """Forecast of the season after the stored panels, with its uncertainty."""
    return infections.season_outlook(fits or fit_infections(spark, root, study), _setting(spark, root, study), study)


def contact_power_by_infection(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY, fits: DataFrame | None = None) -> DataFrame:
    """The contact-matrix power that fits each infection best, and whether it beats the matrix itself."""
    return infections.contact_powers(fits or fit_infections(spark, root, study), _setting(spark, root, study), study)


def forecast_skill_by_infection(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Whether modelling spread forecasts the last season better than the seasonal baseline alone."""
    return infections.forecast_skill(_panels(spark, root, study), _setting(spark, root, study), study)


def local_outbreaks_by_infection(spark: SparkSession, root: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Each infection's strongest local outbreak in every season."""
    return infections.local_outbreaks(_panels(spark, root, study), tables(spark, root).county_hops, study)
