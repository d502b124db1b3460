"""Scoring the endemic-epidemic and harmonic models at given parameters.

Parameters arrive as a per-unit table, so fixed parameters, fitted estimates
and the parameter grid of a profile all score through the same plan:

    log nu(u, t) = alpha_u + gamma_u sin(2 pi t / 12) + delta_u cos(2 pi t / 12)
    mu(u, t)     = e_u nu(u, t) + phi_u * pressure(u, t)
    Y ~ NegBin(mean mu, variance mu (1 + psi_u mu))
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.functions.mathx import annual_cos, annual_sin, logistic_phase, negbin_logpmf, phase_to_month, poisson_logpmf


@dataclass(frozen=True)
class LinearParams:
    """Unit parameters as linear functions of zero-based group g, county r and log e.

    Defaults are the fixed parameters used to check scoring:
    log nu = 2.5 - 0.1 g + 0.02 r + (0.3 + 0.2 g) sin - 1.2 cos;
    log phi = -0.5 - 0.1 g + 0.02 r + 0.2 log e; psi = 0.1 (g + 1).
    """

    alpha0: float = 2.5
    alpha_g: float = -0.1
    alpha_r: float = 0.02
    gamma0: float = 0.3
    gamma_g: float = 0.2
    delta0: float = -1.2
    delta_g: float = 0.0
    phi0: float = -0.5
    phi_g: float = -0.1
    phi_r: float = 0.02
    phi_log_e: float = 0.2
    psi_step: float = 0.1

    def unit_table(self, shares: DataFrame) -> DataFrame:
        """Per-unit parameters from a share table with county, age_group, g, r, e, log_e."""
        g, r = F.col("g"), F.col("r")
        return shares.select(
            "county",
            "age_group",
            "e",
            (self.alpha0 + self.alpha_g * g + self.alpha_r * r).alias("alpha"),
            (self.gamma0 + self.gamma_g * g).alias("gamma"),
            (self.delta0 + self.delta_g * g).alias("delta"),
            (self.phi0 + self.phi_g * g + self.phi_r * r + self.phi_log_e * F.col("log_e")).alias("log_phi"),
            (self.psi_step * (g + 1)).alias("psi"),
        )


def components(panel: DataFrame, pressure: DataFrame, units: DataFrame) -> DataFrame:
    """Per cell from the second month: observed n, endemic, within, between and mu.

    ``units`` has county, age_group, e, alpha, gamma, delta, log_phi, psi.
    """
    t = F.col("epoch") - 1
    cells = panel.select("period", "epoch", "county", "age_group", "n").join(
        pressure, ["period", "county", "age_group"], "inner"
    )
    j = cells.join(F.broadcast(units), ["county", "age_group"], "inner")
    log_nu = F.col("alpha") + F.col("gamma") * annual_sin(t) + F.col("delta") * annual_cos(t)
    phi = F.exp("log_phi")
    out = j.select(
        "period",
        "epoch",
        "county",
        "age_group",
        "n",
        "psi",
        (F.col("e") * F.exp(log_nu)).alias("endemic"),
        (phi * F.col("within")).alias("within"),
        (phi * F.col("between")).alias("between"),
    )
    return out.withColumn("mu", F.col("endemic") + F.col("within") + F.col("between"))


def negbin_loglik(comp: DataFrame) -> DataFrame:
    """One row: the summed negative-binomial log-likelihood of the cells."""
    return comp.agg(F.sum(negbin_logpmf("n", F.col("mu"), F.col("psi"))).alias("loglik"))


def components_by_grain(comp: DataFrame) -> DataFrame:
    """Sums of endemic, within, between and observed per period at grains all, group, county."""
    sums = [
        F.sum("endemic").alias("endemic"),
        F.sum("within").alias("within"),
        F.sum("between").alias("between"),
        F.sum("n").cast("long").alias("observed"),
    ]
    all_ = comp.groupBy("period").agg(*sums).select(
        "period", F.lit("all").alias("grain"), F.lit(None).cast("string").alias("key"), "endemic", "within", "between", "observed"
    )
    grp = comp.groupBy("period", F.col("age_group").alias("key")).agg(*sums).select(
        "period", F.lit("group").alias("grain"), "key", "endemic", "within", "between", "observed"
    )
    cty = comp.groupBy("period", F.col("county").alias("key")).agg(*sums).select(
        "period", F.lit("county").alias("grain"), "key", "endemic", "within", "between", "observed"
    )
    return all_.unionByName(grp).unionByName(cty)


def harmonic_score(series: DataFrame, params: DataFrame, use_fraction: bool = False) -> DataFrame:
    """Poisson log-likelihood, expected total and peak month per series at given parameters.

    ``series`` has age_group, epoch, n, population, fraction; ``params`` has
    age_group, beta0, beta1, trans. log lambda_j = log pop + beta0 +
    exp(beta1) cos(2 pi j / 12 - phase) [- log fraction], phase = 2 pi logistic(trans).
    """
    j = series.join(F.broadcast(params), "age_group", "inner")
    phase = logistic_phase("trans")
    log_lambda = F.log("population") + F.col("beta0") + F.exp("beta1") * F.cos(
        F.lit(2 * 3.141592653589793) * F.col("epoch") / 12.0 - phase
    )
    if use_fraction:
        log_lambda = log_lambda - F.log("fraction")
    scored = j.select("age_group", "n", log_lambda.alias("ll"), phase.alias("phase"))
    return scored.groupBy("age_group").agg(
        F.sum(poisson_logpmf("n", F.col("ll"))).alias("loglik"),
        F.sum(F.exp("ll")).alias("expected"),
        F.first(phase_to_month(F.col("phase"))).alias("peak_month"),
    )
