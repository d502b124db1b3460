"""Curves read off fitted endemic-epidemic models: endemic seasonality and spatial decay.

Both start from a small table of fitted coefficients (one row per group or per
kernel class) and expand it over months or adjacency orders with column maths,
so the curves and their delta-method bands come out of one Spark projection.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.mathx import TWO_PI
from epipanel.operators.endemic import FitResult

# Two-sided 95% normal quantile.
Z95 = 1.959963984540054


def seasonal_coefficients(spark: SparkSession, res: FitResult, groups: Sequence[str]) -> DataFrame:
    """Per group: the sine and cosine coefficients of the endemic part and their covariance."""
    rows = []
    for g in groups:
        i, j = res.terms.index(f"sin:{g}"), res.terms.index(f"cos:{g}")
        c = res.cov
        rows.append(
            (res.spec.name, g, float(res.estimate[i]), float(res.estimate[j]), float(c[i, i]), float(c[j, j]), float(c[i, j]))
        )
    schema = "model string, age_group string, gamma double, delta double, var_gamma double, var_delta double, cov_gd double"
    return spark.createDataFrame(rows, schema)


def seasonal_curve(coefs: DataFrame, start_month: int, z: float = Z95) -> DataFrame:
    """Monthly endemic multiplier exp(gamma sin(2 pi t/12) + delta cos(2 pi t/12)) per group.

    ``t`` runs over one period, 0..11, with t = 0 the first month of the panel
    (``start_month`` of the calendar). The band is exp(eta +- z se(eta)) with
    se(eta)^2 = s^2 var(gamma) + c^2 var(delta) + 2 s c cov(gamma, delta).
    """
    c = coefs.select("*", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("t"))
    s = F.sin(F.lit(TWO_PI) * F.col("t") / 12.0)
    co = F.cos(F.lit(TWO_PI) * F.col("t") / 12.0)
    eta = F.col("gamma") * s + F.col("delta") * co
    v = s * s * F.col("var_gamma") + co * co * F.col("var_delta") + 2.0 * s * co * F.col("cov_gd")
    se = F.sqrt(F.greatest(v, F.lit(0.0)))
    month = (F.pmod(F.col("t") + F.lit(start_month - 1), F.lit(12)) + 1).cast("int")
    return c.select(
        "model",
        "age_group",
        F.col("t").cast("int").alias("t"),
        month.alias("calendar_month"),
        F.exp(eta).alias("multiplier"),
        F.exp(eta - z * se).alias("lower"),
        F.exp(eta + z * se).alias("upper"),
    )


def kernel_coefficients(spark: SparkSession, res: FitResult) -> DataFrame:
    """The fitted spatial kernel of one model, one row per class of source group.

    Power-law rows carry rho and se(log rho); per-hop rows carry the free log
    weights omega_2..omega_maxlag and their standard errors.
    """
    spec = res.spec
    se = res.se()
    rows = []
    if spec.kernel in ("powerlaw", "grouped"):
        for i, t in enumerate(res.terms):
            if t.startswith("log_rho"):
                cls = t.split(":", 1)[1] if ":" in t else "all"
                s = float(se[i])
                rows.append((spec.name, spec.kernel, cls, spec.maxlag, float(np.exp(res.estimate[i])), None if np.isnan(s) else s, [], []))
    else:
        idx = [res.terms.index(f"omega:{k}") for k in range(2, spec.maxlag + 1)]
        om = [float(res.estimate[i]) for i in idx]
        oms = [None if np.isnan(se[i]) else float(se[i]) for i in idx]
        rows.append((spec.name, spec.kernel, "all", spec.maxlag, None, None, om, oms))
    schema = (
        "model string, kernel string, cls string, maxlag int, rho double, se_log_rho double, "
        "omega array<double>, se_omega array<double>"
    )
    return spark.createDataFrame(rows, schema)


def decay_curve(kernels: DataFrame, max_order: int = 5, z: float = Z95) -> DataFrame:
    """Spatial weight against adjacency order o = hops + 1 (1..``max_order``) per model and class.

    Power law: o^-rho up to maxlag, with se = w rho log(o) se(log rho). Per hop:
    1 at order 1, exp(omega_o) up to maxlag, with se = w se(omega_o). Zero past maxlag.
    Bands are on the log scale; order 1 and zero weights have none.
    """
    k = kernels.select("*", F.explode(F.sequence(F.lit(1), F.lit(max_order))).alias("order"))
    o = F.col("order").cast("double")
    inside = F.col("order") <= F.col("maxlag")
    is_pl = F.col("kernel").isin("powerlaw", "grouped")
    om = F.element_at("omega", F.col("order") - 1)
    om_se = F.element_at("se_omega", F.col("order") - 1)
    log_w = (
        F.when(F.col("order") == 1, F.lit(0.0))
        .when(~inside, F.lit(None).cast("double"))
        .when(is_pl, -F.col("rho") * F.log(o))
        .otherwise(om)
    )
    se_log_w = (
        F.when((F.col("order") == 1) | ~inside, F.lit(None).cast("double"))
        .when(is_pl, F.col("rho") * F.log(o) * F.col("se_log_rho"))
        .otherwise(om_se)
    )
    weight = F.when(~inside, F.lit(0.0)).otherwise(F.exp(log_w))
    return k.select(
        "model",
        "kernel",
        "cls",
        F.col("order").cast("int").alias("order"),
        (F.col("order") - 1).cast("int").alias("hops"),
        weight.alias("weight"),
        F.exp(log_w - z * se_log_w).alias("lower"),
        F.exp(log_w + z * se_log_w).alias("upper"),
    )
