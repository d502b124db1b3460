"""Annual harmonic Poisson model per series: point estimates and posterior draws.

    log E[y_j] = log p + b0 + a cos(2 pi j / 12) + b sin(2 pi j / 12),  j = epoch

A series is one row of months, at most as long as the calendar, and a task fits
all series of its rows by Newton's method, so a fit takes one shuffle of the counts.
Amplitude is hypot(a, b) and the phase atan2(b, a) mod 2 pi.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.functions import special
from epipanel.functions.mathx import TWO_PI


def _fit_series(j: np.ndarray, y: np.ndarray, p: np.ndarray, most: int = 50) -> tuple[float, float, float, float, bool]:
    """b0, amplitude, peak month and log-likelihood of one series, and whether Newton's method has settled."""
    x = np.column_stack([np.ones_like(j), np.cos(TWO_PI * j / 12), np.sin(TWO_PI * j / 12)])
    seen = p > 0
    x, y, offset = x[seen], y[seen], np.log(p[seen])
    beta, settled = np.array([np.log(y.sum() / p[seen].sum()), 0.0, 0.0]), False

    def loglik(b: np.ndarray) -> float:
        eta = offset + x @ b
        return float((y * eta - np.exp(eta)).sum())

    value = loglik(beta)
    for _ in range(most):
        mu = np.exp(offset + x @ beta)
        step = np.linalg.lstsq(x.T @ (mu[:, None] * x), x.T @ (y - mu), rcond=None)[0]
        new = loglik(beta + step)
        while new < value - 1e-9 * (1 + abs(value)):  # overshot
            step = step / 2
            new = loglik(beta + step)
        beta, value = beta + step, new
        if np.abs(step).max() < 1e-9:
            settled = True
            break
    phase = math.atan2(beta[2], beta[1]) % TWO_PI
    return float(beta[0]), math.hypot(beta[1], beta[2]), phase * 12 / TWO_PI, value - float(special.lgamma(y + 1).sum()), settled


def fit_harmonic(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Poisson maximum likelihood per series.

    ``series`` has ``keys``, epoch, n, population. Returns ``keys``, b0,
    amplitude, peak_month, loglik, converged. Series without cases or with zero
    population return nulls and converged false.
    """
    keys = list(keys)
    months = F.collect_list(F.struct(F.col("epoch").cast("double"), F.col("n").cast("double"), F.col("population").cast("double")))
    columns = ["b0", "amplitude", "peak_month", "loglik", "converged"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = []
            for held in batch.pop("months"):
                j, y, p = np.array([list(m.values()) for m in held]).T
                fits.append(_fit_series(j, y, p) if (y * (p > 0)).sum() > 0 else (None, None, None, None, False))
            yield batch.assign(**dict(zip(columns, zip(*fits), strict=True))) if fits else pd.DataFrame(columns=[*keys, *columns])

    kinds = "".join(f"`{k}` {series.schema[k].dataType.simpleString()}, " for k in keys)
    return series.groupBy(*keys).agg(months.alias("months")).mapInPandas(run, f"{kinds}b0 double, amplitude double, peak_month double, loglik double, converged boolean")


# Posterior sampling ---------------------------------------------------------------

# Prior presets: the level, amplitude and phase priors (normal sd) and how the
# per-cell random effect's gamma(0.01, 0.01) variable is read.
PRIORS = {
    "jags": {"sd_b0": 10.0, "sd_b1": 10.0, "sd_trans": 10.0, "tau_is": "precision"},
    "stan": {"sd_b0": 5.0, "sd_b1": 10.0, "sd_trans": 10.0, "tau_is": "sd"},
}


def _log_post(theta, y, logp, j, offset, prior, phi, tau):
    b0, b1, tr = theta
    phase = TWO_PI / (1.0 + math.exp(-tr))
    eta = logp + b0 + math.exp(b1) * np.cos(TWO_PI * j / 12.0 - phase) + offset + phi
    lp = float(np.sum(y * eta - np.exp(eta)))
    lp -= 0.5 * (b0 / prior["sd_b0"]) ** 2 + 0.5 * (b1 / prior["sd_b1"]) ** 2 + 0.5 * (tr / prior["sd_trans"]) ** 2
    return lp


def _start_point(y: np.ndarray, j: np.ndarray, offset: np.ndarray, steps: int = 25) -> np.ndarray:
    """(beta0, beta1, trans) at the Poisson fit of log mu = offset + b0 + a cos + b sin,
    found by iteratively reweighted least squares; chains start near it."""
    X = np.column_stack([np.ones_like(j), np.cos(TWO_PI * j / 12.0), np.sin(TWO_PI * j / 12.0)])
    beta = np.array([math.log(max(y.mean(), 0.5)) - float(np.mean(offset)), 0.0, 0.0])
    for _ in range(steps):
        mu = np.exp(np.clip(offset + X @ beta, -700, 700))
        info = X.T @ (mu[:, None] * X) + 1e-9 * np.eye(3)
        delta = np.linalg.solve(info, X.T @ (y - mu))
        beta = beta + np.clip(delta, -5.0, 5.0)
        if np.max(np.abs(delta)) < 1e-10:
            break
    amp = max(math.hypot(beta[1], beta[2]), 1e-3)
    share = min(max((math.atan2(beta[2], beta[1]) % TWO_PI) / TWO_PI, 1e-6), 1 - 1e-6)
    return np.array([beta[0], math.log(amp), math.log(share / (1 - share))])


def sample_series(
    pdf: pd.DataFrame, iters: int, warmup: int, thin: int, seed: int, model: str, use_fraction: bool
) -> pd.DataFrame:
    """Metropolis-within-Gibbs draws for one (series, chain): beta0, beta1, trans, tau and
    the random effect phi of every epoch.

    Random effects phi_j are updated one at a time by random-walk steps, the
    regression terms jointly by an adaptive random walk during warm-up. A shift
    move trades a constant between beta0 and all phi_j, which leaves the
    likelihood unchanged and removes their confounding.
    """
    prior = PRIORS[model]
    pdf = pdf.sort_values("epoch")
    key = pdf[["county", "age_group"]].iloc[0].tolist()
    chain = int(pdf["chain"].iloc[0])
    rng = np.random.default_rng([seed, zlib.crc32("|".join(map(str, key)).encode()), chain])
    y = pdf["n"].to_numpy(float)
    j = pdf["epoch"].to_numpy(float)
    logp = np.log(np.maximum(pdf["population"].to_numpy(float), 1.0))
    offset = -np.log(pdf["fraction"].to_numpy(float)) if use_fraction else np.zeros_like(y)
    theta = _start_point(y, j, logp + offset) + rng.normal(0, 0.1, 3)
    phi = np.zeros_like(y)
    tau = 1.0
    step = np.array([0.05, 0.1, 0.2])
    cur = _log_post(theta, y, logp, j, offset, prior, phi, tau)
    out = []
    accepted = 0
    for it in range(1, iters + 1):
        prop = theta + rng.normal(0, step)
        new = _log_post(prop, y, logp, j, offset, prior, phi, tau)
        if math.log(rng.random()) < new - cur:
            theta, cur = prop, new
            accepted += 1
        # Random effects, each given the others: phi_j ~ N(0, 1/prec).
        prec = tau if prior["tau_is"] == "precision" else 1.0 / (tau * tau)
        b0, b1, tr = theta
        base = logp + b0 + math.exp(b1) * np.cos(TWO_PI * j / 12.0 - TWO_PI / (1.0 + math.exp(-tr))) + offset
        prop_phi = phi + rng.normal(0, 0.3, len(phi))
        def lp_phi(ph):
            eta = base + ph
            return y * eta - np.exp(eta) - 0.5 * prec * ph * ph
        acc = np.log(rng.random(len(phi))) < lp_phi(prop_phi) - lp_phi(phi)
        phi = np.where(acc, prop_phi, phi)
        # Shift move: beta0 + c and phi - c give the same means; only the priors change.
        c = rng.normal(0, 0.1)
        d_lp = -0.5 * ((theta[0] + c) ** 2 - theta[0] ** 2) / prior["sd_b0"] ** 2 - 0.5 * prec * float(np.sum((phi - c) ** 2 - phi * phi))
        if math.log(rng.random()) < d_lp:
            theta = theta + np.array([c, 0.0, 0.0])
            phi = phi - c
        # tau | phi: conjugate for a precision, random walk on log sd otherwise.
        if prior["tau_is"] == "precision":
            tau = rng.gamma(0.01 + len(phi) / 2.0, 1.0 / (0.01 + 0.5 * float(phi @ phi)))
        else:
            lt = math.log(tau)
            cand = lt + rng.normal(0, 0.2)
            def lp_tau(l):
                t = math.exp(l)
                return (0.01 - 1) * l - 0.01 * t - len(phi) * l - 0.5 * float(phi @ phi) / (t * t) + l
            if math.log(rng.random()) < lp_tau(cand) - lp_tau(lt):
                tau = math.exp(cand)
        cur = _log_post(theta, y, logp, j, offset, prior, phi, tau)
        if it <= warmup and it % 50 == 0:
            rate = accepted / 50.0
            step = step * (1.2 if rate > 0.3 else 0.8)
            accepted = 0
        if it > warmup and (it - warmup) % thin == 0:
            out.append((it, np.concatenate([theta, [tau], phi])))
    names = ["beta0", "beta1", "trans", "tau", *(f"phi[{int(e)}]" for e in j)]
    return pd.DataFrame({
        "county": key[0],
        "age_group": key[1],
        "chain": chain,
        "iter": np.repeat([it for it, _ in out], len(names)).astype(int),
        "param": names * len(out),
        "value": np.concatenate([v for _, v in out]) if out else np.zeros(0),
    })


def sample_posterior(
    series: DataFrame,
    chains: int = 4,
    iters: int = 2000,
    warmup: int = 1000,
    thin: int = 5,
    seed: int = 1,
    model: str = "jags",
    use_fraction: bool = False,
) -> DataFrame:
    """Posterior draws per (series, chain), one task each, seeded from (seed, series, chain).

    ``series`` has county, age_group, epoch, n, population, fraction. A series
    is one unit's monthly counts, so a task holds T rows whatever the data size.
    """
    rep = series.select("county", "age_group", "epoch", "n", "population", F.coalesce("fraction", F.lit(1.0)).alias("fraction"))
    rep = rep.withColumn("chain", F.explode(F.sequence(F.lit(1), F.lit(chains))))

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        return sample_series(pdf, iters, warmup, thin, seed, model, use_fraction)

    schema = "county string, age_group string, chain int, iter int, param string, value double"
    return rep.groupBy("county", "age_group", "chain").applyInPandas(fn, schema).withColumn("model", F.lit(model))
