"""Analytics on long tables of Markov chain draws (model, series, param, chain, iter, value).

Chain statistics are algebraic aggregates (count, mean, variance, covariance)
with map-side partial aggregation, so a long chain is never gathered into one
task. Iteration numbers may start anywhere and have gaps, as thinned draws do:
diagnostics count the draws of a chain in their order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from epipanel.functions import special
from epipanel.functions.cases import level_of
from epipanel.functions.mathx import TWO_PI
from epipanel.operators.quantiles import grouped_quantiles
from epipanel.session import BROADCAST_MAX_ROWS, checked_broadcast, run_dir, write_table
from epipanel.study import GROUPS

KEY = ["model", "series", "param"]


def _keyed(df: DataFrame, rows: int) -> DataFrame:
    """A per-key summary of at most ``rows`` rows, broadcast only under the bound;
    a model with very many parameters falls back to a shuffle join."""
    return F.broadcast(df) if rows <= BROADCAST_MAX_ROWS else df


def _counted(df: DataFrame) -> tuple[DataFrame, int]:
    """``df`` cached, with its row count (one job)."""
    df = df.persist()
    return df, df.count()


SUMMARY_PROBS = (0.025, 0.25, 0.5, 0.75, 0.975)
SUMMARY_NAMES = ("q025", "q25", "q50", "q75", "q975")


def default_burn(draws: DataFrame) -> int:
    """Warm-up to drop unless told otherwise: 1,000 iterations, or a sixth of the longest run if that is less."""
    longest = draws.agg(F.max("iter")).first()[0]
    return min(1000, (longest or 0) // 6)


def pool_draws(draws: DataFrame, burn: int | None = None, thin: int = 10, params: Sequence[str] | None = ("trans",)) -> DataFrame:
    """Drop warm-up (iter <= burn), keep every ``thin``-th draw, select parameters.

    ``burn=None`` takes the warm-up from the table by ``default_burn``;
    ``params=None`` keeps every parameter.
    """
    burn = default_burn(draws) if burn is None else burn
    cond = (F.col("iter") > burn) & (((F.col("iter") - burn) % thin) == 0)
    if params is not None:
        cond = cond & F.col("param").isin(list(params))
    return draws.where(cond).select("model", "series", "param", "chain", "iter", "value")


def posterior_summary(pooled: DataFrame) -> DataFrame:
    """n, mean, variance, sd and five quantiles per (model, series, param)."""
    moments = pooled.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.var_samp("value").alias("var"),
        F.stddev_samp("value").alias("sd"),
    )
    q = grouped_quantiles(pooled, KEY, "value", SUMMARY_PROBS, names=SUMMARY_NAMES)
    return moments.join(q, KEY).select(*KEY, "n", "mean", "var", "sd", *SUMMARY_NAMES)


def peak_month(value: str = "value") -> F.Column:
    """Peak month in (0, 12) from the phase on the logit scale; finite for any value."""
    return F.lit(12.0) / (1.0 + F.exp(-F.col(value)))


def peaks(pooled: DataFrame) -> DataFrame:
    """Pooled 'trans' draws as peak months: model, series, chain, iter, peak."""
    return pooled.where(F.col("param") == "trans").select("model", "series", "chain", "iter", peak_month().alias("peak"))


def peak_timing(pooled: DataFrame, groups: Sequence[str] = GROUPS) -> DataFrame:
    """Peak-month distribution per (model, series): mean, circular mean and quantiles."""
    pk = peaks(pooled)
    ang = F.lit(TWO_PI) * F.col("peak") / 12.0
    m = pk.groupBy("model", "series").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("peak").alias("mean_peak"),
        F.avg(F.sin(ang)).alias("_s"),
        F.avg(F.cos(ang)).alias("_c"),
    )
    circ = F.pmod(F.lit(12.0 / TWO_PI) * F.atan2(F.col("_s"), F.col("_c")), F.lit(12.0))
    q = grouped_quantiles(pk, ["model", "series"], "peak", (0.025, 0.5, 0.975), names=("q025", "q50", "q975"))
    return m.join(q, ["model", "series"]).select(
        "model",
        "series",
        level_of("series", groups).alias("level"),
        "n",
        "mean_peak",
        circ.alias("circ_peak"),
        "q025",
        "q50",
        "q975",
    )


def _psrf(chain_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Potential scale reduction from per-chain n, mean and variance (Gelman-Rubin with
    the Brooks-Gelman degrees-of-freedom correction)."""
    keys = list(keys)
    cs = chain_stats.withColumn("xbar2", F.col("xbar") * F.col("xbar"))
    agg = cs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("m"),
        F.min("cnt").alias("n"),
        F.avg("s2").alias("W"),
        F.var_samp("xbar").alias("var_xbar"),
        F.var_samp("s2").alias("var_s2"),
        F.covar_samp("s2", "xbar2").alias("cov_s2_x2"),
        F.covar_samp("s2", "xbar").alias("cov_s2_x"),
        F.avg("xbar").alias("mu"),
    )
    m, n, W = F.col("m").cast("double"), F.col("n").cast("double"), F.col("W")
    B = n * F.col("var_xbar")
    V = (n - 1) * W / n + (1 + 1 / m) * B / n
    var_v = (
        (n - 1) * (n - 1) * F.col("var_s2") / m
        + (1 + 1 / m) * (1 + 1 / m) * 2 * B * B / (m - 1)
        + 2 * (n - 1) * (1 + 1 / m) * (n / m) * (F.col("cov_s2_x2") - 2 * F.col("mu") * F.col("cov_s2_x"))
    ) / (n * n)
    d = 2 * V * V / var_v
    adj = F.when(var_v > 0, (d + 3) / (d + 1)).otherwise(F.lit(1.0))
    defined = (W > 0) & (m > 1)
    psrf = F.when(defined, F.sqrt(adj * V / W))
    # The ratio of between- to within-chain variance is at most this quantile times as large by chance.
    freedom = F.when(F.col("var_s2") > 0, 2 * W * W * m / F.col("var_s2")).otherwise(F.lit(float("inf")))
    most = _upper_f(F.when(defined, m - 1), F.when(defined, freedom))
    upper = F.when(defined, F.sqrt(adj * ((n - 1) / n + most * (1 + 1 / m) * B / (n * W))))
    return agg.select(*keys, F.col("m").cast("int").alias("chains"), F.col("n").cast("int").alias("draws"), psrf.alias("psrf"), upper.alias("upper"))


@F.pandas_udf(DoubleType())
def _upper_f(d1: pd.Series, d2: pd.Series) -> pd.Series:
    """97.5% quantile of the F distribution; null without degrees of freedom."""
    known = d1.notna()
    out = pd.Series(np.nan, index=d1.index)
    if known.any():
        out[known] = special.f_quantile(0.975, d1[known].to_numpy(), d2[known].to_numpy())
    return out


def _numbered(draws: DataFrame) -> DataFrame:
    """Draws with ``iter`` counted 1, 2, ... within each chain, so that thinned runs and late starts are no different."""
    order = Window.partitionBy(*KEY, "chain").orderBy("iter")
    return draws.select(*KEY, "chain", F.row_number().over(order).alias("iter"), "value")


def gelman_rubin(draws: DataFrame, later_half: bool = True) -> DataFrame:
    """Scale reduction factor per (model, series, param) across chains, with its upper 97.5% limit.

    With ``later_half`` only the later half of the draws count. Chains are cut to
    the shortest. Iterations may be thinned and start anywhere.
    """
    d = _numbered(draws)
    rng, nk = _counted(d.groupBy(*KEY).agg(F.min("iter").alias("_lo"), F.max("iter").alias("_hi")))
    thr = F.floor((F.col("_lo") + F.col("_hi")) / 2.0) if later_half else F.col("_lo") - 1
    d = d.join(_keyed(rng.select(*KEY, thr.alias("_thr")), nk), KEY).where(F.col("iter") > F.col("_thr"))
    per_chain = d.groupBy(*KEY, "chain").agg(F.count(F.lit(1)).alias("_c"), F.max("_thr").alias("_thr"))
    shortest = per_chain.groupBy(*KEY).agg(F.min("_c").alias("_n"))
    d = d.join(_keyed(shortest, nk), KEY).where(F.col("iter") <= F.col("_thr") + F.col("_n"))
    chain_stats = d.groupBy(*KEY, "chain").agg(
        F.count(F.lit(1)).alias("cnt"), F.avg("value").alias("xbar"), F.var_samp("value").alias("s2")
    )
    return _psrf(chain_stats, KEY)


def running_cutoffs(max_iter: int, count: int = 50, first: int = 50) -> list[int]:
    """``count`` equally spaced last iterations from ``first`` to ``max_iter`` (rounded down, distinct)."""
    if max_iter < first:
        return []
    if count == 1:
        return [max_iter]
    return sorted({int(math.floor(first + k * (max_iter - first) / (count - 1))) for k in range(count)})


def running_gelman_rubin(draws: DataFrame, count: int = 50, first: int = 50) -> DataFrame:
    """Scale reduction at growing cut-offs c up to the longest chain's end, each over iterations (floor((1 + c)/2), c].

    Draws are summarised once per (key, chain, segment) between consecutive
    window boundaries; each cut-off then combines its segments' counts, sums
    and centred squares exactly. Every draw is read once, whatever the number
    of cut-offs. Cut-offs count a chain's draws, whatever their iteration numbers.
    Chains that end within a window shorten it for all; those that end before it are left out.
    """
    d = _numbered(draws)
    ends, nk = _counted(
        d.groupBy(*KEY, "chain").agg(F.max("iter").alias("_e")).groupBy(*KEY).agg(F.max("_e").alias("end"), F.collect_set("_e").alias("ends"))
    )
    spacing = F.floor(F.lit(float(first)) + F.col("k") * (F.col("end") - first) / max(count - 1, 1)).cast("int")
    cuts = (
        ends.where(F.col("end") >= first)
        .select(*KEY, "end", "ends", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("k"))
        .select(*KEY, "ends", spacing.alias("cutoff"))
        .distinct()
        .withColumn("lower", F.floor((F.col("cutoff") + 1) / 2).cast("int"))
        .withColumn("upper", F.least("cutoff", F.array_min(F.filter("ends", lambda e: e > F.col("lower")))))
        .drop("ends")
    )
    # Boundaries per key: every lower and upper end; segment s covers (b[s-1], b[s]].
    bounds = cuts.select(*KEY, F.col("lower").alias("b")).unionByName(cuts.select(*KEY, F.col("upper").alias("b"))).distinct()
    barr = bounds.groupBy(*KEY).agg(F.array_sort(F.collect_list("b")).alias("bounds"))
    seg = F.size(F.filter("bounds", lambda b: b < F.col("iter")))
    tagged = d.join(_keyed(barr, nk), KEY).withColumn("seg", seg).where(F.col("seg") < F.size("bounds"))
    segs = tagged.groupBy(*KEY, "chain", "seg").agg(
        F.count(F.lit(1)).alias("k"), F.sum("value").alias("sx"), F.avg("value").alias("mx"),
        (F.coalesce(F.var_pop("value"), F.lit(0.0)) * F.count(F.lit(1))).alias("m2"),
        F.first("bounds").alias("bounds"),
    )
    segs = segs.withColumn("seg_hi", F.element_at("bounds", F.col("seg") + 1))
    joined = segs.join(_keyed(cuts, nk * count), KEY).where(
        (F.col("seg_hi") > F.col("lower")) & (F.col("seg_hi") <= F.col("upper"))
    )
    chain = joined.groupBy(*KEY, "cutoff", "chain").agg(
        F.sum("k").alias("cnt"),
        F.sum("sx").alias("sx"),
        F.sum("m2").alias("m2"),
        F.sum(F.col("k") * F.col("mx") * F.col("mx")).alias("kmm"),
    )
    mean = F.col("sx") / F.col("cnt")
    chain = chain.select(
        *KEY,
        "cutoff",
        "chain",
        "cnt",
        mean.alias("xbar"),
        F.when(F.col("cnt") > 1, (F.col("m2") + F.col("kmm") - F.col("cnt") * mean * mean) / (F.col("cnt") - 1)).alias("s2"),
    )
    return _psrf(chain, [*KEY, "cutoff"]).select(*KEY, "cutoff", "psrf")


def runs_long(runs: DataFrame, groups: Sequence[str] = GROUPS) -> DataFrame:
    """Wide sampler output as one row per draw and age group, with the phase also as a peak month.

    Column ``trans_i`` belongs to the i-th group. Every draw is kept, as it is.
    """
    cells = [F.struct(F.lit(g).alias("age_group"), F.lit(i).alias("level"), F.col(f"trans_{i}").alias("value")) for i, g in enumerate(groups, 1)]
    long = runs.select("run_id", "chain", "iter", F.inline(F.array(*cells)))
    return long.withColumn("month", peak_month())


def run_report(runs: DataFrame, groups: Sequence[str] = GROUPS) -> DataFrame:
    """Whether the chains of each sampler run agree, and when its groups peak, from wide output without warm-up.

    Scale reduction takes as many draws of each chain, in order of iteration, as the shortest has. It is
    null with one chain, one draw or no variation. Peak figures take all draws. A run and
    group with a draw that is not finite has neither.
    """
    keys = ["run_id", "age_group"]
    order = Window.partitionBy("run_id", "chain").orderBy("iter")
    numbered = runs.withColumn("place", F.row_number().over(order))
    sizes, count = _counted(runs.groupBy("run_id", "chain").count().groupBy("run_id").agg(F.min("count").alias("shortest")))
    equal = numbered.join(_keyed(sizes, count), "run_id").where(F.col("place") <= F.col("shortest"))
    chains = runs_long(equal, groups).groupBy(*keys, "chain").agg(
        F.count(F.lit(1)).alias("cnt"), F.avg("value").alias("xbar"), F.var_samp("value").alias("s2")
    )
    long = runs_long(runs, groups)
    finite = ~F.isnan("value") & (F.abs("value") < float("inf"))
    peaks_of = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("draws"), F.avg("month").alias("mean_peak"), F.bool_and(finite).alias("finite"))
    names = ["q025", "q50", "q975"]
    q = grouped_quantiles(long.where(finite), keys, "month", (0.025, 0.5, 0.975), names=names)
    both = peaks_of.join(_psrf(chains, keys).drop("draws"), keys).join(q, keys, "left")
    return both.select(*keys, "chains", "draws", *[F.when(F.col("finite"), F.col(c)).alias(c) for c in ("psrf", "mean_peak", *names)])


def _lag_products(blocks: DataFrame, hk: list[str], lo: int, hi: int, block: int) -> DataFrame:
    """sum_t xc_t xc_{t+k} per half-chain for lags k from ``lo`` to ``hi`` blocks, ``hi`` excluded.

    Every two blocks of a half-chain that lie up to ``hi`` blocks apart meet in a
    task, which holds no more than these two and takes all their lag products by
    one Fourier transform.
    """
    def gaps(most: F.Column) -> F.Column:
        return F.explode(F.sequence(F.lit(lo), F.least(F.lit(hi), most))).alias("gap")

    later = F.col("blocks") - 1 - F.col("b")
    first = blocks.where(later >= lo).select(*hk, F.col("b").alias("i"), gaps(later), F.lit(0).alias("side"), "xc")
    second = blocks.where(F.col("b") >= lo).select(*hk, "b", gaps(F.col("b")), F.lit(1).alias("side"), "xc")
    second = second.select(*hk, (F.col("b") - F.col("gap")).alias("i"), "gap", "side", "xc")

    def fn(pair: pa.Table) -> pa.Table:
        pair = pair.sort_by("side")
        gap = pair.column("gap")[0].as_py()
        left, right = (np.fft.rfft(pair.column("xc")[side].values.to_numpy(zero_copy_only=False), 2 * block) for side in (0, 1))
        sums = np.fft.irfft(np.conj(left) * right, 2 * block)
        # Lags from gap blocks on stand first; those below come last, as negative ones.
        found = [(at, part) for at, part in ((gap, sums[:block]), (gap - 1, sums[block:])) if lo <= at < hi]
        head = {c: pa.array([pair.column(c)[0].as_py()] * len(found), pair.schema.field(c).type) for c in hk}
        return pa.table({**head, "at": pa.array([at for at, _ in found], pa.int32()), "sums": [part for _, part in found]})

    schema = "model string, series string, param string, chain int, half int, at int, sums array<double>"
    found = first.unionByName(second).groupBy(*hk, "i", "gap").applyInArrow(fn, schema)
    lags = found.select(*hk, "at", F.posexplode("sums").alias("k", "s"))
    return lags.groupBy(*hk, (F.col("at") * block + F.col("k")).alias("k")).agg(F.sum("s").alias("s"))


def effective_sample_size(draws: DataFrame, warmup: float = 0.5, block: int = 4096) -> DataFrame:
    """Effective sample size, Monte Carlo error and split scale reduction per key.

    Iterations above ``warmup`` of the run are kept; each chain is split into a
    first half of floor(n/2) draws and the rest. Half-chains are stored in blocks of
    ``block`` draws (an even number). Autocovariances of the lags within one block
    come first. Twice as many blocks of lags follow each time, but only for keys whose
    autocorrelation pairs are still positive, so the sum is exact.
    """
    spark = draws.sparkSession
    hk = [*KEY, "chain", "half"]
    longest = F.max("count").over(Window.partitionBy(*KEY))
    chains = write_table(draws.groupBy(*KEY, "chain").count().withColumn("skip", F.floor(longest * warmup)), run_dir(spark, "chains"))
    half_len = F.floor((F.col("count") - F.col("skip")) / 2)
    pos = F.col("iter") - 1 - F.col("skip")
    late = pos >= half_len
    t = F.when(late, pos - half_len).otherwise(pos)
    halves = _numbered(draws).join(checked_broadcast(chains), [*KEY, "chain"]).where(pos >= 0)
    halves = halves.select(*KEY, "chain", late.cast("int").alias("half"), F.floor(t / block).cast("int").alias("b"), t.alias("t"), "value")
    ordered = F.sort_array(F.collect_list(F.struct("t", "value")))
    stored = write_table(halves.groupBy(*hk, "b").agg(ordered["value"].alias("x")), run_dir(spark, "half_chains"))

    values = stored.select(*hk, F.explode("x").alias("value"))
    moments = values.groupBy(*hk).agg(F.count(F.lit(1)).alias("cnt"), F.avg("value").alias("xbar"), F.var_samp("value").alias("s2"))
    hstats = write_table(moments, run_dir(spark, "half_chain_moments"))
    n = F.col("n").cast("double")
    keyst = hstats.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("m"),
        F.min("cnt").alias("n"),
        F.avg("s2").alias("W"),
        F.var_samp("xbar").alias("var_xbar"),
    ).withColumn("vplus", (n - 1) * F.col("W") / n + F.col("var_xbar"))
    # Pooled sd from the half-chain moments: within sums of squares plus the
    # spread of the half means around the overall mean.
    mu = hstats.groupBy(*KEY).agg(F.sum("cnt").alias("total"), (F.sum(F.col("cnt") * F.col("xbar")) / F.sum("cnt")).alias("_mu"))
    dev = F.col("xbar") - F.col("_mu")
    ss = hstats.join(mu, KEY).groupBy(*KEY, "total").agg(
        F.sum(F.coalesce((F.col("cnt") - 1) * F.col("s2"), F.lit(0.0)) + F.col("cnt") * dev * dev).alias("_ss")
    )
    sd = ss.select(*KEY, F.when(F.col("total") > 1, F.sqrt(F.col("_ss") / (F.col("total") - 1))).alias("sd"))
    keyst = write_table(keyst.join(sd, KEY), run_dir(spark, "chain_moments"))

    blocks = F.ceil(F.col("cnt") / block).cast("int").alias("blocks")
    centred = stored.join(checked_broadcast(hstats), hk).select(*hk, "b", blocks, F.transform("x", lambda x: x - F.col("xbar")).alias("xc"))
    # rho_k = 1 - (W - mean over half-chains of acov_k) / V+, acov_k = sum_t xc_t xc_{t+k} / n_half.
    rho_k = F.when(F.col("k") == 0, F.lit(1.0)).otherwise(1 - (F.col("W") - F.col("acov")) / F.col("vplus"))
    most = hstats.agg(F.max(blocks)).first()[0] or 0
    sums = []
    lo, hi = 0, 1
    while not sums or lo < most:
        a = centred if not sums else centred.join(sums[-1].where("stop is null").select(*KEY), KEY, "left_semi")
        # Lags must be shorter than the half-chain; longer ones have no pairs.
        prod = _lag_products(a, hk, lo, hi, block).join(hstats.select(*hk, "cnt"), hk).where(F.col("k") < F.col("cnt"))
        mean_acov = prod.groupBy(*KEY, "k").agg(F.avg(F.col("s") / F.col("cnt")).alias("acov"))
        rho = mean_acov.join(keyst, KEY).select(*KEY, "k", rho_k.alias("rho"))
        pairs = rho.groupBy(*KEY, F.floor(F.col("k") / 2).alias("pair")).agg(F.sum("rho").alias("ps"), F.count(F.lit(1)).alias("c"))
        # Sum pairs up to (not including) the first pair with a negative sum, or a last lag without a partner.
        stop = F.min(F.when((F.col("ps") < 0) | (F.col("c") < 2), F.col("pair"))).over(Window.partitionBy(*KEY))
        before = F.col("stop").isNull() | (F.col("pair") < F.col("stop"))
        tau = pairs.withColumn("stop", stop).groupBy(*KEY, "stop").agg(F.sum(F.when(before, F.col("ps"))).alias("sum_pairs"))
        sums.append(write_table(tau, run_dir(spark, "lag_sums")))
        lo, hi = hi, 2 * hi
    tau = reduce(DataFrame.unionByName, sums).groupBy(*KEY).agg(F.sum("sum_pairs").alias("sum_pairs"))
    # 1 + 2 sum_{k>=1} rho_k = -1 + 2 sum_{k>=0} rho_k with rho_0 = 1.
    out = keyst.join(tau, KEY, "left")
    ess = F.col("m") * F.col("n") / (-1 + 2 * F.coalesce("sum_pairs", F.lit(1.0)))
    return out.select(
        *KEY,
        ess.alias("ess"),
        (F.col("sd") / F.sqrt(ess)).alias("mcse"),
        F.when(F.col("W") > 0, F.sqrt(F.col("vplus") / F.col("W"))).alias("split_rhat"),
    )


def draw_histogram(pk: DataFrame, width: float = 0.01) -> DataFrame:
    """Counts per (model, series, bin) with bin k covering ((k - 0.5) w, (k + 0.5) w]."""
    k = F.ceil(F.col("peak") / width - 0.5)
    return pk.groupBy("model", "series", k.alias("_k")).agg(F.count(F.lit(1)).alias("count")).select(
        "model", "series", (F.col("_k") * width).alias("centre"), "count"
    )


def draw_boxplot(pk: DataFrame) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers at the most extreme draws inside them, and outliers."""
    q = grouped_quantiles(pk, ["model", "series"], "peak", (0.25, 0.5, 0.75), names=("q1", "median", "q3"))
    q, nk = _counted(q.withColumn("iqr", F.col("q3") - F.col("q1")))
    j = pk.join(_keyed(q, nk), ["model", "series"])
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    w = j.groupBy("model", "series").agg(
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("peak") >= lo_fence, F.col("peak"))).alias("lower"),
        F.max(F.when(F.col("peak") <= hi_fence, F.col("peak"))).alias("upper"),
    )
    out = pk.join(_keyed(w, nk), ["model", "series"]).groupBy("model", "series").agg(
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.first("lower").alias("lower"),
        F.first("upper").alias("upper"),
        F.count(F.when((F.col("peak") < F.col("lower")) | (F.col("peak") > F.col("upper")), 1)).alias("outliers"),
    )
    return out


def draw_density(pk: DataFrame, points: int = 512, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min - cut h to max + cut h.

    h = 0.9 min(sd, IQR / 1.34) n^-0.2 (sd when that minimum is 0). Every draw
    counts at every grid point. Tasks add their draws up to one curve per key and
    batch, so only curves are shuffled.
    """
    keys = ["model", "series"]
    q = grouped_quantiles(pk, keys, "peak", (0.25, 0.75), names=("q1", "q3"))
    st = pk.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("peak").alias("sd"), F.min("peak").alias("vmin"), F.max("peak").alias("vmax")
    ).join(q, keys)
    m = F.least(F.col("sd"), (F.col("q3") - F.col("q1")) / 1.34)
    h = 0.9 * F.when(m > 0, m).otherwise(F.col("sd")) * F.pow(F.col("n").cast("double"), -0.2)
    st, nk = _counted(st.withColumn("h", h))
    grid = st.withColumn("x0", F.col("vmin") - cut * F.col("h")).withColumn(
        "step", ((F.col("vmax") + cut * F.col("h")) - F.col("x0")) / (points - 1)
    ).select(*keys, "n", "h", "x0", "step")

    def curves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for (model, series), part in batch.groupby(keys, dropna=False):
                h, x0, step = part[["h", "x0", "step"]].iloc[0]
                x = x0 + step * np.arange(points)
                curve = np.zeros(points)
                for peaks in np.array_split(part["peak"].to_numpy(), -(-len(part) // 1024)):
                    curve += np.exp(-0.5 * ((x - peaks[:, None]) / h) ** 2).sum(axis=0)
                rows.append((model, series, curve))
            yield pd.DataFrame(rows, columns=[*keys, "curve"])

    spread = pk.select(*keys, "peak").join(_keyed(grid, nk), keys).where(F.col("h") > 0)
    sums = (
        spread.mapInPandas(curves, "model string, series string, curve array<double>")
        .select(*keys, F.posexplode("curve").alias("idx", "_s"))
        .groupBy(*keys, "idx")
        .agg(F.sum("_s").alias("_s"))
    )
    cells = grid.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("idx"))
    return cells.join(sums, [*keys, "idx"], "left").select(
        *keys,
        F.col("idx").cast("int").alias("idx"),
        (F.col("x0") + F.col("idx") * F.col("step")).alias("x"),
        (F.coalesce("_s", F.lit(0.0)) / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"),
    )
