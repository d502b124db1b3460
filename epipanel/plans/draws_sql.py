"""Reference SQL (DuckDB dialect) for the draws queries.

Each builder takes the pooling parameters; the constants use the defaults (a warm-up
taken from the table, thinning 10).
"""

from __future__ import annotations

from epipanel.study import GROUPS

LEVELS = " ".join(f"WHEN '{g}' THEN {i + 1}" for i, g in enumerate(GROUPS))


DEFAULT_BURN = "(SELECT least(1000, max(iter) // 6) FROM posterior_draws)"


def pooled(burn: int | None, thin: int, trans_only: bool) -> str:
    burn = DEFAULT_BURN if burn is None else burn
    cond = f"iter > {burn} AND (iter - {burn}) % {thin} = 0" + (" AND param = 'trans'" if trans_only else "")
    return f"(SELECT model, series, param, chain, iter, value FROM posterior_draws WHERE {cond})"


def peaks(burn: int | None, thin: int) -> str:
    return f"(SELECT model, series, chain, iter, 12.0 / (1 + exp(-value)) AS peak FROM {pooled(burn, thin, True)})"


def pool_draws_sql(burn: int | None = None, thin: int = 10) -> str:
    return f"SELECT * FROM {pooled(burn, thin, True)}"


def posterior_summary_sql(burn: int | None = None, thin: int = 10) -> str:
    return f"""
SELECT model, series, param, CAST(count(*) AS BIGINT) AS n, avg(value) AS mean, var_samp(value) AS var,
       stddev_samp(value) AS sd, quantile_cont(value, 0.025) AS q025, quantile_cont(value, 0.25) AS q25,
       quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, quantile_cont(value, 0.975) AS q975
FROM {pooled(burn, thin, False)} GROUP BY model, series, param
"""


def peak_timing_sql(burn: int | None = None, thin: int = 10) -> str:
    return f"""
WITH p AS {peaks(burn, thin)},
a AS (
  SELECT model, series, count(*) AS n, avg(peak) AS mean_peak,
         12 / (2 * pi()) * atan2(avg(sin(2 * pi() * peak / 12)), avg(cos(2 * pi() * peak / 12))) AS c,
         quantile_cont(peak, 0.025) AS q025, quantile_cont(peak, 0.5) AS q50, quantile_cont(peak, 0.975) AS q975
  FROM p GROUP BY model, series
)
SELECT model, series, CAST(CASE series {LEVELS} END AS INTEGER) AS level, CAST(n AS BIGINT) AS n, mean_peak,
       ((c % 12) + 12) % 12 AS circ_peak, q025, q50, q975
FROM a
"""


def draw_histogram_sql(width: float = 0.01, burn: int | None = None, thin: int = 10) -> str:
    return f"""
SELECT model, series, k * {width} AS centre, CAST(count(*) AS BIGINT) AS count
FROM (SELECT model, series, ceil(peak / {width} - 0.5) AS k FROM {peaks(burn, thin)}) GROUP BY model, series, k
"""


def draw_boxplot_sql(burn: int | None = None, thin: int = 10) -> str:
    return f"""
WITH p AS {peaks(burn, thin)},
q AS (SELECT model, series, quantile_cont(peak, 0.25) AS q1, quantile_cont(peak, 0.5) AS median,
             quantile_cont(peak, 0.75) AS q3 FROM p GROUP BY model, series),
w AS (
  SELECT q.model, q.series, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
         min(peak) FILTER (WHERE peak >= q1 - 1.5 * (q3 - q1)) AS lower,
         max(peak) FILTER (WHERE peak <= q3 + 1.5 * (q3 - q1)) AS upper
  FROM p JOIN q USING (model, series) GROUP BY q.model, q.series
)
SELECT w.model, w.series, q1, median, q3, lower, upper,
       CAST(count(*) FILTER (WHERE peak < lower OR peak > upper) AS BIGINT) AS outliers
FROM p JOIN w USING (model, series) GROUP BY w.model, w.series, q1, median, q3, lower, upper
"""


def draw_density_sql(burn: int | None = None, thin: int = 10) -> str:
    return f"""
WITH p AS {peaks(burn, thin)},
s AS (
  SELECT model, series, count(*) AS n, stddev_samp(peak) AS sd, min(peak) AS vmin, max(peak) AS vmax,
         quantile_cont(peak, 0.75) - quantile_cont(peak, 0.25) AS iqr
  FROM p GROUP BY model, series
),
h AS (
  SELECT *, 0.9 * (CASE WHEN least(sd, iqr / 1.34) > 0 THEN least(sd, iqr / 1.34) ELSE sd END) * pow(n, -0.2) AS h FROM s
),
grid AS (SELECT model, series, n, h, i AS idx, vmin - 3 * h + i * ((vmax + 3 * h) - (vmin - 3 * h)) / 511 AS x
         FROM h, range(0, 512) t(i) WHERE h > 0)
SELECT g.model, g.series, CAST(g.idx AS INTEGER) AS idx, g.x,
       sum(exp(-0.5 * pow((g.x - p.peak) / g.h, 2)) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM grid g JOIN p USING (model, series) GROUP BY g.model, g.series, g.idx, g.x, g.n, g.h
"""


def draws_wide_sql(burn: int | None = None, thin: int = 10) -> str:
    cols = ", ".join(f"max(value) FILTER (WHERE series = '{g}') AS trans_{i + 1}" for i, g in enumerate(GROUPS))
    return f"SELECT model, chain, iter, {cols} FROM {pooled(burn, thin, True)} GROUP BY model, chain, iter"


def gelman_rubin_sql() -> str:
    return """
WITH r AS (SELECT model, series, param, floor((min(iter) + max(iter)) / 2.0) AS thr FROM posterior_draws GROUP BY ALL),
h AS (SELECT d.*, r.thr FROM posterior_draws d JOIN r USING (model, series, param) WHERE d.iter > r.thr),
s AS (SELECT model, series, param, min(cnt) AS n FROM (SELECT model, series, param, chain, count(*) AS cnt FROM h GROUP BY ALL) GROUP BY ALL),
k AS (SELECT h.* FROM h JOIN s USING (model, series, param) WHERE h.iter <= h.thr + s.n),
cs AS (SELECT model, series, param, chain, count(*) AS cnt, avg(value) AS xbar, var_samp(value) AS s2 FROM k GROUP BY ALL),
a AS (
  SELECT model, series, param, count(*) * 1.0 AS m, min(cnt) * 1.0 AS n, avg(s2) AS w, var_samp(xbar) AS vx,
         var_samp(s2) AS vs2, covar_samp(s2, xbar * xbar) AS c1, covar_samp(s2, xbar) AS c2, avg(xbar) AS mu
  FROM cs GROUP BY ALL
),
v AS (
  SELECT *, n * vx AS b, (n - 1) * w / n + (1 + 1 / m) * n * vx / n AS vv,
         ((n - 1) * (n - 1) * vs2 / m + (1 + 1 / m) * (1 + 1 / m) * 2 * (n * vx) * (n * vx) / (m - 1)
          + 2 * (n - 1) * (1 + 1 / m) * (n / m) * (c1 - 2 * mu * c2)) / (n * n) AS var_v
  FROM a
)
SELECT model, series, param, CAST(m AS INTEGER) AS chains, CAST(n AS INTEGER) AS draws,
       CASE WHEN w > 0 AND m > 1 THEN sqrt((CASE WHEN var_v > 0 THEN (2 * vv * vv / var_v + 3) / (2 * vv * vv / var_v + 1) ELSE 1 END) * vv / w) END AS psrf
FROM v
"""


POOL_DRAWS = pool_draws_sql()
POSTERIOR_SUMMARY = posterior_summary_sql()
PEAK_TIMING = peak_timing_sql()
DRAW_HISTOGRAM = draw_histogram_sql()
DRAW_BOXPLOT = draw_boxplot_sql()
DRAW_DENSITY = draw_density_sql()
DRAWS_WIDE = draws_wide_sql()
GELMAN_RUBIN = gelman_rubin_sql()

DRAWS_LONG = """
SELECT run_id, chain, iter, s.age_group, s.level, s.value,
       CASE WHEN s.value < -700 THEN 0 ELSE 12 / (1 + exp(-s.value)) END AS month
FROM (SELECT run_id, chain, iter, unnest([""" + ", ".join(
    f"{{'age_group': '{g}', 'level': {i + 1}, 'value': trans_{i + 1}}}" for i, g in enumerate(GROUPS)
) + """]) AS s FROM sampler_runs)
"""
