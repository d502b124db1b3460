"""Reference SQL (DuckDB dialect) for the weight, geometry, design and scoring queries.

These state the results in the dense form: unit-by-unit weights are built in
full and pressure is summed over every source, which checks the factorised
plans in :mod:`epipanel.plans.weights`. Default parameters throughout.
"""

from __future__ import annotations

from epipanel.plans.panel_sql import COUNTIES, COUNTY_ROWS, GROUP_ROWS, PANEL_CTE, POP_CTE

BAND_GROUP = (
    "CASE WHEN {b} = 1 THEN 'under 5' WHEN {b} BETWEEN 2 AND 4 THEN '5-19' "
    "WHEN {b} BETWEEN 5 AND 12 THEN '20-59' WHEN {b} BETWEEN 13 AND 18 THEN '60 above' END"
)

BLOCK_CTE = f"""
blk_raw AS (
  SELECT {BAND_GROUP.format(b='src_band')} AS src_group, {BAND_GROUP.format(b='dst_band')} AS dst_group, sum(contacts) AS contacts
  FROM contact_rates GROUP BY ALL
),
blk AS (SELECT src_group, dst_group, contacts, contacts / sum(contacts) OVER (PARTITION BY src_group) AS share FROM blk_raw)"""

CONTACT_BLOCK_SUM = "WITH " + BLOCK_CTE + "\nSELECT src_group, dst_group, contacts, share FROM blk"

MIXING_SCENARIOS = (
    "WITH "
    + BLOCK_CTE
    + """
SELECT 'contacts' AS scenario, src_group, dst_group, share AS weight FROM blk
UNION ALL SELECT 'none', src_group, dst_group, CASE WHEN src_group = dst_group THEN 1.0 ELSE 0.0 END FROM blk
UNION ALL SELECT 'homogeneous', src_group, dst_group, 1.0 FROM blk
"""
)

CENTROID_CTE = """
rings AS (SELECT county_name, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ri FROM county_shapes),
edges AS (
  SELECT county_name, ri, ring[i].lon AS x1, ring[i].lat AS y1, ring[i + 1].lon AS x2, ring[i + 1].lat AS y2
  FROM rings, range(1, len(ring)) t(i)
),
ring_stats AS (
  SELECT county_name, ri, sum(x1 * y2 - x2 * y1) / 2 AS a,
         sum((x1 + x2) * (x1 * y2 - x2 * y1)) AS cx, sum((y1 + y2) * (x1 * y2 - x2 * y1)) AS cy
  FROM edges GROUP BY ALL
),
cent AS (
  SELECT county_name,
         CASE WHEN sum(abs(a)) > 0 THEN sum(CASE WHEN a <> 0 THEN abs(a) * cx / (6 * a) ELSE 0 END) / sum(abs(a)) END AS lon,
         CASE WHEN sum(abs(a)) > 0 THEN sum(CASE WHEN a <> 0 THEN abs(a) * cy / (6 * a) ELSE 0 END) / sum(abs(a)) END AS lat,
         sum(abs(a)) AS area
  FROM ring_stats GROUP BY county_name
)"""

COUNTY_CENTROIDS = "WITH " + CENTROID_CTE + "\nSELECT county_name, lon, lat, area FROM cent"

HAV_CTE = (
    CENTROID_CTE
    + """,
hav AS (
  SELECT a.county_name AS src_county, b.county_name AS dst_county,
         2 * 6378137.0 * asin(least(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)), 1.0)) AS metres
  FROM cent a CROSS JOIN cent b WHERE a.lat IS NOT NULL AND b.lat IS NOT NULL
)"""
)

HAVERSINE_PAIRS = "WITH " + HAV_CTE + "\nSELECT src_county, dst_county, metres FROM hav"

INVERSE_DISTANCE_WEIGHTS = (
    "WITH "
    + HAV_CTE
    + f"""
SELECT src_county, dst_county, CASE WHEN metres = 0 THEN 0.0 ELSE 1.0 / metres END AS weight
FROM hav WHERE src_county IN ({COUNTIES}) AND dst_county IN ({COUNTIES})
"""
)

STUDY_HOPS = f"(SELECT * FROM county_hops WHERE src_county IN ({COUNTIES}) AND dst_county IN ({COUNTIES}))"

POWER_LAW_WEIGHTS = f"""
SELECT src_county, dst_county, hops, CASE WHEN hops + 1 <= 5 THEN pow(hops + 1.0, -2.0) ELSE 0.0 END AS weight
FROM {STUDY_HOPS}
"""

PER_HOP_WEIGHTS = f"""
SELECT src_county, dst_county, hops,
       CASE WHEN hops + 1 = 1 THEN 1.0 WHEN hops + 1 <= 2 THEN exp(0.0) ELSE 0.0 END AS weight
FROM {STUDY_HOPS}
"""

GROUPS_CTE = f"g(age_group, level) AS (VALUES {GROUP_ROWS})"

GROUPED_POWER_LAW = f"""
WITH {GROUPS_CTE}
SELECT h.src_county, s.age_group AS src_group, h.dst_county, d.age_group AS dst_group,
       CASE s.age_group WHEN 'under 5' THEN 'under 5' WHEN '20-59' THEN '20-59' ELSE '5-19 & 60 above' END AS class,
       CASE WHEN h.hops + 1 <= 5 THEN pow(h.hops + 1.0, -2.0) ELSE 0.0 END AS weight
FROM {STUDY_HOPS} h CROSS JOIN g s CROSS JOIN g d
"""

EXPAND_UNIT_NEIGHBOURS = f"""
WITH {GROUPS_CTE}
SELECT h.src_county || '_' || s.age_group AS src_label, h.dst_county || '_' || d.age_group AS dst_label,
       h.src_county, s.age_group AS src_group, h.dst_county, d.age_group AS dst_group, h.hops
FROM {STUDY_HOPS} h CROSS JOIN g s CROSS JOIN g d
"""

# Dense unit-by-unit weights: contact share times kernel, normalised over each
# source unit's destinations.
WEIGHTS_CTE = (
    BLOCK_CTE
    + f""",
{GROUPS_CTE.replace('g(age_group', 'gg(age_group')},
raw AS (
  SELECT h.src_county, s.age_group AS src_group, h.dst_county, d.age_group AS dst_group, h.hops,
         b.share * CASE WHEN h.hops + 1 <= 5 THEN pow(h.hops + 1.0, -2.0) ELSE 0.0 END AS raw
  FROM {STUDY_HOPS} h CROSS JOIN gg s CROSS JOIN gg d
  JOIN blk b ON b.src_group = s.age_group AND b.dst_group = d.age_group
),
w AS (SELECT *, raw / sum(raw) OVER (PARTITION BY src_county, src_group) AS weight FROM raw)"""
)

BUILD_TRANSMISSION_WEIGHTS = "WITH " + WEIGHTS_CTE + "\nSELECT src_county, src_group, dst_county, dst_group, hops, weight FROM w"

PRESSURE_CTE = (
    PANEL_CTE.rstrip()
    + ","
    + WEIGHTS_CTE
    + """,
press AS (
  SELECT p.period, w.dst_county AS county, w.dst_group AS age_group,
         sum(w.weight * q.n) AS pressure,
         sum(CASE WHEN w.src_county = w.dst_county AND w.src_group = w.dst_group THEN w.weight * q.n ELSE 0 END) AS within
  FROM panel p
  JOIN w ON w.dst_county = p.county AND w.dst_group = p.age_group
  JOIN panel q ON q.county = w.src_county AND q.age_group = w.src_group AND q.period = p.period - INTERVAL 1 MONTH
  GROUP BY ALL
),
dests AS (SELECT period, county, age_group FROM panel WHERE period > (SELECT min(period) FROM panel)),
pr AS (
  SELECT d.period, d.county, d.age_group, coalesce(x.pressure, 0.0) AS pressure, coalesce(x.within, 0.0) AS within
  FROM dests d LEFT JOIN press x USING (period, county, age_group)
)
"""
)

EPIDEMIC_PRESSURE = PRESSURE_CTE + "SELECT period, county, age_group, pressure, within, pressure - within AS between FROM pr"

# Fixed parameters of the scoring checks, with zero-based group g and county r.
FIXED_CTE = (
    PRESSURE_CTE.rstrip()
    + f""",
units AS (
  SELECT p.county, p.age_group, p.population, p.population / sum(p.population) OVER () AS e,
         g.level - 1 AS g, dense_rank() OVER (ORDER BY p.county) - 1 AS r
  FROM (SELECT DISTINCT county, age_group, population FROM panel) p JOIN groups4 g USING (age_group)
),
cells AS (
  SELECT c.period, c.county, c.age_group, c.n, u.e, u.g, u.r, c.epoch - 1 AS t, x.pressure, x.within
  FROM panel c JOIN units u USING (county, age_group) JOIN pr x USING (period, county, age_group)
),
comp AS (
  SELECT *, e * exp(2.5 - 0.1 * g + 0.02 * r + (0.3 + 0.2 * g) * sin(2 * pi() * t / 12) - 1.2 * cos(2 * pi() * t / 12)) AS endemic,
         exp(-0.5 - 0.1 * g + 0.02 * r + 0.2 * ln(e)) AS phi, 0.1 * (g + 1) AS psi
  FROM cells
),
scored AS (
  SELECT *, phi * within AS w_part, phi * (pressure - within) AS b_part, endemic + phi * pressure AS mu, 1.0 / psi AS size FROM comp
)
"""
)

MODEL_LOGLIK_FIXED = (
    FIXED_CTE
    + """, ll AS (
  SELECT sum(lgamma(n + size) - lgamma(size) - lgamma(n + 1) + size * ln(size / (size + mu)) + n * ln(mu / (size + mu))) AS loglik
  FROM scored
)
SELECT loglik, CAST(38 AS INTEGER) AS k, -2 * loglik + 2 * 38 AS aic FROM ll
"""
)

FITTED_COMPONENTS = (
    FIXED_CTE
    + """SELECT period, 'all' AS grain, NULL::VARCHAR AS key, sum(endemic) AS endemic, sum(w_part) AS within, sum(b_part) AS between,
       CAST(sum(n) AS BIGINT) AS observed FROM scored GROUP BY period
UNION ALL
SELECT period, 'group', age_group, sum(endemic), sum(w_part), sum(b_part), CAST(sum(n) AS BIGINT) FROM scored GROUP BY period, age_group
UNION ALL
SELECT period, 'county', county, sum(endemic), sum(w_part), sum(b_part), CAST(sum(n) AS BIGINT) FROM scored GROUP BY period, county
"""
)

SHARES_CTE = (
    POP_CTE
    + f""",
study_counties(county) AS (VALUES {COUNTY_ROWS}),
u AS (
  SELECT s.county, g.age_group, CAST(coalesce(p.population, 0) AS BIGINT) AS population
  FROM study_counties s CROSS JOIN groups4 g LEFT JOIN pop p ON p.county = s.county AND p.age_group = g.age_group
),
sh AS (SELECT county, age_group, population / sum(population) OVER () AS e FROM u)"""
)

INDICATOR_DESIGN = (
    "WITH "
    + SHARES_CTE.lstrip()
    + """
SELECT county, age_group, '1' AS term, 1.0 AS value FROM sh
UNION ALL SELECT county, age_group, 'grp:' || age_group, 1.0 FROM sh WHERE age_group <> 'under 5'
UNION ALL SELECT county, age_group, 'county:' || county, 1.0 FROM sh WHERE county <> 'Alder County'
UNION ALL SELECT county, age_group, 'log_e', ln(e) FROM sh WHERE e > 0 AND ln(e) <> 0
"""
)

SEASONAL_DESIGN = (
    PANEL_CTE
    + """SELECT period, county, age_group, 'sin:' || age_group AS term, sin(2 * pi() * (epoch - 1) / 12) AS value FROM panel
UNION ALL
SELECT period, county, age_group, 'cos:' || age_group, cos(2 * pi() * (epoch - 1) / 12) FROM panel
"""
)

HARMONIC_SCORE = (
    PANEL_CTE
    + """, s AS (SELECT age_group, epoch, sum(n) AS n, sum(population) AS population FROM panel GROUP BY age_group, epoch),
l AS (SELECT age_group, n, ln(population) - 10.0 + exp(0.0) * cos(2 * pi() * epoch / 12 - 2 * pi() / (1 + exp(-0.0))) AS ll FROM s)
SELECT age_group, sum(n * ll - exp(ll) - lgamma(n + 1)) AS loglik, sum(exp(ll)) AS expected,
       12 * (2 * pi() / (1 + exp(-0.0))) / (2 * pi()) AS peak_month
FROM l GROUP BY age_group
"""
)
