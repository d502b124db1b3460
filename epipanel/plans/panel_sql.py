"""Reference SQL (DuckDB dialect) for the panel queries, at the default study parameters.

Each constant states, over the input tables registered as views under their own
names, what the query of the same name in :mod:`epipanel.plans.panel` returns.
The tests run both and compare them.
"""

from __future__ import annotations

from epipanel.study import DEFAULT_STUDY


def _list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


SEASONS = _list(DEFAULT_STUDY.seasons)
COUNTIES = _list(DEFAULT_STUDY.counties)
BANDS = _list(DEFAULT_STUDY.bands)
COUNTY_ROWS = ", ".join(f"('{c}')" for c in DEFAULT_STUDY.counties)
GROUP_ROWS = ", ".join(f"('{g}', {i + 1})" for i, g in enumerate(DEFAULT_STUDY.groups))

CASE_EXPR = "CASE WHEN rsv = 1 OR rsv_prim = 1 THEN 1 WHEN rsv IS NOT NULL AND rsv_prim IS NOT NULL THEN 0 END"
GROUP_EXPR = (
    "CASE WHEN age_band IN ('20-39', '40-59') THEN '20-59' "
    "WHEN age_band IN ('under 5', '5-19', '60 above') THEN age_band END"
)
LEVEL_EXPR = (
    "CASE age_group WHEN 'under 5' THEN 1 WHEN '5-19' THEN 2 WHEN '20-59' THEN 3 WHEN '60 above' THEN 4 END"
)

# Zone -> county for state 36: unambiguous zones keep their county, ambiguous
# zones take the lookup county (null if none).
ZONE_MAP_CTE = """
xw AS (SELECT DISTINCT zcta, county_name FROM zone_county_xwalk WHERE state_fips = '36'),
amb AS (SELECT zcta FROM xw GROUP BY zcta HAVING count(DISTINCT county_name) > 1),
zmap AS (
  SELECT zcta AS zone, county_name AS county, false AS ambiguous FROM xw WHERE zcta NOT IN (SELECT zcta FROM amb)
  UNION ALL
  SELECT a.zcta, l.county, true FROM amb a LEFT JOIN zip_lookup l ON l.zipcode = a.zcta
)"""

# Population per county of state 36 and group, all four groups.
POP_CTE = """
bands AS (
  SELECT split_part(name, ',', 1) AS county, CAST(substr(variable, 8) AS INTEGER) AS code, estimate
  FROM acs_estimates WHERE starts_with(geoid, '36')
),
male AS (
  SELECT county, CASE WHEN code >= 27 THEN code - 24 ELSE code END AS m, estimate
  FROM bands WHERE code BETWEEN 3 AND 25 OR code BETWEEN 27 AND 49
),
grp_pop AS (
  SELECT county,
         CASE WHEN m = 3 THEN 'under 5' WHEN m <= 7 THEN '5-19' WHEN m <= 17 THEN '20-59' ELSE '60 above' END AS age_group,
         sum(estimate) AS population
  FROM male GROUP BY ALL
),
groups4(age_group, level) AS (VALUES """ + GROUP_ROWS + """),
state_counties AS (SELECT DISTINCT split_part(name, ',', 1) AS county FROM acs_estimates WHERE starts_with(geoid, '36')),
pop AS (
  SELECT c.county, g.age_group, CAST(coalesce(p.population, 0) AS BIGINT) AS population
  FROM state_counties c CROSS JOIN groups4 g
  LEFT JOIN grp_pop p ON p.county = c.county AND p.age_group = g.age_group
),
pop_table AS (
  SELECT county, age_group, population,
         CAST(sum(population) OVER (PARTITION BY county) AS BIGINT) AS county_population,
         CASE WHEN sum(population) OVER (PARTITION BY county) = 0 THEN NULL
              ELSE population / sum(population) OVER (PARTITION BY county) END AS share
  FROM pop
)"""

PANEL_CTE = (
    """WITH
stays AS (
  SELECT DISTINCT record_id, zip, age_band, season, admit_month, rsv, rsv_prim FROM case_records
),
kept AS (
  SELECT admit_month AS period, zip, """
    + GROUP_EXPR
    + """ AS age_group, """
    + CASE_EXPR
    + """ AS c
  FROM stays
  WHERE season IN ("""
    + SEASONS
    + """) AND zip IS NOT NULL AND age_band IN ("""
    + BANDS
    + """)
),"""
    + ZONE_MAP_CTE
    + """,
counts AS (
  SELECT k.period, z.county, k.age_group, sum(k.c) AS n, count(*) AS records
  FROM kept k JOIN zmap z ON z.zone = k.zip
  WHERE z.county IN ("""
    + COUNTIES
    + """)
  GROUP BY ALL
),"""
    + POP_CTE
    + """,
cal AS (
  SELECT CAST(d AS DATE) AS period, CAST(date_diff('month', DATE '2004-07-01', CAST(d AS DATE)) + 1 AS INTEGER) AS epoch
  FROM generate_series(TIMESTAMP '2004-07-01', TIMESTAMP '2014-06-01', INTERVAL 1 MONTH) t(d)
),
study_counties(county) AS (VALUES """
    + COUNTY_ROWS
    + """),
panel AS (
  SELECT cal.period, cal.epoch, s.county, g.age_group, s.county || '_' || g.age_group AS label,
         CAST(coalesce(cn.n, 0) AS BIGINT) AS n, CAST(coalesce(p.population, 0) AS BIGINT) AS population
  FROM cal CROSS JOIN study_counties s CROSS JOIN groups4 g
  LEFT JOIN counts cn ON cn.period = cal.period AND cn.county = s.county AND cn.age_group = g.age_group
  LEFT JOIN pop p ON p.county = s.county AND p.age_group = g.age_group
)
"""
)

CASE_FLAG = f"SELECT record_id, rsv, rsv_prim, CAST({CASE_EXPR} AS INTEGER) AS case_flag FROM case_records"

RECODE_AGE_GROUP = f"""
SELECT record_id, age_band, age_group, CAST({LEVEL_EXPR} AS INTEGER) AS level
FROM (SELECT record_id, age_band, {GROUP_EXPR} AS age_group FROM case_records)
"""

COUNT_CASES_BY_ZONE = f"""
WITH stays AS (SELECT DISTINCT record_id, zip, age_band, season, admit_month, rsv, rsv_prim FROM case_records)
SELECT admit_month, zip, age_band, CAST(coalesce(sum({CASE_EXPR}), 0) AS BIGINT) AS n, CAST(count(*) AS BIGINT) AS records
FROM stays WHERE season IN ({SEASONS}) AND zip IS NOT NULL
GROUP BY admit_month, zip, age_band
"""

AMBIGUOUS_ZONES = """
SELECT zcta, CAST(count(DISTINCT county_name) AS BIGINT) AS n_counties
FROM zone_county_xwalk WHERE state_fips = '36' GROUP BY zcta HAVING count(DISTINCT county_name) > 1
"""

RESOLVE_ZONE_COUNTY_MAP = "WITH " + ZONE_MAP_CTE + "\nSELECT zone, county, ambiguous FROM zmap"

ROLLUP_COUNTY = (
    f"WITH stays AS (SELECT DISTINCT record_id, zip, age_band, season, admit_month, rsv, rsv_prim FROM case_records),"
    + ZONE_MAP_CTE
    + f"""
SELECT s.admit_month, z.county, s.age_band, CAST(coalesce(sum({CASE_EXPR}), 0) AS BIGINT) AS n
FROM stays s JOIN zmap z ON z.zone = s.zip
WHERE s.season IN ({SEASONS}) AND s.zip IS NOT NULL AND z.county IN ({COUNTIES})
GROUP BY ALL
"""
)

ROLLUP_AGE_GROUP = f"""
WITH rc AS ({ROLLUP_COUNTY})
SELECT admit_month, age_group, CAST({LEVEL_EXPR} AS INTEGER) AS level, CAST(sum(n) AS BIGINT) AS n
FROM (SELECT admit_month, {GROUP_EXPR} AS age_group, n FROM rc)
GROUP BY admit_month, age_group
"""

KEY_DOMAINS = f"""
WITH c AS (SELECT DISTINCT county AS value FROM ({ROLLUP_COUNTY}) WHERE county IS NOT NULL),
g AS (SELECT DISTINCT age_group AS value FROM ({ROLLUP_AGE_GROUP}) WHERE age_group IS NOT NULL)
SELECT 'county' AS dimension, value, CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS position,
       CAST((SELECT count(*) FROM c) AS INTEGER) AS size FROM c
UNION ALL
SELECT 'age_group', value,
       CAST(row_number() OVER (ORDER BY CASE value WHEN 'under 5' THEN 1 WHEN '5-19' THEN 2 WHEN '20-59' THEN 3 ELSE 4 END) AS INTEGER),
       CAST((SELECT count(*) FROM g) AS INTEGER) FROM g
"""

DECODE_CENSUS_BANDS = """
WITH b AS (
  SELECT split_part(name, ',', 1) AS county, CAST(substr(variable, 8) AS INTEGER) AS code, estimate
  FROM acs_estimates WHERE starts_with(geoid, '36')
),
m AS (SELECT county, CASE WHEN code >= 27 THEN code - 24 ELSE code END AS m, estimate FROM b
      WHERE code BETWEEN 3 AND 25 OR code BETWEEN 27 AND 49)
SELECT county,
       CAST(CASE WHEN m <= 5 THEN m - 2 WHEN m <= 7 THEN 4 WHEN m <= 10 THEN 5 WHEN m <= 17 THEN m - 5
                 WHEN m <= 19 THEN 13 WHEN m <= 21 THEN 14 ELSE m - 7 END AS INTEGER) AS band,
       CAST(sum(estimate) AS BIGINT) AS population
FROM m GROUP BY ALL
"""

BUILD_POPULATION_TABLE = "WITH " + POP_CTE.lstrip() + "\nSELECT county, age_group, population, county_population, share FROM pop_table"

SHARE_WITHIN_COUNTY = BUILD_POPULATION_TABLE

POPULATION_BY_GROUP = (
    "WITH "
    + POP_CTE.lstrip()
    + f"""
SELECT county, age_group, population FROM pop
UNION ALL
SELECT NULL, age_group, CAST(sum(population) AS BIGINT) FROM pop WHERE county IN ({COUNTIES}) GROUP BY age_group
UNION ALL
SELECT NULL, NULL, CAST(sum(population) AS BIGINT) FROM pop WHERE county IN ({COUNTIES})
"""
)

SHARE_OF_TOTAL = (
    "WITH "
    + POP_CTE.lstrip()
    + f""",
study_counties(county) AS (VALUES {COUNTY_ROWS}),
u AS (
  SELECT s.county, g.age_group, CAST(coalesce(p.population, 0) AS BIGINT) AS population
  FROM study_counties s CROSS JOIN groups4 g LEFT JOIN pop p ON p.county = s.county AND p.age_group = g.age_group
)
SELECT county, age_group, population, population / sum(population) OVER () AS e,
       CASE WHEN population > 0 THEN ln(population / sum(population) OVER ()) END AS log_e
FROM u
"""
)

PARSE_UNIT_LABEL = f"""
WITH n AS (SELECT DISTINCT name, CASE WHEN strpos(name, ', ') > 0 THEN substr(name, 1, strpos(name, ', ') - 1) ELSE name END AS county FROM acs_estimates),
g(age_group, level) AS (VALUES {GROUP_ROWS})
SELECT name, county,
       CASE WHEN ends_with(county, ' County') THEN substr(county, 1, length(county) - 7) ELSE county END AS short,
       county || '_' || age_group AS label,
       split_part(county || '_' || age_group, '_', 1) AS parsed_county,
       substr(county || '_' || age_group, strpos(county || '_' || age_group, '_') + 1) AS parsed_group
FROM n CROSS JOIN g
"""

BUILD_COUNTY_AGE_PANEL = PANEL_CTE + "SELECT period, epoch, county, age_group, label, n, population FROM panel"

BUILD_AREA_AGE_SERIES = (
    PANEL_CTE.rstrip()
    + """,
frac AS (SELECT age_group, CASE WHEN sum(weight) <> 0 THEN sum(rate * weight) / sum(weight) END AS fraction
         FROM reporting_rates GROUP BY age_group)
SELECT p.period, p.epoch, p.age_group, CAST(g.level AS INTEGER) AS level, CAST(sum(p.n) AS BIGINT) AS n,
       CAST(sum(p.population) AS BIGINT) AS population, any_value(f.fraction) AS fraction
FROM panel p JOIN groups4 g ON g.age_group = p.age_group LEFT JOIN frac f ON f.age_group = p.age_group
GROUP BY p.period, p.epoch, p.age_group, g.level
"""
)

PERIOD_TOTALS = (
    PANEL_CTE
    + """SELECT period, NULL::VARCHAR AS age_group, CAST(sum(n) AS BIGINT) AS n FROM panel GROUP BY period
UNION ALL
SELECT period, age_group, CAST(sum(n) AS BIGINT) FROM panel GROUP BY period, age_group
"""
)

HIGH_BURDEN_COUNTIES = (
    PANEL_CTE
    + """, m AS (SELECT county, period, CAST(sum(n) AS BIGINT) AS n FROM panel GROUP BY county, period),
t AS (SELECT county, CAST(sum(n) AS BIGINT) AS total FROM m GROUP BY county HAVING sum(n) > 500)
SELECT m.county, m.period, m.n, t.total FROM m JOIN t USING (county)
"""
)

INCIDENCE_CTE = (
    PANEL_CTE
    + """, u AS (SELECT county, age_group, CAST(sum(n) AS BIGINT) AS cases, CAST(max(population) AS BIGINT) AS population
          FROM panel GROUP BY county, age_group),
both_rows AS (
  SELECT county, age_group, cases, population FROM u
  UNION ALL
  SELECT county, NULL, CAST(sum(cases) AS BIGINT), CAST(sum(population) AS BIGINT) FROM u GROUP BY county
),
inc AS (
  SELECT county, age_group, cases, population,
         CASE WHEN population = 0 THEN NULL ELSE cases / (population / 100000.0 * (120 / 12.0)) END AS incidence
  FROM both_rows
)
"""
)

ANNUAL_INCIDENCE = INCIDENCE_CTE + "SELECT county, age_group, cases, population, incidence FROM inc"

COUNT_RANGE = (
    PANEL_CTE
    + """SELECT age_group, CAST(min(n) AS BIGINT) AS min_n, CAST(max(n) AS BIGINT) AS max_n,
       CAST(count(*) FILTER (WHERE n = 0) AS BIGINT) AS zero_cells FROM panel GROUP BY age_group
UNION ALL
SELECT NULL, CAST(min(n) AS BIGINT), CAST(max(n) AS BIGINT), CAST(count(*) FILTER (WHERE n = 0) AS BIGINT) FROM panel
"""
)

LAGGED_COUNTS = (
    PANEL_CTE
    + """SELECT period, county, age_group, n,
       lag(n) OVER (PARTITION BY county, age_group ORDER BY period) AS prev_n
FROM panel
"""
)

INCIDENCE_MAP = (
    INCIDENCE_CTE
    + """SELECT i.county, i.age_group, s.rings, i.population, i.incidence
FROM inc i LEFT JOIN county_shapes s ON s.county_name = i.county
WHERE i.age_group IS NOT NULL
"""
)

PIVOT_WIDE_PANEL = (
    PANEL_CTE
    + """SELECT period, map_from_entries(list({'k': label, 'v': n} ORDER BY label)) AS counts FROM panel GROUP BY period
"""
)

SERIES_VECTORS = (
    PANEL_CTE
    + """, s AS (
  SELECT county, age_group, epoch, n, population FROM panel
  UNION ALL
  SELECT 'all', age_group, epoch, CAST(sum(n) AS BIGINT), CAST(sum(population) AS BIGINT) FROM panel GROUP BY age_group, epoch
)
SELECT county, age_group, list(n ORDER BY epoch) AS counts, CAST(max(population) AS BIGINT) AS population
FROM s GROUP BY county, age_group
"""
)

ORDERED_PANEL_PREVIEW = (
    PANEL_CTE
    + """, o AS (
  SELECT p.*, row_number() OVER (ORDER BY g.level, p.county, p.period) AS pos FROM panel p JOIN groups4 g USING (age_group)
)
SELECT CAST(pos AS INTEGER) AS position, period, county, age_group, n FROM o WHERE pos <= 6
"""
)

COUNTY_SEASON_TOTALS = (
    PANEL_CTE
    + """, s AS (
  SELECT *, CAST(year(period) - CASE WHEN month(period) < 7 THEN 1 ELSE 0 END AS INTEGER) AS y FROM panel
),
l AS (SELECT *, CAST(y AS VARCHAR) || '/' || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0') AS season FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY season, county, age_group ORDER BY n DESC, period) AS rk FROM l)
SELECT season, county, age_group, CAST(sum(n) AS BIGINT) AS cases,
       CAST(max(CASE WHEN rk = 1 AND n > 0 THEN month(period) END) AS INTEGER) AS peak_month,
       CASE WHEN max(population) = 0 THEN NULL ELSE sum(n) / (max(population) / 100000.0) END AS incidence
FROM r GROUP BY season, county, age_group
"""
)

TOP_ZONES_BY_CASES = (
    PANEL_CTE
    + """, zc AS (
  SELECT z.county, k.zip AS zone, CAST(coalesce(sum(k.c), 0) AS BIGINT) AS cases
  FROM kept k JOIN zmap z ON z.zone = k.zip WHERE z.county IN ("""
    + COUNTIES
    + """) GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY county ORDER BY cases DESC, zone) AS rk,
             sum(cases) OVER (PARTITION BY county) AS county_cases FROM zc)
SELECT county, CAST(rk AS INTEGER) AS rank, zone, cases,
       CASE WHEN county_cases = 0 THEN NULL ELSE cases / county_cases END AS share
FROM r WHERE rk <= 5
"""
)

REPORTING_FRACTION = f"""
SELECT age_group, CAST({LEVEL_EXPR} AS INTEGER) AS level,
       CASE WHEN sum(weight) <> 0 THEN sum(rate * weight) / sum(weight) END AS fraction
FROM reporting_rates GROUP BY age_group
"""

RECORD_QUALITY_REPORT = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at) AS copy_no FROM case_records),
known AS (SELECT DISTINCT zcta FROM zone_county_xwalk),
t AS (
  SELECT admit_month, 'repeat' AS problem FROM r WHERE copy_no > 1
  UNION ALL SELECT admit_month, 'null_zip' FROM case_records WHERE zip IS NULL
  UNION ALL SELECT admit_month, 'null_age_band' FROM case_records WHERE age_band IS NULL
  UNION ALL SELECT admit_month, 'null_season' FROM case_records WHERE season IS NULL
  UNION ALL SELECT admit_month, 'null_flag' FROM case_records WHERE rsv IS NULL OR rsv_prim IS NULL
  UNION ALL SELECT admit_month, 'unknown_zone' FROM case_records WHERE zip IS NOT NULL AND zip NOT IN (SELECT zcta FROM known)
  UNION ALL SELECT admit_month, 'off_window' FROM case_records WHERE admit_month < DATE '2004-07-01' OR admit_month > DATE '2014-06-01'
  UNION ALL SELECT admit_month, 'prim_without_any' FROM case_records WHERE rsv_prim = 1 AND rsv = 0
)
SELECT admit_month, problem, CAST(count(*) AS BIGINT) AS rows FROM t GROUP BY admit_month, problem
"""

LOAD_LAG_PROFILE = f"""
WITH s AS (SELECT DISTINCT record_id, season, admit_month, loaded_at, rsv, rsv_prim FROM case_records),
l AS (SELECT season, CAST(date_diff('day', admit_month, CAST(loaded_at AS DATE)) AS INTEGER) AS lag, {CASE_EXPR} AS c FROM s),
r AS (SELECT season, lag, c, row_number() OVER (PARTITION BY season ORDER BY lag) AS rk, count(*) OVER (PARTITION BY season) AS cnt FROM l)
SELECT season, CAST(count(*) AS BIGINT) AS records,
       CAST(min(lag) FILTER (WHERE rk >= 0.5 * cnt) AS INTEGER) AS p50,
       CAST(min(lag) FILTER (WHERE rk >= 0.95 * cnt) AS INTEGER) AS p95,
       CAST(count(*) FILTER (WHERE lag > 180) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE lag > 180 AND c = 1) AS BIGINT) AS late_cases
FROM r GROUP BY season
"""

CO_DIAGNOSES = f"""
WITH s AS (SELECT DISTINCT record_id, {GROUP_EXPR} AS age_group, {CASE_EXPR} AS c, dx_codes FROM case_records),
k AS (SELECT * FROM s WHERE age_group IS NOT NULL AND c IS NOT NULL),
t AS (SELECT age_group, sum(c) AS with_it, sum(1 - c) AS without FROM k GROUP BY age_group),
d AS (SELECT age_group, c, unnest(list_distinct(dx_codes)) AS code FROM k),
n AS (SELECT age_group, code, sum(c) AS cases, sum(1 - c) AS others FROM d GROUP BY age_group, code)
SELECT age_group, code, CAST(cases AS BIGINT) AS cases, CAST(others AS BIGINT) AS others, cases / nullif(with_it, 0) AS case_share,
       others / nullif(without, 0) AS other_share, (cases / nullif(with_it, 0)) / nullif(others / nullif(without, 0), 0) AS ratio
FROM n JOIN t USING (age_group)
"""

NOWCAST_LATE_CASES = f"""
WITH s AS (SELECT DISTINCT record_id, date_trunc('month', admit_month)::DATE AS m, {GROUP_EXPR} AS age_group, {CASE_EXPR} AS c, loaded_at FROM case_records),
k AS (
  SELECT *, greatest(date_diff('month', m, loaded_at), 0) AS delay, date_diff('month', m, DATE '2013-01-01') - 1 AS age
  FROM s WHERE c = 1 AND age_group IS NOT NULL AND m < DATE '2013-01-01'
),
f AS (
  SELECT j, coalesce(count(*) FILTER (WHERE delay <= j) / nullif(count(*) FILTER (WHERE delay <= j - 1), 0), 1) AS f
  FROM k, range(0, (SELECT max(age) + 1 FROM k)) r(j) WHERE age >= j GROUP BY j
),
u AS (SELECT m, age_group, age, count(*) FILTER (WHERE loaded_at < DATE '2013-01-01') AS observed, count(*) AS final FROM k GROUP BY ALL),
p AS (SELECT u.*, coalesce((SELECT product(f) FROM f WHERE j > age), 1) AS factor FROM u)
SELECT m AS admit_month, age_group, observed, factor, observed * factor AS expected, final FROM p
"""

STUDY_REPORT = (
    PANEL_CTE
    + """, c AS (
  SELECT coalesce(county, 'all') AS county, coalesce(age_group, 'all') AS age_group, period, sum(n) AS n, sum(population) AS population
  FROM panel GROUP BY GROUPING SETS ((period, county, age_group), (period, county), (period, age_group), (period))
),
t AS (
  SELECT county, age_group, CASE WHEN month(period) >= 7 THEN year(period) ELSE year(period) - 1 END AS y, sum(n) AS n, max(population) AS population
  FROM c GROUP BY ALL
)
SELECT county, age_group, CAST(sum(n) AS BIGINT) AS cases, CAST(max(population) AS BIGINT) AS population,
       sum(n) / nullif(max(population) / 100000 * 10, 0) AS incidence,
       CASE WHEN sum(n) > 0 THEN arg_min(y || '/' || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0'), y - 10000 * n) END AS top_season
FROM t GROUP BY county, age_group
"""
)
