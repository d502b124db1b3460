"""Stored panels of many infections: fits of the spread model, and what the fits say.

One row holds one infection: its panel as a dense array, and once fitted its estimates with
their covariance. That is a fixed size set by the study, so any number of infections is
spread evenly over tasks, and every report is one pass over the stored fits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.functions.special import negbin_logpmf
from epipanel.operators import spread
from epipanel.operators.population import share_of_total
from epipanel.operators.spatial import within
from epipanel.session import run_dir, write_table
from epipanel.study import DEFAULT_STUDY, Study, season_of

UNREACHABLE = 99

FIT = "converged boolean, loglik double, estimates array<double>, covariance array<double>"


def study_setting(acs: DataFrame, hops: DataFrame, block: DataFrame, study: Study = DEFAULT_STUDY) -> spread.Setting:
    """Population shares, hops and contacts of the study's units, whose number the study fixes."""
    counties, groups = study.sorted_counties, list(study.groups)
    e = np.zeros((len(counties), len(groups)))
    for row in share_of_total(acs, study).select("r", "g", "e").collect():
        e[row.r, row.g] = row.e or 0
    apart = np.full((len(counties),) * 2, UNREACHABLE)
    for row in within(hops, counties).collect():
        apart[counties.index(row.src_county), counties.index(row.dst_county)] = row.hops
    contacts = np.zeros((len(groups),) * 2)
    for row in block.collect():
        contacts[groups.index(row.src_group), groups.index(row.dst_group)] = row.share or 0
    return spread.Setting(tuple(counties), tuple(groups), e, apart, contacts)


def dense_panels(counts: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """One row per infection: ``cells``, its counts with their places in months x counties x groups.

    Rows outside of the study's months, counties and groups are ignored; an infection
    with no others still has a row.
    """
    spark = counts.sparkSession
    month = (F.year("period") - study.start.year) * 12 + F.month("period") - study.start.month
    county = F.array_position(F.array(*map(F.lit, study.sorted_counties)), F.col("county")) - 1
    group = F.array_position(F.array(*map(F.lit, study.groups)), F.col("age_group")) - 1
    known = (F.dayofmonth("period") == 1) & month.between(0, study.n_months - 1) & (county >= 0) & (group >= 0)
    cell = ((month * len(study.counties) + county) * len(study.groups) + group).cast("int")
    rows = counts.groupBy("infection_id").agg(F.collect_list(F.when(known, F.struct(cell.alias("cell"), "n"))).alias("cells"))
    stored = write_table(rows, run_dir(spark, "panels"))
    number = stored.count()
    tasks = min(number, max(number // 20, spark.sparkContext.defaultParallelism))
    return stored.repartition(max(tasks, 1))


def _counts(cells: np.ndarray, study: Study) -> np.ndarray:
    counts = np.zeros((study.n_months, len(study.counties), len(study.groups)))
    for cell in cells:
        counts.flat[cell["cell"]] = cell["n"]
    return counts


def each(panels: DataFrame, report: Callable[..., pd.DataFrame], schema: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Rows that ``report(counts, row)`` makes of every infection, with its id in front."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                rows = report(_counts(row.cells, study), row)
                rows.insert(0, "infection_id", row.infection_id)
                yield rows

    return panels.mapInPandas(run, f"infection_id long, {schema}")


def fit_panels(panels: DataFrame, setting: spread.Setting, study: Study = DEFAULT_STUDY) -> DataFrame:
    """The spread model fitted to every panel: the panels' rows with ``converged``, ``loglik``,
    ``estimates`` and ``covariance`` added, the last three null without a finite maximum. Stored once, so reports share the fits."""

    def report(counts: np.ndarray, row: tuple) -> pd.DataFrame:
        top = spread.fit(setting, counts)[1]
        found = [True, top.value, top.theta, top.covariance().ravel()] if top.converged else [False, None, None, None]
        return pd.DataFrame([[row.cells, *found]], columns=["cells", "converged", "loglik", "estimates", "covariance"])

    fits = each(panels, report, f"cells {panels.schema['cells'].dataType.simpleString()}, {FIT}", study)
    return write_table(fits, run_dir(panels.sparkSession, "fits"))


def spread_summary(fits: DataFrame, setting: spread.Setting, study: Study = DEFAULT_STUDY) -> DataFrame:
    """How far and how strongly each infection spreads: distance decay, sources of the cases, growth by spread alone."""
    columns = ["converged", "loglik", "aic", "rho", "endemic", "within", "between", "max_ev"]

    def report(counts: np.ndarray, row: tuple) -> pd.DataFrame:
        if not row.converged:
            return pd.DataFrame([[False, *[None] * 7]], columns=columns)
        likelihood = spread.Likelihood(setting, counts, spread.Model())
        means, units = likelihood.means(row.estimates), setting.e.size
        shares = [part.sum() / means.total.sum() for part in (means.endemic, means.within, means.between)]
        growth = np.abs(np.linalg.eigvals(likelihood.transmission(row.estimates).reshape(units, units))).max()
        rho = row.estimates[likelihood.terms.index("rho")]
        return pd.DataFrame([[True, row.loglik, 2 * len(row.estimates) - 2 * row.loglik, rho, *shares, growth]], columns=columns)

    return each(fits, report, "converged boolean, " + ", ".join(f"{c} double" for c in columns[1:]), study)


def spread_coefficients(fits: DataFrame, setting: spread.Setting, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Every coefficient on its natural scale, with the standard error by the delta method.

    Overdispersion of 0 has no error.
    """

    def report(counts: np.ndarray, row: tuple) -> pd.DataFrame:
        terms = spread.Likelihood(setting, counts, spread.Model()).terms
        at = {term: i for i, term in enumerate(terms)}
        theta, covariance = row.estimates, np.reshape(row.covariance, (len(terms),) * 2)
        rows = []

        def add(term: str, value: float, slopes: dict[str, float]) -> None:
            places, slope = [at[t] for t in slopes], np.array(list(slopes.values()))
            rows.append((term, value, np.sqrt(slope @ covariance[np.ix_(places, places)] @ slope)))

        for term, value in zip(terms, theta, strict=True):
            if term in ("epi:log_e", "rho"):
                add(term, value, {term: 1})
            elif not term.startswith(("end:sin", "end:cos")):
                add(term.removeprefix("log_"), np.exp(value), {term: np.exp(value)})
        for group in setting.groups:
            sine, cosine = f"end:sin:{group}", f"end:cos:{group}"
            a, b = theta[at[sine]], theta[at[cosine]]
            size = np.hypot(a, b)
            add(f"amplitude:{group}", size, {sine: a / size, cosine: b / size})
            add(f"shift:{group}", np.arctan2(b, a), {sine: -b / size**2, cosine: a / size**2})
        return pd.DataFrame(rows, columns=["term", "estimate", "se"])

    return each(fits.where("converged"), report, "term string, estimate double, se double", study)


def monthly_sources(fits: DataFrame, setting: spread.Setting, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Fitted cases of every month from the second on by source, overall, by group and by county."""
    months = study.months[1:]

    def report(counts: np.ndarray, row: tuple) -> pd.DataFrame:
        means = spread.Likelihood(setting, counts, spread.Model()).means(row.estimates)
        parts = {"endemic": means.endemic, "within": means.within, "between": means.between, "observed": counts[1:].astype(np.int64)}
        tables = []
        for grain, keys, axes in (("all", [None], (1, 2)), ("group", setting.groups, 1), ("county", setting.counties, 2)):
            values = {name: part.sum(axes).ravel() for name, part in parts.items()}
            tables.append(pd.DataFrame({"period": np.repeat(months, len(keys)), "grain": grain, "key": list(keys) * len(months), **values}))
        return pd.concat(tables)

    schema = "period date, grain string, key string, endemic double, within double, between double, observed long"
    return each(fits.where("converged"), report, schema, study)


def sources_of_cases(fits: DataFrame, setting: spread.Setting, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Fitted cases that each group, or county, brought about in every other; a null source is the seasonal baseline."""

    def report(counts: np.ndarray, row: tuple) -> pd.DataFrame:
        likelihood = spread.Likelihood(setting, counts, spread.Model())
        before = counts[:-1].sum(0)
        caused = before[:, :, None, None] * likelihood.transmission(row.estimates)
        baseline = likelihood.means(row.estimates).endemic.sum(0)
        rows = []
        for grain, names, axes, rest in (("group", setting.groups, (0, 2), 0), ("county", setting.counties, (1, 3), 1)):
            cases = np.vstack([baseline.sum(rest), caused.sum(axes)])
            shares = cases / cases.sum(0)
            sources = np.concatenate([[0], before.sum(rest)])
            for i, source in enumerate([None, *names]):
                for j, name in enumerate(names):
                    rows.append((grain, source, name, cases[i, j], shares[i, j], cases[i, j] / sources[i] if sources[i] else None))
        return pd.DataFrame(rows, columns=["grain", "source", "destination", "cases", "share", "per_case"])

    return each(fits.where("converged"), report, "grain string, source string, destination string, cases double, share double, per_case double", study)


def season_outlook(fits: DataFrame, setting: spread.Setting, study: Study = DEFAULT_STUDY, months: int = 12) -> DataFrame:
    """Mean and standard deviation of the cases in the months after the panel, per group and for all.

    Cases of the forecast months are random and feed the months after them, so the
    covariance of all units is carried from month to month.
    """
    ahead = [pd.Timestamp(study.end) + pd.DateOffset(months=i + 1) for i in range(months)]

    def report(counts: np.ndarray, row: tuple) -> pd.DataFrame:
        likelihood = spread.Likelihood(setting, counts, spread.Model())
        beta, *_, psi = likelihood.split(np.array(row.estimates))
        x, _ = spread.design(setting, study.n_months + np.arange(months))
        baseline = (setting.e * np.exp(x @ beta)).reshape(months, -1)
        units, groups = setting.e.size, len(setting.groups)
        passed = likelihood.transmission(row.estimates).reshape(units, units).T
        over = np.tile(psi, len(setting.counties))
        of_group = np.tile(np.eye(groups), (len(setting.counties), 1))
        sums = np.hstack([of_group, np.ones((units, 1))])
        mean, covariance, rows = counts[-1].ravel(), np.zeros((units, units)), []
        for month, endemic in zip(ahead, baseline, strict=True):
            mean, covariance = endemic + passed @ mean, passed @ covariance @ passed.T
            covariance = covariance + np.diag(mean + over * (mean**2 + np.diag(covariance)))
            sd = np.sqrt(np.einsum("ui,uv,vi->i", sums, covariance, sums))
            rows += [(month.date(), *cells) for cells in zip([*setting.groups, "all"], mean @ sums, sd, strict=True)]
        return pd.DataFrame(rows, columns=["period", "age_group", "expected", "sd"])

    return each(fits.where("converged"), report, "period date, age_group string, expected double, sd double", study)


def contact_powers(fits: DataFrame, setting: spread.Setting, study: Study = DEFAULT_STUDY) -> DataFrame:
    """The power of the contact matrix that fits each infection best, fitted together with all other parameters."""
    columns = ["converged", "kappa", "rho", "loglik", "aic", "aic_plain", "better"]

    def report(counts: np.ndarray, row: tuple) -> pd.DataFrame:
        none = pd.DataFrame([[False, *[None] * 6]], columns=columns)
        if not row.converged:
            return none
        plain = spread.Maximum(np.array(row.estimates), row.loglik, np.zeros(0), True)
        likelihood, top = spread.fit(setting, counts, spread.Model(power=True), base=plain)
        if not top.converged:
            return none
        rho, kappa = (top.theta[likelihood.terms.index(name)] for name in ("rho", "kappa"))
        aic, aic_plain = (2 * len(m.theta) - 2 * m.value for m in (top, plain))
        return pd.DataFrame([[True, kappa, rho, top.value, aic, aic_plain, aic < aic_plain]], columns=columns)

    schema = "converged boolean, kappa double, rho double, loglik double, aic double, aic_plain double, better boolean"
    return each(fits, report, schema, study)


def forecast_skill(panels: DataFrame, setting: spread.Setting, study: Study = DEFAULT_STUDY, months: int = 12) -> DataFrame:
    """Forecasts of the last months, one month ahead, from fits to the months before, with and without spread."""
    last = study.n_months - months

    def report(counts: np.ndarray, row: tuple) -> pd.DataFrame:
        rows, base = [], None
        for name, model in (("endemic", spread.Model(spread=False)), ("spread", spread.Model())):
            likelihood, top = spread.fit(setting, counts, model, last, base)
            base = top
            if top.converged:
                mean, seen = likelihood.means(top.theta).total[last - 1 :], counts[last:]
                score = -negbin_logpmf(seen, mean, likelihood.split(top.theta)[-1]).mean()
                rows.append((name, mean.sum(), int(seen.sum()), score))
        return pd.DataFrame(rows, columns=["model", "expected", "observed", "log_score"])

    return each(panels, report, "model string, expected double, observed long, log_score double", study)


def local_outbreaks(panels: DataFrame, hops: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """The area and span of months of each season whose cases exceed most what the season's totals suggest.

    Areas are all counties within some number of hops of one of them; spans are months in
    a row. Whole study areas and whole seasons are left out. Expected cases follow from
    each group's cases in the area over the season and in all counties over the span.
    """
    counties = study.sorted_counties
    apart = np.full((len(counties),) * 2, UNREACHABLE)
    for edge in within(hops, counties).collect():
        apart[counties.index(edge.src_county), counties.index(edge.dst_county)] = edge.hops
    np.fill_diagonal(apart, 0)
    sets = {tuple(np.flatnonzero(row <= h)) for row in apart for h in np.unique(row)}
    areas = sorted(area for area in sets if len(area) < len(counties))
    inside = np.array([[c in area for c in range(len(counties))] for area in areas], float)
    months = study.months
    labels = np.array([season_of(m.year, m.month) for m in months])

    def report(counts: np.ndarray, row: tuple) -> pd.DataFrame:
        rows = []
        for season in dict.fromkeys(labels):
            at = np.flatnonzero(labels == season)
            cases = counts[at]
            spans = [(i, j) for i in range(len(at)) for j in range(i, len(at)) if j - i + 1 < len(at)]
            during = np.array([[i <= m <= j for m in range(len(at))] for i, j in spans], float)
            local = np.einsum("ac,tcg->atg", inside, cases)
            observed = (during @ local.sum(2).T).astype(float)  # spans x areas
            total = cases.sum((0, 1))
            seen = total > 0
            expected = np.einsum("sg,ag->sa", (during @ cases.sum(1))[:, seen] / total[seen], local.sum(1)[:, seen])
            every = total.sum()
            with np.errstate(all="ignore"):
                score = _log_part(observed, expected) + _log_part(every - observed, every - expected)
            score = np.where(observed - expected > 1e-9, score, -np.inf)
            if not np.isfinite(score).any():
                continue
            s, a = np.nonzero(score >= score.max() - 1e-9)
            s, a = min(zip(s, a, strict=True), key=lambda k: (spans[k[0]], areas[k[1]]))
            first, last = (months[at[m]] for m in spans[s])
            rows.append((season, [counties[c] for c in areas[a]], first, last, int(observed[s, a]), expected[s, a], score[s, a]))
        return pd.DataFrame(rows, columns=["season", "counties", "first_month", "last_month", "observed", "expected", "score"])

    schema = "season string, counties array<string>, first_month date, last_month date, observed long, expected double, score double"
    return each(panels, report, schema, study)


def _log_part(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """``observed * ln(observed / expected)``, 0 where nothing was observed."""
    return np.where(observed > 0, observed * np.log(observed / expected), 0)
