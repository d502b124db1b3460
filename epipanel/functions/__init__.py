"""Column expressions used by the operators; all run inside the JVM."""

from epipanel.functions.calendar import epoch_of, month_calendar
from epipanel.functions.cases import case_flag, level_of, recode_age_group, season_label, strict_case_flag
from epipanel.functions.labels import before_first, label_county, label_group, strip_suffix, unit_label
from epipanel.functions.mathx import (
    annual_cos,
    annual_sin,
    haversine_m,
    lgamma,
    log_factorial,
    logistic_phase,
    negbin_logpmf,
    phase_to_month,
    poisson_logpmf,
    safe_div,
)

__all__ = [
    "annual_cos",
    "annual_sin",
    "before_first",
    "case_flag",
    "epoch_of",
    "haversine_m",
    "label_county",
    "label_group",
    "level_of",
    "lgamma",
    "log_factorial",
    "logistic_phase",
    "month_calendar",
    "negbin_logpmf",
    "phase_to_month",
    "poisson_logpmf",
    "recode_age_group",
    "safe_div",
    "season_label",
    "strict_case_flag",
    "strip_suffix",
    "unit_label",
]
