"""Unit labels: compose ``<county>_<group>`` and split it again; strip name affixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def unit_label(county: Column | str, group: Column | str) -> Column:
    return F.concat(_c(county), F.lit("_"), _c(group))


def label_county(label: Column | str) -> Column:
    """Text before the first underscore."""
    return F.substring_index(_c(label), "_", 1)


def label_group(label: Column | str) -> Column:
    """Text after the first underscore."""
    c = _c(label)
    return F.substring(c, F.instr(c, "_") + 1, F.length(c))


def strip_suffix(value: Column | str, suffix: str) -> Column:
    """Remove one trailing ``suffix`` if present."""
    c = _c(value)
    return F.when(c.endswith(suffix), F.substring(c, F.lit(1), F.length(c) - len(suffix))).otherwise(c)


def before_first(value: Column | str, sep: str) -> Column:
    """Text before the first ``sep``, or the whole text when ``sep`` is absent."""
    c = _c(value)
    pos = F.instr(c, sep)
    return F.when(pos > 0, F.substring(c, F.lit(1), pos - 1)).otherwise(c)
