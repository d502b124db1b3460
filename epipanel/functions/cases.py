"""Column expressions for stay records: case flags, age groups, seasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from epipanel.study import BAND_TO_GROUP, GROUPS


def case_flag(rsv: Column | str = "rsv", rsv_prim: Column | str = "rsv_prim") -> Column:
    """1 if either flag is 1; 0 if both are known and neither is 1; else null.

    Three-valued: a missing flag leaves the record undecided unless the other
    flag already marks it as a case.
    """
    a = F.col(rsv) if isinstance(rsv, str) else rsv
    b = F.col(rsv_prim) if isinstance(rsv_prim, str) else rsv_prim
    return (
        F.when((a == 1) | (b == 1), F.lit(1))
        .when(a.isNotNull() & b.isNotNull(), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def strict_case_flag(rsv: Column | str = "rsv", rsv_prim: Column | str = "rsv_prim") -> Column:
    """1 if either flag is 1; 0 only if both are exactly 0; else null."""
    a = F.col(rsv) if isinstance(rsv, str) else rsv
    b = F.col(rsv_prim) if isinstance(rsv_prim, str) else rsv_prim
    return (
        F.when((a == 1) | (b == 1), F.lit(1))
        .when((a == 0) & (b == 0), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def recode_age_group(band: Column | str = "age_band", mapping: dict[str, str] | None = None) -> Column:
    """Record age band -> study group by exact text; anything else -> null."""
    mapping = BAND_TO_GROUP if mapping is None else mapping
    c = F.col(band) if isinstance(band, str) else band
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(lookup, c)


def level_of(value: Column | str, levels: Sequence[str] = GROUPS) -> Column:
    """1-based position of ``value`` in ``levels``; null for unknown or null values."""
    c = F.col(value) if isinstance(value, str) else value
    pos = F.array_position(F.array(*[F.lit(x) for x in levels]), c).cast("int")
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(F.nullif(pos, F.lit(0)))


def season_label(month: Column | str) -> Column:
    """July-to-June season label of a date, such as ``2004/05``."""
    c = F.col(month) if isinstance(month, str) else month
    y = F.year(c) - F.when(F.month(c) < 7, 1).otherwise(0)
    return F.concat(y.cast("string"), F.lit("/"), F.lpad(((y + 1) % 100).cast("string"), 2, "0"))
