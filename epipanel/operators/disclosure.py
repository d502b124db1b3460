"""Hiding small counts in published tables.

A month's table has a row per county and one for their sum, and a column per age group
and one for theirs. Every row and every column says that its last count is the sum of
the others. Draw a line between row and column for each hidden count: a hidden
count can be worked out exactly if its line is on no closed path. So each small count
must lie on a closed path of hidden ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def can_be_worked_out(hidden: np.ndarray) -> np.ndarray:
    """Which hidden cells of a table with sums follow from the shown ones: those whose removal parts their row from their column."""
    rows, columns = hidden.shape
    found = np.zeros_like(hidden)
    for r, c in zip(*np.nonzero(hidden), strict=True):
        rest = hidden.copy()
        rest[r, c] = False
        seen_rows, seen_columns = np.arange(rows) == r, np.zeros(columns, bool)
        while True:
            reached = rest[seen_rows].any(0)
            if (reached == seen_columns).all():
                break
            seen_columns = reached
            seen_rows = seen_rows | rest[:, seen_columns].any(1)
        found[r, c] = not seen_columns[c]
    return found


def hide_small(table: np.ndarray, limit: int) -> np.ndarray:
    """Which cells to hide so that no count from 1 to ``limit`` is shown or can be worked out.

    Starts with all hidden and shows one count after the other, the largest first, wherever
    that gives no small count away. Showing more only makes more follow, so a count
    that had to stay hidden once has to in the end, and nothing is hidden needlessly.
    """
    small = (table >= 1) & (table <= limit)
    hidden = np.full(table.shape, small.any())
    for cell in np.argsort(-table, axis=None, kind="stable"):
        if hidden.flat[cell] and not small.flat[cell]:
            hidden.flat[cell] = False
            if (can_be_worked_out(hidden) & small).any():
                hidden.flat[cell] = True
    return hidden


def publishable(counts: DataFrame, counties: Sequence[str], groups: Sequence[str], limit: int = 10) -> DataFrame:
    """Counts per period, county and age group with their sums ('all'), null where hidden.

    ``counts`` has period, county, age_group and n for every cell. A task works on one period's table at a time.
    """
    rows, columns = [*counties, "all"], [*groups, "all"]

    def run(month: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((len(rows), len(columns)), np.int64)
        np.add.at(table, (month["county"].map(rows.index), month["age_group"].map(columns.index)), month["n"])
        table[-1] = table.sum(0)
        table[:, -1] = table.sum(1)
        shown = pd.Series(table.ravel(), dtype="Int64").mask(hide_small(table, limit).ravel())
        return pd.DataFrame({"period": month["period"].iloc[0], "county": np.repeat(rows, len(columns)), "age_group": columns * len(rows), "n": shown})

    known = counts.where(F.col("county").isin(list(counties)) & F.col("age_group").isin(list(groups)))
    return known.select("period", "county", "age_group", "n").groupBy("period").applyInPandas(run, "period date, county string, age_group string, n long")
