"""Age contact structure: band blocks summed to study groups, scenarios, matrix powers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.census import band_group
from epipanel.functions.mathx import safe_div
from epipanel.study import GROUPS


def contact_block_sum(contact_rates: DataFrame) -> DataFrame:
    """Contacts summed over band blocks on both axes (no population weights), and
    each source group's row normalised to one: src_group, dst_group, contacts, share."""
    blocks = contact_rates.groupBy(
        band_group("src_band").alias("src_group"), band_group("dst_band").alias("dst_group")
    ).agg(F.sum("contacts").alias("contacts"))
    row = Window.partitionBy("src_group")
    return blocks.withColumn("share", safe_div(F.col("contacts"), F.sum("contacts").over(row)))


def mixing_scenarios(block: DataFrame) -> DataFrame:
    """Group-to-group weights under 'contacts', 'none' (identity) and 'homogeneous' (all ones)."""
    base = block.select("src_group", "dst_group", "share")
    observed = base.select(F.lit("contacts").alias("scenario"), "src_group", "dst_group", F.col("share").alias("weight"))
    none = base.select(
        F.lit("none").alias("scenario"),
        "src_group",
        "dst_group",
        F.when(F.col("src_group") == F.col("dst_group"), 1.0).otherwise(0.0).alias("weight"),
    )
    hom = base.select(F.lit("homogeneous").alias("scenario"), "src_group", "dst_group", F.lit(1.0).alias("weight"))
    return observed.unionByName(none).unionByName(hom)


def matrix_power(m: np.ndarray, kappa: float, truncate: bool = True) -> np.ndarray:
    """Real matrix power V diag(lambda^kappa) V^-1 (principal branch), real part kept;
    with ``truncate`` negative entries become 0 and rows are renormalised."""
    vals, vecs = np.linalg.eig(m.astype(complex))
    powered = np.exp(kappa * np.log(vals.astype(complex))) if kappa != 0 else np.ones_like(vals)
    out = (vecs @ np.diag(powered) @ np.linalg.inv(vecs)).real
    if truncate:
        out = np.where(out < 0, 0.0, out)
        sums = out.sum(axis=1, keepdims=True)
        out = np.divide(out, sums, out=np.zeros_like(out), where=sums != 0)
    return out


def contact_power(
    block: DataFrame,
    kappas: Sequence[float] = (0.0, 0.5, 1.0, 2.0),
    groups: Sequence[str] = GROUPS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Each contact matrix (one per ``keys`` value) raised to every power in ``kappas``.

    One task per matrix holds only its G x G entries; the eigen-decomposition is
    NumPy inside ``applyInPandas``, the rest stays relational.
    """
    keys = list(keys)
    order = {g: i for i, g in enumerate(groups)}
    ks = [float(k) for k in kappas]
    g_count = len(groups)

    def per_matrix(pdf: pd.DataFrame) -> pd.DataFrame:
        m = np.zeros((g_count, g_count))
        for s, d, v in zip(pdf["src_group"], pdf["dst_group"], pdf["share"]):
            m[order[s], order[d]] = 0.0 if v is None or pd.isna(v) else v
        rows = []
        for k in ks:
            p = matrix_power(m, k)
            for i, s in enumerate(groups):
                for j, d in enumerate(groups):
                    rows.append({**{c: pdf[c].iloc[0] for c in keys}, "kappa": k, "src_group": s, "dst_group": d, "weight": float(p[i, j])})
        return pd.DataFrame(rows, columns=[*keys, "kappa", "src_group", "dst_group", "weight"])

    key_schema = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in block.schema.fields if f.name in keys)
    schema = key_schema + "kappa double, src_group string, dst_group string, weight double"
    src = block.select(*keys, "src_group", "dst_group", "share")
    if keys:
        return src.groupBy(*keys).applyInPandas(per_matrix, schema)
    # A single matrix: group on a constant so the kernel still runs in one task.
    src = src.withColumn("_m", F.lit(0))
    return src.groupBy("_m").applyInPandas(lambda pdf: per_matrix(pdf.drop(columns=["_m"])), schema)
