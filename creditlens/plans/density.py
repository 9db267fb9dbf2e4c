"""Smooth two-dimensional densities.

Rows are counted into cells far finer than the kernel, and the counts are convolved with
the kernel by a Fourier transform. So no row meets a grid point, and the work after the
count does not grow with the table."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.sources.tables import read_table

SCORES = ["ext_source_1", "ext_source_2", "ext_source_3"]
#: Grid points on each axis, and bounds of the cells between two of them.
POINTS, FEWEST_CELLS, MOST_CELLS = 50, 8, 48


def _smooth(cells: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        one, side = frame.iloc[0], (POINTS - 1) * cells + 1
        i, j = (a.ravel() for a in np.meshgrid(range(POINTS), range(POINTS), indexing="ij"))
        out = pd.DataFrame({"x_column": one.x_column, "y_column": one.y_column, "target": one.target, "i": i, "j": j,
                            "x": one.x0 + (one.x1 - one.x0) * i / (POINTS - 1), "y": one.y0 + (one.y1 - one.y0) * j / (POINTS - 1), "density": None})
        total = frame.n.sum()
        spread = np.array([[one.sxx, one.sxy], [one.sxy, one.syy]], float) * float(total) ** (-1 / 3)
        det = spread[0, 0] * spread[1, 1] - spread[0, 1] ** 2
        if total > 1 and det > 1e-12 * spread[0, 0] * spread[1, 1]:
            counts = np.zeros((2 * side, 2 * side))
            counts[frame.cx, frame.cy] = frame.n
            steps = np.fft.fftfreq(2 * side, 1 / (2 * side))
            dx, dy = np.meshgrid(steps * (one.x1 - one.x0) / (side - 1), steps * (one.y1 - one.y0) / (side - 1), indexing="ij")
            away = (spread[1, 1] * dx ** 2 - 2 * spread[0, 1] * dx * dy + spread[0, 0] * dy ** 2) / det
            kernel = np.exp(-away / 2) / (2 * np.pi * np.sqrt(det) * total)
            smooth = np.fft.irfft2(np.fft.rfft2(counts) * np.fft.rfft2(kernel), counts.shape)
            out["density"] = np.maximum(smooth[i * cells, j * cells], 0)
        return out.astype({"density": float})

    return run


def density_surface(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where defaulters and others concentrate over each pair of external scores: a Gaussian
    kernel density (Scott's bandwidth) on a 50 by 50 grid, per ``target``.

    Cells are at most a quarter of the narrowest kernel wide, which keeps the error under
    1 % of the largest density; kernels under a twelfth of a grid step are resolved less
    finely. The density is null where the two scores have no spread of their own."""
    scores = read_table(spark, base_dir, "application_train").select("target", *SCORES)
    pairs = F.inline(F.array(*[F.struct(F.lit(a).alias("x_column"), F.lit(b).alias("y_column"), F.col(a).alias("x"), F.col(b).alias("y"))
                               for a, b in combinations(SCORES, 2)]))
    rows = scores.select("target", pairs).where("x is not null and y is not null")
    ends = rows.groupBy("x_column", "y_column").agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
    spreads = rows.groupBy("x_column", "y_column", "target").agg(
        F.count("*").alias("total"), F.var_samp("x").alias("sxx"), F.covar_samp("x", "y").alias("sxy"), F.var_samp("y").alias("syy"))
    known = spreads.join(ends, ["x_column", "y_column"]).toPandas()  # one row per pair and target
    cells = FEWEST_CELLS
    for r in known.dropna().itertuples():
        wide = np.array([max(r.x1 - r.x0, 1e-300), max(r.y1 - r.y0, 1e-300)]) / (POINTS - 1)
        least = np.linalg.eigvalsh(np.array([[r.sxx, r.sxy], [r.sxy, r.syy]]) / np.outer(wide, wide))[0]
        cells = max(cells, min(MOST_CELLS, int(np.ceil(4 / np.sqrt(max(least, 1e-9) * r.total ** (-1 / 3))))))
    side = (POINTS - 1) * cells
    at = {f"c{a}": F.coalesce(F.round(F.try_divide(F.col(a) - F.col(f"{a}0"), F.col(f"{a}1") - F.col(f"{a}0")) * side), F.lit(0)).cast("int")
          for a in "xy"}
    facts = ["x0", "x1", "y0", "y1", "sxx", "sxy", "syy"]
    keys = ["x_column", "y_column", "target"]
    counts = (rows.join(F.broadcast(ends), keys[:2]).withColumns(at).groupBy(*keys, "cx", "cy").agg(F.count("*").alias("n"))
              .join(F.broadcast(spreads.join(ends, keys[:2]).select(*keys, *facts)), keys))
    return counts.groupBy(*keys).applyInPandas(
        _smooth(cells), "x_column string, y_column string, target bigint, i bigint, j bigint, x double, y double, density double")
