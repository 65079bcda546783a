"""Cross-products of all sensors over all rows, computed per partition.

Correlations between every pair of sensors, and orthogonal forward
selection, need the K x K matrix of centred cross-products. Emitting sensor
pairs per row would multiply the data by K; instead every task reduces its
own rows to one K x K block with NumPy (``mapInPandas`` over Arrow batches),
and Spark sums the blocks by cell with partial aggregation. Only the K x K
result, a statistic the size of the schema, reaches the driver.

Cross-validation needs the products of all rows outside each fold. They are
kept by fold in one pass, so a training set's are the total less its fold's own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cross_products(rows: DataFrame, centers: list[float], with_label: bool = False) -> np.ndarray:
    """Sum over rows of (x - c)(x - c)^T for the ``sensors`` array.

    With ``with_label`` the label (as a number) is appended as one more
    variable, centred at ``centers[-1]``. Returns a dense symmetric matrix.
    """
    k = len(centers)
    c = np.asarray(centers, dtype=np.float64)
    width = k - 1 if with_label else k

    def block(batches):
        total = np.zeros((k, k))
        seen = False
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["sensors"].to_numpy()).astype(np.float64) if width else np.zeros((len(pdf), 0))
            if with_label:
                x = np.hstack([x, pdf["label"].to_numpy(dtype=np.float64)[:, None]])
            x = x - c
            total += x.T @ x
            seen = True
        if seen:
            i, j = np.triu_indices(k)
            yield pd.DataFrame({"i": i.astype(np.int64), "j": j.astype(np.int64), "v": total[i, j]})

    cols = ["sensors", "label"] if with_label else ["sensors"]
    parts = rows.select(*cols).mapInPandas(block, "i long, j long, v double")
    cells = parts.groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    g = np.zeros((k, k))
    for r in cells:
        g[r["i"], r["j"]] = r["v"]
        g[r["j"], r["i"]] = r["v"]
    return g


def fold_products(rows: DataFrame, centers: list[float], fold: str = "fold") -> dict[int, np.ndarray]:
    """For each fold, the sum over its rows of v v^T, where v holds the centred ``sensors``, the label and 1.

    The last row of a matrix therefore holds the sums and the number of rows,
    from which ``centred`` takes the products around any subset's own means.
    """
    c = np.asarray([*centers, 0.0, 0.0])

    def block(batches):
        totals: dict[int, np.ndarray] = {}
        for pdf in batches:
            for f, part in pdf.groupby("fold"):
                ones = np.ones((len(part), 1))
                x = np.hstack([np.vstack(part["sensors"].to_numpy()), part["label"].to_numpy(np.float64)[:, None], ones]) - c
                totals[f] = totals.get(f, 0) + x.T @ x
        for f, total in totals.items():
            yield pd.DataFrame({"fold": f, "i": np.arange(len(c)), "row": list(total)})

    def add(part: pd.DataFrame) -> pd.DataFrame:
        return part.iloc[:1].assign(row=[np.sum(part["row"].to_numpy())])

    schema = "fold long, i long, row array<double>"
    blocks = rows.select(F.col(fold).alias("fold"), "sensors", "label").mapInPandas(block, schema)
    found: dict[int, np.ndarray] = {}
    for r in blocks.groupBy("fold", "i").applyInPandas(add, schema).collect():
        found.setdefault(r["fold"], np.zeros((len(c), len(c))))[r["i"]] = r["row"]
    return found


def centred(products: np.ndarray) -> np.ndarray:
    """Cross-products around the means, from those with a last variable that is 1 in every row."""
    sums = products[-1, :-1]
    return products[:-1, :-1] - np.outer(sums, sums) / max(1.0, products[-1, -1])
