"""Landmark multidimensional scaling (de Silva and Tenenbaum 2004) for Gower distances.

Classical MDS needs the whole n x n distance matrix. Landmark MDS decomposes the
double-centred squared distances of a few landmarks on the driver (an L x L
matrix), then places every row from its distances to the landmarks alone. The
per-row step runs in ``mapInPandas`` with NumPy, one Arrow batch at a time.
Gower distance is not Euclidean, so only positive eigenvalues are kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.operators.gower import GowerModel

DEFAULT_LANDMARKS = 100


def _gower_matrix(model: GowerModel, a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    total = np.zeros((len(a), len(b)))
    for c in model.features:
        w = model.weight(c)
        if c in model.categorical:
            total += w * (a[c].to_numpy(dtype=object)[:, None] != b[c].to_numpy(dtype=object)[None, :])
        else:
            r = model.ranges.get(c, 0.0)
            if r:
                x = a[c].to_numpy(dtype=float)[:, None]
                y = b[c].to_numpy(dtype=float)[None, :]
                total += w * np.abs(x - y) / r
    return total / model.total_weight


def choose_landmarks(df: DataFrame, key: str, model: GowerModel, count: int, seed: int) -> pd.DataFrame:
    """Up to ``count`` distinct points, ranked by a hash of the seed and their values."""
    feats = model.features
    points = df.groupBy(*feats).agg(F.min(key).alias(key))
    order = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in feats])
    rows = points.orderBy(order, F.col(key)).limit(count).collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=[*feats, key])


def fit_landmark_mds(model: GowerModel, landmarks: pd.DataFrame, dims: int = 3) -> dict:
    """Projection state from the landmarks' own distances."""
    d2 = _gower_matrix(model, landmarks, landmarks) ** 2
    n = len(landmarks)
    j = np.eye(n) - np.ones((n, n)) / n
    b = -0.5 * j @ d2 @ j
    vals, vecs = np.linalg.eigh(b)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    keep = [i for i in range(min(dims, n)) if vals[i] > 1e-12]
    pinv = np.zeros((dims, n))
    for slot, i in enumerate(keep):
        v = vecs[:, i]
        v = v if v[np.argmax(np.abs(v))] >= 0 else -v
        pinv[slot] = v / np.sqrt(vals[i])
    return {"pinv": pinv, "mean_d2": d2.mean(axis=0)}


def embed(df: DataFrame, key: str, model: GowerModel, landmarks: pd.DataFrame, state: dict,
          extra: list[str] | None = None, dims: int = 3) -> DataFrame:
    """``key, *extra, dim1..dimN``: every row placed from its distances to the landmarks."""
    extra = extra or []
    feats = model.features
    pinv, mean_d2 = state["pinv"], state["mean_d2"]
    lm = landmarks[feats].copy()
    out_cols = [key, *extra] + [f"dim{i + 1}" for i in range(dims)]
    schema = ", ".join(
        [f"{f.name} {f.dataType.simpleString()}" for f in df.select(key, *extra).schema.fields]
        + [f"dim{i + 1} double" for i in range(dims)]
    )

    def place(batches):
        for pdf in batches:
            d2 = _gower_matrix(model, pdf[feats], lm) ** 2
            coords = -0.5 * (d2 - mean_d2[None, :]) @ pinv.T
            res = pdf[[key, *extra]].copy()
            for i in range(dims):
                res[f"dim{i + 1}"] = coords[:, i]
            yield res[out_cols]

    return df.select(key, *extra, *feats).mapInPandas(place, schema)
