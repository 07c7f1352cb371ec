"""Staffing of a queue by Erlang's C formula: how many agents keep waiting times in bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F


def least_agents(load: np.ndarray, handle_seconds: np.ndarray, share: float, seconds: float) -> tuple[np.ndarray, np.ndarray]:
    """Smallest staff with which at least ``share`` of calls wait at most ``seconds``, and the share it reaches.

    ``load`` is the mean number of calls in progress and positive, as are ``handle_seconds``. The chance that all agents
    are busy comes from the recursion 1/B(n) = 1 + n / load / B(n - 1) of Erlang's B formula, which neither overflows nor
    cancels for loads of thousands as powers and factorials would.
    """
    agents, reached = np.zeros(len(load), dtype=np.int64), np.zeros(len(load))
    open_, blocked, n = np.arange(len(load)), np.ones(len(load)), 0
    while len(open_):
        n += 1
        a, h = load[open_], handle_seconds[open_]
        blocked = a * blocked / (n + a * blocked)
        spare = n - a
        with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
            waits = n * blocked / (spare + a * blocked)
            level = np.where(spare > 0, 1 - waits * np.exp(-spare * seconds / h), 0.0)
        done = (spare > 0) & (level >= share)
        agents[open_[done]], reached[open_[done]] = n, level[done]
        open_, blocked = open_[~done], blocked[~done]
    return agents, reached


def staffing(share: float = 0.8, seconds: float = 20.0):
    """Column function of (calls per hour, handling seconds): agents needed and the service level they give.

    Without calls no agent is needed and the level is 1; with calls but without a positive handling time both are null.
    """

    @F.pandas_udf("agents int, service_level double")
    def plan(calls: pd.Series, handle: pd.Series) -> pd.DataFrame:
        calls, handle = calls.to_numpy(dtype=float), handle.to_numpy(dtype=float)
        agents = pd.array(np.where(calls == 0, 0, -1), dtype="Int32")
        agents[agents == -1] = pd.NA
        level = np.where(calls == 0, 1.0, np.nan)
        known = np.flatnonzero((calls > 0) & (handle > 0))
        agents[known], level[known] = least_agents(calls[known] * handle[known] / 3600, handle[known], share, seconds)
        return pd.DataFrame({"agents": agents, "service_level": pd.array(level, dtype="Float64")})

    return plan
