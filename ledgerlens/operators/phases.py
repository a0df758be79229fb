"""Epidemics cut into phases of steady case numbers: the optimal segmentation of each weekly series."""

from __future__ import annotations

from heapq import heappush, heappushpop

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.epidemic import country_days

PHASES = "location string, phase int, start_week date, end_week date, week_count bigint, new_cases bigint, weekly_level bigint"


def misfits(values: list[int]) -> np.ndarray:
    """Entry (i, j): how far values i to j (included) lie from their lower median, added up.

    Two heaps hold the lower and the upper half of a growing stretch, with their sums.
    """
    out = np.zeros((len(values), len(values)), dtype=np.int64)
    for i in range(len(values)):
        lower: list[int] = []  # negated, so that its largest comes first
        upper: list[int] = []
        below = above = 0
        for j in range(i, len(values)):
            value = values[j]
            if len(lower) == len(upper):  # the lower half takes one more
                moved = heappushpop(upper, value)
                above += value - moved
                heappush(lower, -moved)
                below += moved
            else:
                moved = -heappushpop(lower, -value)
                below += value - moved
                heappush(upper, moved)
                above += moved
            middle = -lower[0]
            out[i, j] = middle * (len(lower) - len(upper)) - below + above
    return out


def steady_phases(values: list[int], part: int = 5) -> list[int]:
    """Where the fewest phases start whose misfit is at most one ``part``-th of that of a single phase.

    Of equally good cuts the one with the earliest second phase counts, then the earliest third.
    """
    cost = misfits(values)
    count = len(values)
    best = [cost[:, -1]]  # by number of phases: the least misfit of the values from each place on
    never = np.iinfo(np.int64).max // 4
    later = np.tril(np.full((count, count), never), 0)[:, 1:]  # the next phase starts behind this one
    while part * best[-1][0] > cost[0, -1]:
        best.append((cost[:, :-1] + best[-1][1:] + later).min(axis=1))
    starts = [0]
    for rest in reversed(range(len(best) - 1)):
        at = starts[-1]
        total = cost[at, at : count - 1] + best[rest][at + 1 :]
        starts.append(at + 1 + int(np.argmin(total)))
    return starts


def epidemic_phases(cases: DataFrame) -> DataFrame:
    """One row per phase of each location's epidemic: its weeks, cases and median of weekly cases.

    Weeks start on Mondays and add up the new cases of the latest report of each day; weeks without a
    report are skipped. A series has one value a week, so a task holds a few hundred numbers at once.
    """
    week = F.trunc("report_date", "week").alias("week")
    weekly = country_days(cases).groupBy("location", week).agg(F.sum(F.coalesce("new_cases", F.lit(0))).alias("new_cases"))

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("week")
        values = series["new_cases"].tolist()
        starts = steady_phases(values)
        rows = []
        for phase, (start, end) in enumerate(zip(starts, [*starts[1:], len(values)]), 1):
            own = sorted(values[start:end])
            weeks = series["week"].iloc[start], series["week"].iloc[end - 1]
            rows.append((series["location"].iloc[0], phase, *weeks, end - start, sum(own), own[(len(own) - 1) // 2]))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in PHASES.split(", ")])

    return weekly.groupBy("location").applyInPandas(cut, PHASES)
