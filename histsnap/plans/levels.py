"""Periods of steady level in a series of measurements."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_cuts(n: np.ndarray, total: np.ndarray, squares: np.ndarray, penalty: float) -> list[int]:
    """Where the periods of the cheapest division start, and the end.

    Days are given by their number of measurements, sum and sum of squares.  A
    period costs ``penalty`` and the squared differences from its mean.  Equal
    costs go to fewer periods, then to earlier boundaries.
    """
    days = len(n)
    centre = total.sum() / n.sum()  # keeps the sums small; moves no boundary
    squares = squares - 2 * centre * total + centre**2 * n
    n, total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (n, total - centre * n, squares))
    cost, periods, following = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    for start in range(days - 1, -1, -1):
        ends = np.arange(start + 1, days + 1)
        spread = squares[ends] - squares[start] - (total[ends] - total[start]) ** 2 / (n[ends] - n[start])
        all_costs = penalty + np.maximum(spread, 0) + cost[ends]
        equal = ends[all_costs <= all_costs.min() + 1e-6]
        end = equal[np.argmin(periods[equal])]
        cost[start], periods[start], following[start] = all_costs[end - start - 1], periods[end] + 1, end
    cuts = [0]
    while cuts[-1] < days:
        cuts.append(int(following[cuts[-1]]))
    return cuts


def steady_periods(rows: DataFrame, group: str, day: str, value: str, penalty: float) -> DataFrame:
    """Each group's measurements cut into periods of steady level: (group,
    first_day, last_day, n, mean).

    Measurements of one day stay together, so Spark sums them up per day first;
    what one task sees of a group grows with its days, not with its rows.
    """
    x = F.col(value).cast("double")
    daily = rows.groupBy(group, day).agg(F.count("*").alias("n"), F.sum(x).alias("total"), F.sum(x * x).alias("squares"))

    def cut(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(day)
        n, total, days = frame["n"].to_numpy(), frame["total"].to_numpy(), frame[day].to_numpy()
        cuts = best_cuts(n, total, frame["squares"].to_numpy(), penalty)
        starts, ends = np.array(cuts[:-1]), np.array(cuts[1:])
        held = np.add.reduceat(n, starts)
        return pd.DataFrame({
            group: frame[group].iloc[0], "first_day": days[starts], "last_day": days[ends - 1], "n": held, "mean": np.add.reduceat(total, starts) / held,
        })

    kind = rows.schema[group].dataType.simpleString()
    return daily.groupBy(group).applyInPandas(cut, f"`{group}` {kind}, first_day date, last_day date, n long, mean double")
