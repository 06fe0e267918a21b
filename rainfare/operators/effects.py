"""What each weather measure does to revenue while the others are held constant."""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A share of variance below this is rounding, not a difference between days.
LEAST_SHARE = 1e-10
# Random relabellings of a borough's days: the p-value's standard error is 0.0008 at most.
RELABELLINGS = 400_000


def determinant(rows: list[list[Column]]) -> Column:
    """Determinant of a small matrix of columns."""
    if len(rows) == 1:
        return rows[0][0]
    minors = [[[*row[:at], *row[at + 1 :]] for row in rows[1:]] for at in range(len(rows))]
    terms = [rows[0][at] * determinant(minor) for at, minor in enumerate(minors)]
    return reduce(lambda total, pair: total + pair[1] * (-1) ** pair[0], enumerate(terms[1:], 1), terms[0])


def least_squares(rows: DataFrame, group: str, target: str, measures: list[str]) -> DataFrame:
    """Per group: n, intercept, one coefficient per measure, and r2.

    The fit follows from the summed products of the measures' differences from their means. The
    means, one row per group, go to every task, so a group is never gathered in one place. The measures are scaled to equal spread; their
    determinant then tells whether one of them is constant or follows from the others. In that
    case, the fit is not unique and all figures are NULL. r2 is NULL too if the target is constant.
    ``rows`` is read twice and must hold no NULL in the target and the measures.
    """
    names = [*measures, target]
    means = rows.groupBy(F.col(group).alias("_group")).agg(
        *[F.avg(name).alias(f"mean_{name}") for name in names], *[F.max(F.abs(name)).alias(f"size_{name}") for name in names]
    )
    joined = rows.join(F.broadcast(means), rows[group].eqNullSafe(means["_group"]))
    off = {name: F.col(name) - F.col(f"mean_{name}") for name in names}
    pairs = list(combinations_with_replacement(names, 2))
    sums = joined.groupBy(group).agg(
        F.count("*").alias("n"),
        *[F.sum(off[a] * off[b]).alias(f"{a}*{b}") for a, b in pairs],
        *[F.first(f"{kind}_{name}").alias(f"{kind}_{name}") for name in names for kind in ("mean", "size")],
    )

    def product(a: str, b: str) -> Column:
        return F.col(f"`{a}*{b}`" if (a, b) in pairs else f"`{b}*{a}`")

    def varies(name: str) -> Column:
        return product(name, name) > F.lit(LEAST_SHARE) ** 2 * F.col("n") * F.col(f"size_{name}") ** 2

    spread = {name: F.sqrt(product(name, name)) for name in names}
    matrix = [[product(a, b) / spread[a] / spread[b] for b in measures] for a in measures]
    unique = reduce(lambda a, b: a & b, [varies(name) for name in measures], F.col("n") > len(measures))
    whole = F.when(unique, determinant(matrix))
    whole = F.when(whole > LEAST_SHARE, whole)
    coefficients = {}
    for at, name in enumerate(measures):
        replaced = [[*row[:at], product(a, target) / spread[a], *row[at + 1 :]] for a, row in zip(measures, matrix, strict=True)]
        coefficients[name] = F.when(whole.isNotNull(), determinant(replaced) / whole / spread[name])
    fitted = sums.select("*", *[c.alias(f"effect_{name}") for name, c in coefficients.items()])
    effects = {name: F.col(f"effect_{name}") for name in measures}
    intercept = F.col(f"mean_{target}") - sum(effects[name] * F.col(f"mean_{name}") for name in measures)
    explained = sum(effects[name] * product(name, target) for name in measures)
    share = explained / product(target, target)
    r2 = F.when(varies(target), F.when(share > 1, F.lit(1.0)).otherwise(share))
    return fitted.select(
        group, "n", intercept.alias("intercept"), *[effects[name].alias(name) for name in measures], r2.alias("r2")
    )


def revenue_weather_effects(daily: DataFrame) -> DataFrame:
    """Revenue per day and borough by precipitation, temperature and weekend, each on its own."""
    known = daily.where("pickup_date is not null and avg_precip is not null and avg_temp_max is not null")
    days = known.select(
        "pickup_borough",
        "daily_revenue",
        F.col("avg_precip").alias("per_mm"),
        F.col("avg_temp_max").alias("per_degree"),
        F.dayofweek("pickup_date").isin(1, 7).cast("double").alias("weekend"),
    )
    fit = least_squares(days.checkpoint(), "pickup_borough", "daily_revenue", ["per_mm", "per_degree", "weekend"])
    return fit.withColumnRenamed("n", "n_days")


def share_as_far(revenue: np.ndarray, wet: np.ndarray, relabellings: int, seed: int = 1) -> float:
    """Share of random relabellings whose means differ at least as much as the given ones."""
    n_wet, n = int(wet.sum()), len(wet)
    total = revenue.sum()

    def differences(sums: np.ndarray) -> np.ndarray:
        return np.abs(sums / n_wet - (total - sums) / (n - n_wet))

    observed = differences(revenue[wet].sum())
    rng, as_far, left = np.random.default_rng(seed), 0, relabellings
    while left > 0:
        rows = min(left, 20_000)
        chosen = np.argpartition(rng.random((rows, n)), n_wet - 1, axis=1)[:, :n_wet]
        as_far += int((differences(revenue[chosen].sum(axis=1)) >= observed * (1 - 1e-9) - 1e-9 * abs(total) / n).sum())
        left -= rows
    return as_far / relabellings


def revenue_loss_significance(mart: DataFrame, relabellings: int = RELABELLINGS) -> DataFrame:
    """Per borough: revenue lost on heavy-precipitation days, and how often chance alone does as much.

    A permutation test over the borough's days. The days of one borough, at most one row a date,
    go to one task; boroughs without a day of both kinds give no row.
    """
    known = mart.where("pickup_date is not null and avg_precip is not null and precipitation_severity in ('HIGH', 'LOW')")
    days = known.select("pickup_borough", "pickup_date", "total_revenue", (F.col("precipitation_severity") == "HIGH").alias("wet"))

    def test(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("pickup_date")
        wet, revenue = own["wet"].to_numpy(bool), own["total_revenue"].to_numpy(float)
        if wet.all() or not wet.any():
            return pd.DataFrame(columns=["pickup_borough", "wet_days", "dry_days", "loss", "p_value"])
        dry_mean = revenue[~wet].mean()
        loss = 1 - revenue[wet].mean() / dry_mean if dry_mean else None
        figures = [own["pickup_borough"].iloc[0], int(wet.sum()), int((~wet).sum()), loss, share_as_far(revenue, wet, relabellings)]
        return pd.DataFrame([figures], columns=["pickup_borough", "wet_days", "dry_days", "loss", "p_value"])

    schema = "pickup_borough string, wet_days bigint, dry_days bigint, loss double, p_value double"
    return days.groupBy("pickup_borough").applyInPandas(test, schema)
