"""Non-decreasing quantile curves by age, fitted from a histogram.

Spark aggregates readings into counts per group, step and value rounded to two decimals. The histogram's size
is bounded by the value range regardless of row count, so each group's curves are fitted in one small task.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def fit_rising_quantiles(
    df: DataFrame,
    group: str,
    *,
    step: str,
    last_step: int,
    value: str,
    quantiles: Mapping[str, float],
    min_samples: int = 30,
) -> DataFrame:
    """Return the `readings` count and non-decreasing quantiles per `group` and `step` from 0 to `last_step`.

    `group` must be a string column. Values must be at least 0.01 and have a bounded range. A step with fewer
    than `min_samples` readings also uses those of the nearest steps, scaled to its age using the group's trend.
    Isotonic regression then enforces monotonicity.
    """
    steps = np.arange(last_step + 1)
    probabilities = np.array(list(quantiles.values()))

    # The helpers are nested so they are serialized with the task and executors don't need this library installed.
    def fit_exponent(ages: np.ndarray, values: np.ndarray, counts: np.ndarray) -> float:
        """Fit the power law value ~ (age + 1) ** exponent and return the exponent, clamped to at least 0."""
        if np.ptp(ages) == 0:
            return 0.0
        return max(
            np.polyfit(np.log1p(ages), np.log(values), 1, w=np.sqrt(counts))[0], 0.0
        )

    def estimate_quantiles(
        age: int,
        ages: np.ndarray,
        values: np.ndarray,
        counts: np.ndarray,
        exponent: float,
    ) -> np.ndarray:
        distance = np.abs(ages - age)
        in_window = distance <= np.searchsorted(
            np.bincount(distance, counts).cumsum(), min_samples
        )
        scaled = values[in_window] * ((age + 1) / (ages[in_window] + 1)) ** exponent
        order = np.argsort(scaled, kind="stable")
        weights = counts[in_window][order] / counts[in_window].sum()
        cdf = weights.cumsum()
        indices = np.searchsorted(cdf, probabilities)
        # Limited instrument precision causes ties. Use a value just below the tie if that is closer to the
        # target probability.
        overshoots = cdf[indices] - probabilities > weights[indices] / 2
        return scaled[order][indices] - 0.005 * overshoots

    def fit_isotonic(curve: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Make the curve non-decreasing using the weighted pool adjacent violators algorithm."""
        blocks = []
        for mean, weight in zip(curve, weights):
            length = 1
            while blocks and blocks[-1][0] > mean:
                prev_mean, prev_weight, prev_length = blocks.pop()
                mean = (mean * weight + prev_mean * prev_weight) / (
                    weight + prev_weight
                )
                weight, length = weight + prev_weight, length + prev_length
            blocks.append((mean, weight, length))
        return np.concatenate([np.full(length, mean) for mean, _, length in blocks])

    def fit_group(histogram: pd.DataFrame) -> pd.DataFrame:
        bins = histogram.sort_values([step, value])
        ages, values, counts = (
            bins[column].to_numpy() for column in (step, value, "count")
        )
        reading_counts = np.bincount(ages, counts, len(steps)).astype("int64")
        exponent = fit_exponent(ages, values, counts)
        raw = np.array(
            [estimate_quantiles(age, ages, values, counts, exponent) for age in steps]
        )
        curves = (
            np.array([fit_isotonic(curve, reading_counts + 0.01) for curve in raw.T])
            .round(3)
            .clip(min=0.001)
        )
        noncrossing_curves = dict(zip(quantiles, np.maximum.accumulate(curves)))
        return pd.DataFrame(
            {
                group: bins[group].iloc[0],
                step: steps,
                "readings": reading_counts,
                **noncrossing_curves,
            }
        )

    in_range = df.where(col(step).between(0, last_step))
    histograms = in_range.groupBy(group, step, F.round(value, 2).alias(value)).count()
    schema_fields = [
        f"{group} string",
        f"{step} int",
        "readings bigint",
        *[f"{name} double" for name in quantiles],
    ]
    return histograms.groupBy(group).applyInPandas(fit_group, ", ".join(schema_fields))
