"""Estimators robust to faulty telemetry. Spark pre-aggregates the readings, so pandas UDFs get only small summaries."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from fractions import Fraction
from functools import reduce
from itertools import accumulate, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from gridloom.functions import named_columns
from gridloom.operators.history import get_readings, partition_readings_by_day
from gridloom.runtime import materialize
from gridloom.schema import DAY_KEY

CLIP_SIGMAS = 3

# Level shift thresholds: the minimum readings per day, the minimum days per segment, and
# the fraction of the segment's mean that a shift must exceed.
MIN_DAY_READINGS = 240
MIN_SEGMENT_DAYS = 3
MIN_SHIFT = Fraction(1, 10)

# A fit has converged once its loss is provably within this relative or absolute tolerance of the optimum.
LOSS_TOLERANCE = 0.005
# The fit has stalled after this many consecutive passes that neither add cells nor reduce the optimality gap.
_PATIENCE = 8


def _sigma_clip_histogram(histogram: pd.DataFrame) -> pd.DataFrame:
    """Sigma-clip one source's error histogram. Integer arithmetic keeps boundary comparisons exact."""
    sorted_histogram = histogram.sort_values("error")
    errors = sorted_histogram["error"].tolist()
    counts = sorted_histogram["n"].tolist()
    cumulative_moments = [
        [0, *accumulate(n * error**power for error, n in zip(errors, counts))]
        for power in range(3)
    ]
    bounds, n_rounds = (0, len(errors)), 0
    while True:
        n, total, sum_squares = (
            moment[bounds[1]] - moment[bounds[0]] for moment in cumulative_moments
        )
        scaled_variance = n * sum_squares - total**2
        scaled_margin = math.isqrt(CLIP_SIGMAS**2 * scaled_variance)
        new_bounds = (
            bisect_left(errors, Fraction(total - scaled_margin, n), *bounds),
            bisect_right(errors, Fraction(total + scaled_margin, n), *bounds),
        )
        if new_bounds == bounds:
            source_id = histogram["source_id"].iat[0]
            return pd.DataFrame(
                [
                    (
                        source_id,
                        cumulative_moments[0][-1],
                        n,
                        n_rounds,
                        total / n,
                        math.sqrt(scaled_variance) / n,
                    )
                ]
            )
        bounds, n_rounds = new_bounds, n_rounds + 1


def compute_clipped_errors(history: DataFrame) -> DataFrame:
    """Compute each source's hour-ahead error statistics, sigma-clipping until no outliers remain.

    Errors are integer MW, so the iteration can run on a histogram without losing information.
    """
    histograms = (
        get_readings(history)
        .selectExpr("source_id", "bigint(demand_houraf) - demand_actual AS error")
        .filter("error IS NOT NULL")
        .groupBy("source_id", "error")
        .agg(*named_columns(n="count(*)"))
    )
    return histograms.groupBy("source_id").applyInPandas(
        _sigma_clip_histogram,
        "source_id bigint, n_readings bigint, n_kept bigint, n_rounds int, mean_error_mw double, stddev_mw double",
    )


def _find_best_split(prefix_sums: list[int], start: int, end: int) -> int | None:
    """Return a segment's best split index from prefix sums of daily levels, or None if the segment or shift is too small."""
    n = end - start
    total = prefix_sums[end] - prefix_sums[start]
    candidate_sizes = range(MIN_SEGMENT_DAYS, n - MIN_SEGMENT_DAYS + 1)
    if not candidate_sizes:
        return None
    left_size = max(
        candidate_sizes,
        key=lambda k: Fraction(
            (n * (prefix_sums[start + k] - prefix_sums[start]) - k * total) ** 2,
            k * (n - k),
        ),
    )
    left_sum = prefix_sums[start + left_size] - prefix_sums[start]
    shift = abs(
        Fraction(left_sum, left_size) - Fraction(total - left_sum, n - left_size)
    )
    return start + left_size if shift > MIN_SHIFT * Fraction(total, n) else None


def _segment_daily_levels(days: pd.DataFrame) -> pd.DataFrame:
    """Run binary segmentation on one source's daily levels, using a common denominator so that ties are exact."""
    sorted_days = days.sort_values("report_date")
    dates, totals, counts = (
        sorted_days[name].tolist() for name in ("report_date", "total", "n")
    )
    denominator = math.lcm(*counts)
    prefix_sums = [
        0,
        *accumulate(total * (denominator // n) for total, n in zip(totals, counts)),
    ]
    stack, segments = [(0, len(dates))], []
    while stack:
        start, end = stack.pop()
        if split_idx := _find_best_split(prefix_sums, start, end):
            stack += [(start, split_idx), (split_idx, end)]
        else:
            mean = (prefix_sums[end] - prefix_sums[start]) / (
                denominator * (end - start)
            )
            segments.append(
                (
                    days["source_id"].iat[0],
                    dates[start],
                    dates[end - 1],
                    end - start,
                    mean,
                )
            )
    return pd.DataFrame(segments)


def detect_level_shifts(history: DataFrame) -> DataFrame:
    """Segment each source's history at sustained shifts in demand level. The UDF receives one row per day."""
    days = (
        partition_readings_by_day(history)
        .filter("demand_actual > 0")
        .groupBy(*DAY_KEY)
        .agg(*named_columns(total="sum(demand_actual)", n="count(*)"))
        .filter(f"n >= {MIN_DAY_READINGS}")
    )
    return days.groupBy("source_id").applyInPandas(
        _segment_daily_levels,
        "source_id bigint, first_date date, last_date date, n_days int, mean_mw double",
    )


def _fit_lad_line(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, max_abs_slope: float
) -> tuple[float, ...]:
    """Fit a weighted least absolute deviations line and return (mean absolute residual, slope, intercept).

    For a given slope the optimal intercept is a weighted median, and the resulting loss is convex in the slope.
    """

    def evaluate_slope(slope: float) -> tuple[float, ...]:
        offsets = y - slope * x
        order = np.argsort(offsets)
        intercept = offsets[
            order[np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)]
        ]
        return (
            np.average(np.abs(offsets - intercept), weights=weights),
            slope,
            intercept,
        )

    low, high = -max_abs_slope, max_abs_slope
    for _ in range(70):
        left = low + 0.45 * (high - low)
        right = high - 0.45 * (high - low)
        low, high = (
            (low, right)
            if evaluate_slope(left)[0] <= evaluate_slope(right)[0]
            else (left, high)
        )
        if (high - low) * np.ptp(x) < LOSS_TOLERANCE / 100:
            break
    return evaluate_slope((low + high) / 2)


def _evaluate_fit(cells: pd.DataFrame) -> pd.DataFrame:
    """Check one operator's line for convergence against the cells' lower bound, and propose the next line."""
    line = cells.iloc[:1][
        ["operator_id", "min_x", "max_x", "y_range", "slope", "intercept"]
    ]
    x, y, weights = (cells[name].to_numpy(float) for name in ("x", "y", "n"))
    loss = cells["misfit"].sum() / weights.sum()
    lower_bound, slope, intercept = _fit_lad_line(
        x, y, weights, cells["y_range"].iat[0]
    )
    is_converged = bool(loss - lower_bound <= LOSS_TOLERANCE * max(lower_bound, 1))
    evaluated = line.assign(
        n_readings=cells["n"].sum(), mean_abs_residual=loss, final=is_converged
    )
    return evaluated.assign(
        next_slope=slope,
        next_intercept=intercept,
        n_cells=len(cells),
        gap=loss - lower_bound,
    )


def _evaluate_fits(points: DataFrame, lines: DataFrame, detail: int) -> DataFrame:
    """Evaluate each operator's line in one pass, binning the points into cells by x and by residual."""
    cells = (
        points.join(lines, "operator_id")
        .selectExpr("*", "y - intercept - slope * x AS residual")
        .groupBy(
            *lines.columns,
            *named_columns(
                x_bin=f"floor(ln(x / min_x) / ln(max_x / min_x) * {32 * detail})",
                residual_bin=f"sign(residual) * ceil(log2(1 + 16 * abs(residual)) * {detail})",
            ),
        )
        .agg(
            *named_columns(
                n="sum(n)",
                x="sum(n * x) / sum(n)",
                y="sum(n * y) / sum(n)",
                misfit="sum(n * abs(residual))",
            )
        )
    )
    return cells.groupBy("operator_id").applyInPandas(
        _evaluate_fit,
        "operator_id bigint, min_x double, max_x double, y_range double, slope double, intercept double, "
        "n_readings bigint, mean_abs_residual double, final boolean, next_slope double, next_intercept double, "
        "n_cells bigint, gap double",
    )


def fit_gas_emission_rates(history: DataFrame) -> DataFrame:
    """Fit each operator's CO2 per MWh of gas by least absolute deviations.

    Each pass aggregates the points to the centroids of a bounded number of cells. The optimal loss on
    the centroids is a lower bound for the optimal loss on the points, so the centroid fit provides both
    the next line and a convergence test for the current one (Park and Klabjan, Machine Learning, 2016).
    Cells are refined until every line converges. Raises `ArithmeticError` if progress stalls.
    """
    points = materialize(
        get_readings(history)
        .filter("natgas_mw > 0 AND natgas_co2 IS NOT NULL")
        .groupBy(
            "operator_id", *named_columns(x="double(natgas_mw)", y="double(natgas_co2)")
        )
        .agg(*named_columns(n="count(*)"))
    )
    lines = materialize(
        points.groupBy("operator_id")
        .agg(
            *named_columns(
                min_x="min(x)",
                max_x="max(x)",
                y_range="max(y) - min(y)",
                slope="sum(n * y) / sum(n * x)",
            )
        )
        .selectExpr("*", "0D AS intercept")
        .filter("min_x < max_x")
    )
    converged_dfs = []
    max_cells = 0
    min_gap = math.inf
    last_progress_pass = 0
    for pass_no in count():
        evaluated = materialize(
            _evaluate_fits(points, lines, detail=round(2 * 1.3**pass_no))
        )
        converged_dfs.append(evaluated.filter("final"))
        unconverged = evaluated.filter("NOT final")
        n_cells, gap = unconverged.selectExpr("avg(n_cells)", "sum(gap)").first()
        if gap is None:
            break
        if n_cells > max_cells or gap < min_gap:
            max_cells = max(n_cells, max_cells)
            min_gap = min(gap, min_gap)
            last_progress_pass = pass_no
        elif pass_no - last_progress_pass >= _PATIENCE:
            raise ArithmeticError(
                "Some emission rates can't be proven optimal, and finer cells no longer help"
            )
        lines = unconverged.selectExpr(
            "operator_id",
            "min_x",
            "max_x",
            "y_range",
            "next_slope AS slope",
            "next_intercept AS intercept",
        )
    final_lines = reduce(DataFrame.union, converged_dfs)
    return final_lines.select(
        "operator_id", "n_readings", "slope", "intercept", "mean_abs_residual"
    )
