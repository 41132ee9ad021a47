"""Per-date factor returns, and attribution of portfolio returns to them.

For each date, stock returns are regressed on their z-scores (Fama and MacBeth, 1973), with a small
ridge penalty so that a date may have fewer stocks than factors. The fit is invariant to orthogonal
transformations of the rows, so each task reduces its rows to the R factor of their QR
decomposition, and the R factors are merged the same way (TSQR; Demmel et al., 2012). A date of any
size can therefore be solved on an executor from a few small matrices.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.arrays import arrays_to_matrix, iter_group_indices
from factorloom.functions.numeric import finite_or_null, null_to_zero
from factorloom.operators.features import slot_to_name, filter_finite_target
from factorloom.operators.keys import join_skewed
from factorloom.operators.panel import PANEL_KEY
from factorloom.sources.models import INTERCEPT
from factorloom.study import TARGET

PENALTY = 0.1

_TASKS_PER_BRANCH = 1024
_STACKS = "day long, stocks long, width long, packed binary"
_FITS = "day long, stocks long, intercept double, slopes array<double>"

# The stock count, and a matrix with the same Gram matrix as those stocks' rows.
_QRState = tuple[int, np.ndarray]


def fit_factor_returns(
    scores: DataFrame, penalty: float = PENALTY, target: str = TARGET
) -> DataFrame:
    """Fit a ridge regression per ``date``, returning ``stocks``, ``intercept`` and ``slopes``.

    ``scores`` must have a ``date``, the target and an array ``z``. The fit minimises the squared
    errors plus ``penalty`` times the squared slopes. ``stocks`` counts the stocks with a finite
    target; dates with fewer than two are dropped.
    """
    if not penalty > 0:
        raise ValueError("the penalty must be positive")

    def solve_ridge(
        key: tuple[pa.Scalar, ...], parts: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        n_stocks, matrix = _merge_qr_batches(parts)
        penalty_rows = np.sqrt(penalty) * np.eye(matrix.shape[1])[1:-1]
        r_factor = np.linalg.qr(np.vstack([matrix, penalty_rows]), mode="r")[
            : matrix.shape[1] - 1
        ]
        intercept, *slopes = np.linalg.solve(r_factor[:, :-1], r_factor[:, -1]) + 0.0
        fit = [
            [key[0].as_py()],
            [n_stocks],
            [intercept],
            pa.array([slopes], pa.list_(pa.float64())),
        ]
        yield pa.record_batch(fit, ["day", "stocks", "intercept", "slopes"])

    augmented_row = F.concat(F.lit([1.0]), "z", F.array(F.col(target).cast("double")))
    return (
        filter_finite_target(scores, target)
        .select(F.unix_date("date").alias("day"), augmented_row.alias("line"))
        .mapInArrow(_summarise_by_date, _STACKS)
        .withColumn("branch", F.floor(F.spark_partition_id() / _TASKS_PER_BRANCH))
        .groupBy("day", "branch")
        .applyInArrow(_merge_qr_group, _STACKS)
        .groupBy("day")
        .applyInArrow(solve_ridge, _FITS)
        .filter(F.col("stocks") >= 2)
        .selectExpr(
            "date_from_unix_date(int(day)) AS date", "stocks", "intercept", "slopes"
        )
    )


def unpivot_factor_returns(fits: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Unpivot :func:`fit_factor_returns` to one ``factor_return`` per date and ``feature``."""
    returns = F.posexplode_outer(F.array_prepend("slopes", F.col("intercept")))
    return fits.select("date", "stocks", returns.alias("slot", "factor_return")).select(
        "date",
        slot_to_name([INTERCEPT, *factors]).alias("feature"),
        "stocks",
        "factor_return",
    )


def attribute_returns(
    holdings: DataFrame, scores: DataFrame, fits: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Decompose each portfolio's return on each date into four additive components.

    A position is included if its weighted return is finite. It counts towards ``matched_rows`` if
    its date has a fit and its stock has a row in ``scores``. Matched positions contribute the
    intercept to ``common_return``, their exposures times the slopes to ``factor_return``, and the
    residual to ``specific_return``. All other positions contribute to ``unmatched_return``.

    Factor terms are summed once per stock and date, so the join adds only two values per position.
    """
    factor_terms = F.zip_with("z", "slopes", lambda z, slope: z * slope)
    explained = F.aggregate(factor_terms, F.lit(0.0), lambda acc, x: acc + x)
    stock_fits = scores.join(fits, "date").select(
        *PANEL_KEY, "intercept", explained.alias("explained")
    )
    weight = F.col("weight")
    position_return = F.col("earned")
    weighted_return = finite_or_null(weight * F.col(TARGET)).alias("earned")
    positions = holdings.select(*by, *PANEL_KEY, weight, weighted_return)
    is_matched = position_return.isNotNull() & F.col("intercept").isNotNull()
    common_return = weight * F.col("intercept")
    factor_return = weight * F.col("explained")
    components = {
        "portfolio_return": position_return,
        "common_return": F.when(is_matched, common_return),
        "factor_return": F.when(is_matched, factor_return),
        "specific_return": F.when(
            is_matched, position_return - common_return - factor_return
        ),
        "unmatched_return": F.when(~is_matched, position_return),
    }
    return (
        join_skewed(positions, stock_fits, PANEL_KEY, "left")
        .groupBy(*by, "date")
        .agg(
            F.count_if(is_matched).alias("matched_rows"),
            *(
                null_to_zero(F.sum(component)).alias(name)
                for name, component in components.items()
            ),
        )
    )


def _summarise_by_date(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    states: dict[int, _QRState] = {}
    for batch in batches:
        matrix = arrays_to_matrix(batch["line"])
        for day, indices in iter_group_indices(batch["day"]):
            states[day] = _merge_qr_states(
                states.get(day), (len(indices), matrix[indices])
            )
    return (_serialize_qr_state(day, state) for day, state in states.items())


def _merge_qr_group(
    key: tuple[pa.Scalar, ...], parts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield _serialize_qr_state(key[0].as_py(), _merge_qr_batches(parts))


def _merge_qr_batches(parts: Iterator[pa.RecordBatch]) -> _QRState:
    state = None
    for row in (row for batch in parts for row in batch.to_pylist()):
        matrix = np.frombuffer(row["packed"]).reshape(-1, row["width"])
        state = _merge_qr_states(state, (row["stocks"], matrix))
    return state


def _merge_qr_states(acc: _QRState | None, state: _QRState) -> _QRState:
    """Stack two states, reducing to the R factor once rows exceed twice the column count."""
    n_stocks, matrix = (
        (acc[0] + state[0], np.vstack([acc[1], state[1]])) if acc else state
    )
    return n_stocks, (
        np.linalg.qr(matrix, mode="r") if len(matrix) > 2 * matrix.shape[1] else matrix
    )


def _serialize_qr_state(day: int, state: _QRState) -> pa.RecordBatch:
    n_stocks, matrix = state
    row = {
        "day": day,
        "stocks": n_stocks,
        "width": matrix.shape[1],
        "packed": matrix.tobytes(),
    }
    return pa.RecordBatch.from_pylist([row])
