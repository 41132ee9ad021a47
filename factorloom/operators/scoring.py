"""Batch scoring with fitted models, and reports on the predictions.

Features are matched to columns by exact name. Missing columns and null or non-finite values are
imputed with the training mean and so contribute nothing. A prediction is therefore never null.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorloom.functions import statistics
from factorloom.functions.arrays import (
    to_double_array,
    arrays_to_matrix,
    iter_group_indices,
    matrix_to_columns,
)
from factorloom.functions.columns import quoted
from factorloom.functions.numeric import count_finite, is_finite
from factorloom.operators.features import stack_finite_values, slot_to_name
from factorloom.operators.keys import top_per_key
from factorloom.sources.models import (
    INTERCEPT,
    MAX_MODEL_TERMS,
    LinearModel,
    Model,
    TableModel,
    Term,
)
from factorloom.sources.tables import create_local_df
from factorloom.study import RANK_DECIMALS, TARGET
from factorloom.workspace import materialize_to_parquet


def prediction_column(model: TableModel, columns: Sequence[str]) -> Column:
    """Return the model as one expression that reads only the features affecting the prediction."""
    return F.expr(model.sql(columns))


def imputed_count(model: Model, columns: Sequence[str]) -> Column:
    """Count the model's features that are missing, null or non-finite in each row."""
    return len(model.features) - count_finite(
        [name for name in model.features if name in columns]
    )


def predict(df: DataFrame, model: TableModel) -> DataFrame:
    """Add ``predicted_return``, without a shuffle or a Python worker."""
    return df.withColumn("predicted_return", prediction_column(model, df.columns))


def prediction_by_key(
    models: Mapping[int, Model], key: Column, features: Sequence[str]
) -> Column:
    """Score each row with the model selected by ``key``, returning null if no model matches.

    The models may be of any type, and ``features`` must include every feature they use.
    """

    @F.arrow_udf("double")
    def score(keys: pa.Array, values: pa.Array) -> pa.Array:
        matrix = arrays_to_matrix(values)
        predictions = np.full(len(keys), np.nan)
        for model_key, row_indices in iter_group_indices(keys):
            if model_key in models:
                columns = matrix_to_columns(matrix[row_indices], features)
                predictions[row_indices] = models[model_key].predict(
                    columns, len(row_indices)
                )
        return pa.array(predictions, from_pandas=True)

    return score(key, to_double_array(features))


def predict_with_models(
    df: DataFrame,
    models: Mapping[Sequence, LinearModel],
    key_schema: str,
    keep: Sequence[str],
    on: str | None = None,
) -> DataFrame:
    """Return the ``keep`` columns, model key columns and ``predicted_return`` per row and model.

    ``on`` is an optional join key present in both ``keep`` and the model keys; each row is then
    scored only by models with the same value. Each row is read once and never shuffled. With
    several models, matrix products on Arrow batches are faster than one compiled expression
    per model.
    """
    terms_by_model = [model.effective_terms(df.columns) for model in models.values()]
    features = sorted({term.feature for terms in terms_by_model for term in terms})
    means, slopes = _terms_to_matrices(terms_by_model, features)
    intercepts = [model.intercept for model in models.values()]
    key_names = StructType.fromDDL(key_schema).names
    model_join_keys = [key[key_names.index(on)] if on else 0 for key in models]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = arrays_to_matrix(batch["values"])
            row_join_keys = np.asarray(batch["match"])
            for model_index, intercept in enumerate(intercepts):
                row_indices = np.flatnonzero(
                    row_join_keys == model_join_keys[model_index]
                )
                centred = matrix[row_indices] - means[model_index]
                predictions = (
                    intercept
                    + np.where(np.isfinite(centred), centred, 0) @ slopes[model_index]
                )
                yield pa.record_batch(
                    [
                        batch["kept"].take(row_indices),
                        np.full(len(row_indices), model_index),
                        predictions,
                    ],
                    names=["kept", "number", "predicted_return"],
                )

    input_df = df.select(
        F.struct(*map(quoted, keep)).alias("kept"),
        (F.col(on) if on else F.lit(0)).alias("match"),
        to_double_array(features).alias("values"),
    )
    output_schema = (
        input_df.schema[:1].add("number", "long").add("predicted_return", "double")
    )
    indexed_keys = [(model_index, *key) for model_index, key in enumerate(models)]
    model_keys_df = create_local_df(
        df.sparkSession, indexed_keys, f"number long, {key_schema}"
    )
    scored = input_df.mapInArrow(score, output_schema).join(
        F.broadcast(model_keys_df), "number"
    )
    return scored.select(
        "kept.*", *(name for name in key_names if name != on), "predicted_return"
    )


def _terms_to_matrices(
    terms_by_model: Sequence[Sequence[Term]], features: Sequence[str]
) -> np.ndarray:
    """Build the mean and slope matrices, each with one row per model and one column per feature."""
    feature_indices = {name: i for i, name in enumerate(features)}
    matrices = np.zeros((2, len(terms_by_model), len(features)))
    for model_index, terms in enumerate(terms_by_model):
        for feature, mean, scale, coefficient in terms:
            matrices[:, model_index, feature_indices[feature]] = (
                mean,
                coefficient / scale,
            )
    return matrices


def predict_with_model_table(
    panel: DataFrame,
    models: DataFrame,
    keep: Sequence[str],
    max_terms: int = MAX_MODEL_TERMS,
) -> DataFrame:
    """Return the ``keep`` columns, ``model_name`` and ``predicted_return`` per row and model.

    A model table of up to ``max_terms`` rows is collected and sent to the tasks. A larger one stays
    distributed and is joined to the unpivoted feature values. Either way each row is scored
    independently, including duplicates, and a model without an intercept raises an error.
    """
    terms = models.take(max_terms + 1)
    if len(terms) > max_terms:
        return _predict_by_join(panel, models, keep)
    terms_by_model = defaultdict(list)
    for term in terms:
        terms_by_model[term.model_name].append(term)
    loaded_models = {
        (name,): LinearModel.from_rows(rows) for name, rows in terms_by_model.items()
    }
    return predict_with_models(panel, loaded_models, "model_name string", keep)


def _predict_by_join(
    panel: DataFrame, models: DataFrame, keep: Sequence[str]
) -> DataFrame:
    has_intercept = F.bool_or(F.col("feature") == INTERCEPT).alias("complete")
    if (
        not models.groupBy("model_name")
        .agg(has_intercept)
        .where("NOT complete")
        .isEmpty()
    ):
        raise ValueError(f"the model has no {INTERCEPT} row")
    used_features = (
        models.select("feature").where(F.col("feature").isin(panel.columns)).distinct()
    )
    features = [INTERCEPT, *(row.feature for row in used_features.collect())]
    input_df = panel.select(*map(quoted, dict.fromkeys([*keep, *features[1:]])))
    # Materialize the row IDs so that a task retry cannot assign them differently.
    indexed_df = materialize_to_parquet(
        input_df.withColumn("_row", F.monotonically_increasing_id())
    )
    row_key = ["_row", *keep]
    values = stack_finite_values(
        indexed_df.withColumn(INTERCEPT, F.lit(1.0)), features, row_key
    )
    z_score = F.when(F.col("slot") == 0, 1.0).otherwise(
        (F.col("value") - F.col("mean")) / F.col("scale")
    )
    return (
        values.withColumn("feature", slot_to_name(features))
        .join(models.dropDuplicates(["model_name", "feature"]), "feature")
        .groupBy(*row_key, "model_name")
        .agg(F.sum(F.col("coefficient") * z_score).alias("predicted_return"))
        .select(*keep, "model_name", "predicted_return")
    )


def regression_metrics(
    df: DataFrame,
    by: Sequence[str] = (),
    actual: str = TARGET,
    predicted: str = "predicted_return",
) -> DataFrame:
    """Compute ``n_rows``, ``bias``, ``mse`` and ``r2`` per group.

    Only rows where both the actual and the predicted value are finite are included.
    """
    return (
        df.where(is_finite(actual) & is_finite(predicted))
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(F.col(predicted) - F.col(actual)).alias("bias"),
            statistics.mean_squared_error(actual, predicted).alias("mse"),
            statistics.r_squared(actual, predicted).alias("r2"),
        )
    )


def mean_predictions(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``mean_prediction`` and ``n_rows`` per group and ticker."""
    return scored.groupBy(*by, "stock_ticker").agg(
        F.avg("predicted_return").alias("mean_prediction"), F.count("*").alias("n_rows")
    )


def top_stocks(scored: DataFrame, n: int = 100, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``n`` tickers ranked by mean prediction, breaking ties by ticker."""
    order_by = [F.round("mean_prediction", RANK_DECIMALS).desc(), "stock_ticker"]
    return top_per_key(mean_predictions(scored, by), by, order_by, n)


def feature_importance(models: DataFrame) -> DataFrame:
    """Rank each model's features by the absolute value of their standardised coefficients."""
    rank_window = Window.partitionBy("model_name").orderBy(
        F.desc("importance"), "feature"
    )
    return (
        models.where(F.col("feature") != INTERCEPT)
        .select("model_name", "feature", F.abs("coefficient").alias("importance"))
        .withColumn("rank_no", F.row_number().over(rank_window))
    )
