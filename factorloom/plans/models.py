"""Return model training, time-series cross-validation and scoring with saved models."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.jobs import models as model_jobs
from factorloom.operators import folds, regression, scoring
from factorloom.operators.boosting import Boosting, fit_trees
from factorloom.operators.features import filter_finite_target
from factorloom.operators.sentiment import attach_mean_sentiment
from factorloom.operators.validation import Validation
from factorloom.plans.dataset import Dataset
from factorloom.sources.models import LinearModel, models_to_df, save_models
from factorloom.sources.tables import read_table, write_and_reload
from factorloom.study import TARGET

# The standard alpha shrinks nearly all coefficients to zero on monthly returns, so a weaker
# regularisation strength is included as well.
ALPHAS = (0.1, 0.002)
TUNING_ALPHAS = (0.1, 0.02, 0.005, 0.002)
TUNING_L1_RATIOS = (0.1, 0.5, 0.9)

_LINE = ("line_id", "stock_ticker", "date")


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows with a finite target to five expanding-window folds of equal test size."""
    labelled_df = filter_finite_target(Dataset(spark, data_dir).dated_lines)
    return folds.expanding_folds(labelled_df.select("line_id", "date", "stock_ticker"))


def expanding_folds_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five expanding-window folds by month, so no month spans a train/test split."""
    return folds.monthly_folds(
        filter_finite_target(Dataset(spark, data_dir).dated_lines)
    )


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save lasso models of excess returns on all catalog factors."""
    return _fit_and_save(Dataset(spark, data_dir), regression.lasso, ALPHAS)


def fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save elastic net models of excess returns on all catalog factors."""
    return _fit_and_save(Dataset(spark, data_dir), regression.elastic_net, ALPHAS)


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a ridge model of excess returns on all catalog factors."""
    return _fit_and_save(Dataset(spark, data_dir), regression.ridge, ALPHAS[:1]).drop(
        "alpha"
    )


def _fit_and_save(
    data: Dataset,
    family: Callable[[float], regression.Penalty],
    alphas: tuple[float, ...],
) -> DataFrame:
    family_name = family.__name__
    models = regression.fit_models(
        data.dated_lines, data.factors, {a: family(a) for a in alphas}
    )
    models_by_name = {
        f"{family_name}_{alpha}": model for alpha, model in models.items()
    }
    save_models(
        data.spark, models_by_name, data.output(f"{family_name}_models.parquet")
    )
    models_by_key = {(alpha,): model for alpha, model in models.items()}
    return models_to_df(data.spark, models_by_key, "alpha double")


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save boosted trees of excess returns on all catalog factors, one row per node."""
    data = Dataset(spark, data_dir)
    model_path = data.output("boosted_trees_model.parquet")
    model_jobs.fit_tree_model(
        spark, data.path("stock_panel"), data.path("factor_catalog"), model_path
    )
    return read_table(spark, model_path).drop("model_name")


def tree_model_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare boosted trees with the linear models and score every row with the best model.

    Also returns the tree model's out-of-fold prediction and the mean R-squared of both the tree
    model and the selected model.
    """
    data = Dataset(spark, data_dir)
    predictions_path = data.output("model_predictions.parquet")
    report_path = data.output("model_scores.csv")
    model_jobs.compare_models(
        spark,
        data.path("stock_panel"),
        data.path("factor_catalog"),
        model=data.output("best_model.parquet"),
        output=data.output("top_stocks.csv"),
        predictions=predictions_path,
        report=report_path,
    )
    summary_df = read_table(spark, report_path).selectExpr(
        "max(mean_r2) FILTER (WHERE model = 'boosted_trees') AS tree_r2",
        *(
            f"max({name}) FILTER (WHERE chosen) AS {name}"
            for name in ("model", "mean_r2")
        ),
    )
    summary_fields = zip(summary_df.dtypes, summary_df.first())
    return read_table(spark, predictions_path).select(
        *_LINE,
        "fold",
        F.col("held_out_boosted_trees").alias("tree_prediction"),
        "predicted_return",
        *(
            F.lit(value).cast(dtype).alias(name)
            for (name, dtype), value in summary_fields
        ),
    )


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search tree depth and count on five expanding-window folds and save the best model."""
    data = Dataset(spark, data_dir)
    model_path = data.output("tuned_trees.parquet")
    report_path = data.output("tree_tuning.parquet")
    input_paths = data.path("stock_panel"), data.path("factor_catalog")
    model_jobs.tune_tree_model(spark, *input_paths, model_path, report_path)
    return read_table(spark, report_path)


def prediction_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factor contributions to the saved main model's predictions, aggregated by year."""
    data = Dataset(spark, data_dir)
    return _summarise_yearly_contributions(data, data.path("saved_models"), "main")


def tree_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees, compute exact Shapley values per prediction and aggregate by year."""
    data = Dataset(spark, data_dir)
    # With no labelled rows to train on, fall back to a constant model with no features.
    model = fit_trees(data.dated_lines, data.factors) or LinearModel(0.0, ())
    model_path = data.output("explained_trees.parquet")
    save_models(spark, {"boosted_trees": model}, model_path)
    return _summarise_yearly_contributions(data, model_path, "boosted_trees")


def _summarise_yearly_contributions(data: Dataset, model: str, name: str) -> DataFrame:
    detail_path, yearly_path = (
        data.output(f"{name}_contributions_by_{grain}.parquet")
        for grain in ("line", "year")
    )
    model_jobs.explain_predictions(
        data.spark, data.path("stock_panel"), model, detail_path, yearly_path, name
    )
    return read_table(data.spark, yearly_path)


def _build_five_fold_validation(spark: SparkSession, data_dir: str) -> Validation:
    data = Dataset(spark, data_dir)
    return Validation.expanding(data.dated_lines, data.factors)


def feature_scaling_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fold's imputation values, feature scales and test-set drift."""
    return _build_five_fold_validation(spark, data_dir).scaling()


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate lasso, elastic net and ridge on five expanding-window folds."""
    return _build_five_fold_validation(spark, data_dir).scores(
        regression.standard_candidates()
    )


def tune_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the elastic net's alpha and L1 ratio on five expanding-window folds."""
    return _build_five_fold_validation(spark, data_dir).tune_elastic_net(
        TUNING_ALPHAS, TUNING_L1_RATIOS
    )


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test row with each candidate model, trained on earlier rows only."""
    predictions_df = _build_five_fold_validation(spark, data_dir).predictions(
        regression.standard_candidates()
    )
    return predictions_df.select(
        "model", "line_id", "fold", "stock_ticker", "date", TARGET, "predicted_return"
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the increase in the ridge model's error per fold when each factor is permuted."""
    return _build_five_fold_validation(spark, data_dir).importance(regression.ridge())


def tree_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation importance for boosted trees, which also capture non-linear effects."""
    return _build_five_fold_validation(spark, data_dir).importance(Boosting())


def yearly_ridge_forecasts(data: Dataset) -> DataFrame:
    """Score each year's panel rows with a ridge model trained on all earlier years."""
    validation = Validation.yearly(data.dated_lines, data.factors)
    return validation.predictions({"ridge": regression.ridge()})


def walk_forward_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the ridge model yearly and predict the next year, so forecasts are out-of-sample."""
    forecasts_df = yearly_ridge_forecasts(Dataset(spark, data_dir))
    return forecasts_df.select(*_LINE, "train_rows", "predicted_return")


def walk_forward_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge coefficients used for each forecast year, to assess their stability."""
    data = Dataset(spark, data_dir)
    validation = Validation.yearly(data.dated_lines, data.factors)
    return validation.coefficients(regression.ridge()).withColumnRenamed("fold", "year")


def sentiment_feature_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the ridge model with and without month-to-date filing sentiment."""
    data = Dataset(spark, data_dir)
    enriched_df = attach_mean_sentiment(
        data.dated_lines, data.events, span="month_to_date"
    )
    fold_col = folds.fold_index_column(filter_finite_target(data.dated_lines))
    validation = Validation.over(enriched_df, [*data.factors, "sentiment"], fold_col)
    coverage_df = validation.rows.groupBy(fold_col.alias("fold")).agg(
        F.count_if(F.col("events") > 0).alias("test_rows_scored")
    )
    return (
        validation.feature_lift("sentiment", regression.ridge())
        .join(coverage_df, "fold")
        .select(
            "fold",
            "test_rows",
            "test_rows_scored",
            "mse_base",
            "r2_base",
            F.col("mse_with").alias("mse_sentiment"),
            F.col("r2_with").alias("r2_sentiment"),
        )
    )


def predict_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full panel with the saved main model and count the imputed values per row."""
    data = Dataset(spark, data_dir)
    model, panel_df = data.model(), data.dated_lines
    return panel_df.select(
        *_LINE,
        scoring.prediction_column(model, panel_df.columns).alias("predicted_return"),
        scoring.imputed_count(model, panel_df.columns).alias("imputed"),
    )


def saved_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly regression metrics for each saved model."""
    data = Dataset(spark, data_dir)
    labelled_df = filter_finite_target(data.dated_lines).withColumn(
        "year", F.year("date")
    )
    scored_df = scoring.predict_with_model_table(
        labelled_df, data.models, keep=["year", TARGET]
    )
    return scoring.regression_metrics(scored_df, by=["model_name", "year"]).drop("bias")


def top_stocks_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 stocks by mean prediction for each saved model."""
    data = Dataset(spark, data_dir)
    scored_df = scoring.predict_with_model_table(
        data.dated_lines, data.models, keep=["stock_ticker"]
    )
    top_stocks_df = scoring.top_stocks(scored_df, by=["model_name"])
    return top_stocks_df.select(
        "model_name", "rank_no", "stock_ticker", "mean_prediction", "n_rows"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each saved model's features, ranked by absolute coefficient."""
    data = Dataset(spark, data_dir)
    importance_df = scoring.feature_importance(data.models)
    return write_and_reload(importance_df, data.output("feature_importance.csv"))
