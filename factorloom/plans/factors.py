"""Factor analyses: standardisation, yearly rankings and single-factor strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.operators import (
    attribution,
    correlations,
    factor_strategies,
    features,
    information,
)
from factorloom.operators.exposures import cross_sectional_scores
from factorloom.operators.regression import fit_models, ridge
from factorloom.plans.dataset import Dataset
from factorloom.sources.models import save_models
from factorloom.sources.tables import create_local_df
from factorloom.study import TARGET

_SCREENED_SCHEMA = "rank_no int, factor string, mi double, coefficient double, intercept double, n_rows long"


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-impute each listed factor and scale it to zero mean and unit variance."""
    dataset = Dataset(spark, data_dir)
    return features.standardize(dataset.month_end_lines, dataset.factors).drop("filled")


def top_factors_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's top 20 factors by mutual information, to assess ranking stability."""
    dataset = Dataset(spark, data_dir)
    records = dataset.month_end_lines.withColumn("year", F.year("date"))
    scores = information.mutual_information(records, dataset.factors, by="year")
    has_enough_rows = F.col("n_rows") > information.NEIGHBOURS
    top_factors = information.top_factors(scores.filter(has_enough_rows), by=["year"])
    return top_factors.select("year", "rank_no", "factor", "mi", "n_rows")


def single_factor_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each listed factor as the only signal of a monthly long/short portfolio."""
    dataset = Dataset(spark, data_dir)
    returns = factor_strategies.factor_returns(dataset.current_lines, dataset.factors)
    return factor_strategies.factor_performance(returns)


def screened_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a ridge model on the top 20 factors by mutual information."""
    dataset = Dataset(spark, data_dir)
    scores = information.mutual_information(dataset.month_end_lines, dataset.factors)
    top_factors = information.top_factors(scores).collect()
    models = fit_models(
        dataset.month_end_lines,
        [row.factor for row in top_factors],
        {"screened": ridge()},
    )
    save_models(spark, models, dataset.output("screened_model.parquet"))
    rows = [
        (row.rank_no, row.factor, row.mi, term.coefficient, model.intercept, row.n_rows)
        for model in models.values()
        for row, term in zip(top_factors, model.terms)
    ]
    return create_local_df(spark, rows, _SCREENED_SCHEMA)


def factor_information_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each factor's mean information coefficient and its statistical significance."""
    dataset = Dataset(spark, data_dir)
    return factor_strategies.information_coefficients(
        dataset.current_lines, dataset.factors
    )


def factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the listed factors to identify redundant ones."""
    dataset = Dataset(spark, data_dir)
    return correlations.factor_correlations(dataset.current_lines, dataset.factors)


def monthly_factor_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each factor's monthly return, controlling for all other factors."""
    dataset = Dataset(spark, data_dir)
    scores = cross_sectional_scores(
        dataset.current_lines, dataset.factors, keep=["date", TARGET]
    )
    return attribution.unpivot_factor_returns(
        attribution.fit_factor_returns(scores), dataset.factors
    )
