"""Registry of the built-in analyses, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from factorloom.plans import (
    factors,
    filings,
    models,
    panel,
    portfolios,
    prices,
    research,
    trading,
)
from factorloom.plans.dataset import OUTPUT_DIR_CONF_KEY
from factorloom.session import configured
from factorloom.sources.tables import write_table


def _is_analysis(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters) == ["spark", "data_dir"]


ANALYSES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        panel,
        factors,
        models,
        filings,
        portfolios,
        prices,
        trading,
        research,
    )
    for name, function in inspect.getmembers(module, _is_analysis)
}


def analyse(
    spark: SparkSession,
    names: Sequence[str],
    data: str,
    output: str,
    table_format: str = "parquet",
) -> None:
    """Run the named built-in analyses on a data directory.

    Each result is written to ``<output>/results/<name>``. Any other tables that the analyses
    produce are written directly under ``output``.
    """
    if unknown := [name for name in names if name not in ANALYSES]:
        raise ValueError(
            f"unknown analyses {unknown}; choose from: {', '.join(sorted(ANALYSES))}"
        )
    with configured(spark, {OUTPUT_DIR_CONF_KEY: output}):
        for name in names:
            write_table(
                ANALYSES[name](spark, data), f"{output}/results/{name}.{table_format}"
            )
