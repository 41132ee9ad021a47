"""Access to a data directory containing one ``<table>.parquet`` per study input."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators import features, filings, panel, performance, series, trading
from factorloom.sources import inputs
from factorloom.sources.models import TableModel, load_model, read_models
from factorloom.study import STUDY_PERIOD
from factorloom.workspace import create_scratch_dir

OUTPUT_DIR_CONF_KEY = "spark.factorloom.output.dir"

BY_PORTFOLIO = ("portfolio_id",)


@dataclass(frozen=True)
class Dataset:
    """The input tables of a data directory, and the derived views shared across analyses."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{table}.parquet"

    def output(self, name: str) -> str:
        """Return an output path under ``OUTPUT_DIR_CONF_KEY``, or a scratch directory if unset."""
        return f"{self._output_folder}/{name}"

    @cached_property
    def _output_folder(self) -> str:
        return self.spark.conf.get(OUTPUT_DIR_CONF_KEY, None) or create_scratch_dir(
            self.spark, "output"
        )

    @cached_property
    def raw_panel(self) -> DataFrame:
        """The raw stock panel."""
        return inputs.read_panel(self.spark, self.path("stock_panel"))

    @cached_property
    def dated_lines(self) -> DataFrame:
        """Panel records with a ticker and a valid date in the study period."""
        return panel.dated_lines(self.raw_panel)

    @cached_property
    def month_end_lines(self) -> DataFrame:
        """The dated records that fall on a month end."""
        return panel.month_end_lines(self.raw_panel)

    @cached_property
    def current_lines(self) -> DataFrame:
        """The latest month-end record per ticker and date."""
        return panel.drop_superseded_records(self.month_end_lines)

    @cached_property
    def factor_list(self) -> list[str]:
        """The factor names listed in the factor catalog."""
        return inputs.read_factor_list(self.spark, self.path("factor_catalog"))

    @cached_property
    def factors(self) -> list[str]:
        """The listed factors that are present in the panel."""
        return features.available_factors(self.raw_panel, self.factor_list)

    @cached_property
    def market(self) -> DataFrame:
        """The full benchmark series, not filtered to the study period."""
        return inputs.read_benchmark(
            self.spark, self.path("market_series"), period=None
        )

    @cached_property
    def events(self) -> DataFrame:
        """Filing sentiment events from an external scorer."""
        return inputs.read_sentiment(self.spark, self.path("sentiment_events"))

    @cached_property
    def models(self) -> DataFrame:
        """The table of saved models."""
        return read_models(self.spark, self.path("saved_models"))

    def model(self, name: str = "main") -> TableModel:
        """Load a saved model by name."""
        return load_model(self.spark, self.path("saved_models"), name)

    @cached_property
    def holdings(self) -> DataFrame:
        """Reported positions within the study period."""
        positions = inputs.read_holdings(self.spark, self.path("holdings"))
        return positions.filter(STUDY_PERIOD.contains())

    @cached_property
    def portfolio_returns(self) -> DataFrame:
        """Return and exposure per portfolio and date."""
        return performance.portfolio_returns(self.holdings, BY_PORTFOLIO)

    @cached_property
    def benchmarked_returns(self) -> DataFrame:
        """Portfolio returns joined to benchmark returns, restricted to the benchmark's dates."""
        return performance.align_benchmark(self.portfolio_returns, self.market)

    @cached_property
    def bars(self) -> DataFrame:
        """The latest bar with a valid price per ticker and date."""
        return trading.get_latest_valid_bars(
            inputs.read_bars(self.spark, self.path("price_bars"))
        )

    @cached_property
    def price_returns(self) -> DataFrame:
        """Bars with a non-null return since the ticker's previous bar."""
        returns = series.period_returns(self.bars, "close", trading.BY_TICKER)
        return returns.filter(returns["period_return"].isNotNull())

    @cached_property
    def companies(self) -> DataFrame:
        """The company ID for each ticker in the month-end records."""
        lookup_pages = inputs.read_company_pages(self.spark, self.path("company_pages"))
        return filings.resolve_company_ids(self.month_end_lines, lookup_pages)

    @cached_property
    def listings(self) -> DataFrame:
        """The 8-K and 10-K filings in the study period, parsed from the stored feeds."""
        return filings.parse_feeds(
            inputs.read_filing_feeds(self.spark, self.path("filing_feeds"))
        )

    @cached_property
    def pages(self) -> DataFrame:
        """Filing pages, one row per fetch."""
        return inputs.read_filing_pages(self.spark, self.path("filing_pages"))

    @cached_property
    def lexicon(self) -> DataFrame:
        """The tone lexicon."""
        return inputs.read_lexicon(self.spark, self.path("tone_lexicon"))
