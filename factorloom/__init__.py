"""Equity factor research on Spark: panels, factors, filings, models, portfolios and backtests."""

__version__ = "0.1.0"
