"""Aggregate expressions for return series and forecasts. Undefined statistics are null.

Merging partial aggregates can leave a variance such as 1e-35 for constant input, and dividing by
it would give a meaningless ratio. Constant inputs are therefore detected with ``min == max``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorloom.functions.columns import ColumnOrName, as_column
from factorloom.study import PERIODS_PER_YEAR


def varies(values: ColumnOrName) -> Column:
    """Return whether the group has at least two distinct values."""
    return F.min(values) < F.max(values)


def sample_stddev(values: ColumnOrName) -> Column:
    """Sample standard deviation: null for fewer than two values, exactly 0 for constant input."""
    return F.when(varies(values), F.stddev_samp(values)).when(F.count(values) > 1, 0.0)


def volatility(
    returns: ColumnOrName, periods_per_year: int = PERIODS_PER_YEAR
) -> Column:
    """Annualised sample standard deviation. For active returns, this is the tracking error."""
    return math.sqrt(periods_per_year) * sample_stddev(returns)


def sharpe_ratio(
    returns: ColumnOrName, periods_per_year: int = PERIODS_PER_YEAR
) -> Column:
    """Annualised mean divided by volatility. For active returns, this is the information ratio."""
    return F.try_divide(
        periods_per_year * F.avg(returns), volatility(returns, periods_per_year)
    )


def sortino_ratio(
    returns: ColumnOrName, periods_per_year: int = PERIODS_PER_YEAR
) -> Column:
    """Annualised mean divided by downside deviation (root mean squared loss, with gains as 0)."""
    returns = as_column(returns)
    squared_loss = F.when(returns < 0, returns * returns).when(returns >= 0, 0.0)
    return F.try_divide(
        math.sqrt(periods_per_year) * F.avg(returns), F.sqrt(F.avg(squared_loss))
    )


def _mask_incomplete_pairs(
    left: ColumnOrName, right: ColumnOrName
) -> tuple[Column, Column]:
    left, right = as_column(left), as_column(right)
    return F.when(right.isNotNull(), left), F.when(left.isNotNull(), right)


def beta(returns: ColumnOrName, market: ColumnOrName) -> Column:
    """OLS slope of returns on market returns, using only rows where both are non-null."""
    returns, market = _mask_incomplete_pairs(returns, market)
    slope = F.when(varies(returns), F.regr_slope(returns, market)).otherwise(0.0)
    return F.when(varies(market), slope)


def alpha(
    returns: ColumnOrName,
    market: ColumnOrName,
    periods_per_year: int = PERIODS_PER_YEAR,
) -> Column:
    """Annualised intercept of the regression used by :func:`beta`."""
    slope = beta(returns, market)
    returns, market = _mask_incomplete_pairs(returns, market)
    return periods_per_year * (F.avg(returns) - slope * F.avg(market))


def correlation(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Pearson correlation. Null if either column is constant, where the built-in would fail."""
    left, right = _mask_incomplete_pairs(left, right)
    corr = F.try_divide(
        F.covar_samp(left, right), sample_stddev(left) * sample_stddev(right)
    )
    return F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr)


def annualised_growth_rate(
    wealth: ColumnOrName,
    periods: ColumnOrName,
    periods_per_year: int = PERIODS_PER_YEAR,
) -> Column:
    """Compound annual growth rate from 1 to ``wealth`` over ``periods``; null if wealth < 0."""
    wealth = as_column(wealth)
    return F.when(
        wealth >= 0, F.pow(wealth, F.try_divide(F.lit(periods_per_year), periods)) - 1
    )


def mean_squared_error(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Mean squared difference between predicted and actual values."""
    error = as_column(predicted) - as_column(actual)
    return F.avg(error * error)


def r_squared(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """``1 - MSE / var(actual)``. If ``actual`` is constant: 1 for a perfect fit, otherwise 0."""
    mse = mean_squared_error(actual, predicted)
    r2 = 1 - F.try_divide(mse, F.var_pop(actual))
    return F.when(varies(actual), r2).when(mse == 0, 1.0).when(mse > 0, 0.0)
