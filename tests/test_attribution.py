import numpy as np
import pytest
from pytest import approx

from factorloom.jobs.portfolio import attribute_returns
from factorloom.operators import attribution
from factorloom.sources.tables import read_table
from tests import brute_force
from tests.support import HOLDINGS_SCHEMA, NAN, day, month_ends, rows

JANUARY, FEBRUARY = month_ends(2)


def test_factor_returns_match_direct_solve_across_cross_section_sizes(
    table, monkeypatch
):
    monkeypatch.setattr(attribution, "_TASKS_PER_BRANCH", 2)
    rng = np.random.default_rng(0)
    score_rows = []
    expected = []
    for date, num_stocks in zip(month_ends(4), (5000, 3, 2, 1)):
        x, y = rng.normal(size=(num_stocks + 1, 5)), np.append(
            rng.normal(size=num_stocks), NAN
        )
        x[:, 3], x[:, 4] = x[:, 0], 7
        z, intercept, slopes = brute_force.factor_returns(x, y)
        score_rows += [(date, *row) for row in zip(y, z.tolist())]
        expected.append(
            (date, num_stocks, approx(intercept), approx(slopes.tolist(), abs=1e-11))
        )
    scores = table(
        "date date, stock_exret double, z array<double>", score_rows
    ).repartition(5)
    assert rows(attribution.fit_factor_returns(scores)) == expected[:3]
    assert attribution.fit_factor_returns(scores.limit(0)).collect() == []


def test_attribution_components_sum_to_portfolio_return(spark, stored, tmp_path):
    panel_rows = [
        (1, 20200131, "A", 9.0, 9.0),
        (2, 20200131, "A", 0.31, 3.0),
        (3, 20200131, "B", -0.11, 1.0),
        (4, 20200131, "C", None, 3.0),
        (5, 20200131, "D", NAN, 1.0),
        (6, 20200229, "A", 0.5, 1.0),
    ]
    positions = [
        *[(1, JANUARY, "A", 0.5, 0.4)] * 2,
        (1, JANUARY, "D", -2.0, 0.1),
        (1, JANUARY, "B", 1.0, NAN),
        (1, JANUARY, None, 1.0, 0.03),
        (1, JANUARY, "a", 1.0, 0.04),
        (1, FEBRUARY, "A", 1.0, 0.5),
        (2, JANUARY, "A", None, 0.1),
        (2, day("1999-12-31"), "A", 1.0, 0.1),
    ]
    schema = (
        "line_id long, date int, stock_ticker string, stock_exret double, value double"
    )
    (tmp_path / "factors.txt").write_text("value\n")
    paths = [stored("panel.parquet", schema, panel_rows), f"{tmp_path}/factors.txt"]
    paths += [f"{tmp_path}/factor_returns.csv", f"{tmp_path}/parts.parquet"]
    attribute_returns(
        spark, stored("holdings.parquet", HOLDINGS_SCHEMA, positions), *paths
    )
    assert rows(read_table(spark, paths[2])) == [
        (JANUARY, "(intercept)", 2, approx(0.1)),
        (JANUARY, "value", 2, approx(0.2)),
    ]
    assert [row[2:] for row in rows(read_table(spark, paths[3]))] == [
        approx((3, 0.27, -0.1, 0.6, -0.3, 0.07)),
        (0, 0.5, 0, 0, 0, 0.5),
        (0, 0, 0, 0, 0, 0),
    ]
    with pytest.raises(ValueError, match="lacks required columns: weight"):
        attribute_returns(spark, paths[0], *paths)
