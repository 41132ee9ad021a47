"""End-to-end job tests on a small synthetic dataset of panel rows, pages and feeds."""

import logging
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from factorloom.cli import CLI_JOBS, main
from factorloom.jobs import portfolio
from factorloom.jobs.backtest import backtest, backtest_report, build_bars
from factorloom.jobs.cleaning import clean_panel
from factorloom.jobs.factors import rank_factors
from factorloom.jobs.sentiment import archive_sentiment, filing_sentiment, load_archive
from factorloom.operators.trading import TradingRule
from factorloom.sources import inputs
from factorloom.sources.merged import read_snapshot
from factorloom.sources.models import LinearModel, Term, save_models
from factorloom.sources.tables import write_table
from tests.support import (
    BARS_SCHEMA,
    HOLDINGS_SCHEMA,
    MARKET_SCHEMA,
    feed,
    month_ends,
    rows,
)

DATES = month_ends(24)


@pytest.fixture(scope="module")
def study(tmp_path_factory):
    """Write the inputs as plain CSV files, as a user would supply them, and return their paths."""
    input_dir = tmp_path_factory.mktemp("study")
    rng = np.random.default_rng(11)
    panel = pd.DataFrame(
        [(f"{date:%Y%m%d}", ticker) for ticker in "FEDCBA" for date in DATES]
        + [("202001", "A")],
        columns=["date", "stock_ticker"],
    )
    panel[["signal", "noise"]] = rng.normal(size=(len(panel), 2))
    panel["stock_exret"] = 0.05 * panel.signal + 0.01 * rng.normal(size=len(panel))
    panel["price"] = rng.uniform(90, 110, len(panel))
    tables = {
        "raw_panel": panel,
        "factor_list": {"variable": ["noise", "signal", "absent"]},
        "market": {"rf": 0.001, "sp_ret": rng.normal(0, 0.03, 24), "date": DATES},
        "company_pages": {
            "fetch_id": [1],
            "stock_ticker": "A",
            "html": "<a>\nCIK=0000000007</a>",
        },
        "filing_feeds": {
            "fetch_id": [2],
            "cik": "0000000007",
            "form_type": "8-K",
            "xml": feed(
                *((str(date), "good") for date in DATES[:10]), ("2020-01-31", "dull")
            ),
        },
        "filing_pages": {
            "fetch_id": [3, 4],
            "url": ["good", "dull"],
            "html": ['<p>"up",\n', "<p>"],
        },
        "lexicon": {
            "token": ["up"],
            "w_negative": 0,
            "w_positive": math.log(2),
            "w_neutral": 0,
        },
    }
    for name, content in tables.items():
        pd.DataFrame(content).to_csv(input_dir / f"{name}.csv", index=False)
    return {name: str(input_dir / f"{name}.csv") for name in tables}


@pytest.fixture
def out(tmp_path):
    return lambda name: str(tmp_path / name)


def read_csv(table_dir):
    """Read an output table as an external tool would: one part file at a time, each with a header."""
    parts = [pd.read_csv(part) for part in sorted(Path(table_dir).glob("part-*.csv"))]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def test_clean_panel_sorts_output_and_quarantines_malformed_records(spark, study, out):
    for _ in range(2):
        clean_panel(spark, study["raw_panel"], out("clean"), out("unreadable"))
        clean_df = read_csv(out("clean"))
        assert [*zip(clean_df.date, clean_df.stock_ticker)] == [
            (str(d), t) for d in DATES for t in "ABCDEF"
        ]
    assert {"signal", "noise", "price", "stock_exret"} < set(clean_df.columns)
    assert read_csv(out("unreadable")).date.tolist() == [202001]


def test_rank_factors_sorts_by_score_and_logs_panel_profile(spark, study, out, caplog):
    caplog.set_level(logging.INFO, "factorloom")
    rank_factors(spark, study["raw_panel"], study["factor_list"], out("scores"))
    assert read_csv(out("scores")).factor.tolist() == ["signal", "noise"]
    assert (
        "144 rows and 7 columns" in caplog.text
        and "signal (double): 0 missing" in caplog.text
    )


def test_load_archive_compacts_small_files_into_one(spark, tmp_path, out):
    (tmp_path / "archive/filing").mkdir(parents=True)
    for i in range(50):
        (tmp_path / f"archive/filing/{i}.html").write_text(f"<p>{i}")
    load_archive(spark, out("archive"), out("documents.parquet"))
    documents = spark.read.parquet(out("documents.parquet"))
    assert rows(documents, "fetch_id", "body") == [(i, f"<p>{i}") for i in range(50)]
    assert len(documents.inputFiles()) == 1


@pytest.mark.parametrize(
    ("job", "header", "arguments", "absent"),
    [
        (clean_panel, "date", 2, "stock_ticker"),
        (rank_factors, "date,stock_ticker", 2, "stock_exret"),
        (portfolio.evaluate_performance, "stock_exret", 3, "date, weight"),
        (backtest, "date,stock_ticker,sentiment,predicted_return", 1, "close"),
    ],
)
def test_missing_required_column_fails_before_writing(
    spark, tmp_path, out, job, header, arguments, absent
):
    (tmp_path / "input.csv").write_text(header + "\n")
    with pytest.raises(ValueError, match=f"lacks required columns: {absent}"):
        job(spark, out("input.csv"), *(out(f"other{i}") for i in range(arguments)))
    assert [path.name for path in tmp_path.iterdir()] == ["input.csv"]


def test_missing_model_fails_before_writing_portfolio(spark, study, out):
    with pytest.raises(FileNotFoundError):
        portfolio.build_portfolio(
            spark, study["raw_panel"], out("model"), out("holdings")
        )
    assert not Path(out("holdings")).exists()


def test_missing_optional_panel_columns_are_logged_without_failing(
    spark, study, stored, out, caplog
):
    save_models(
        spark, {"m": LinearModel(0.1, (Term("sentiment", 0, 1, 1),))}, out("model")
    )
    portfolio.build_portfolio(
        spark, study["raw_panel"], out("model"), out("holdings"), leg_size=1
    )
    assert "panel lacks: sentiment" in caplog.text
    assert {"noise", "price", "weight"} < set(read_csv(out("holdings")).columns)

    events = stored("events.csv", "stock_ticker string, date date, sentiment double")
    build_bars(
        spark,
        study["raw_panel"],
        events,
        out("model"),
        study["market"],
        out("bars"),
        price="prc",
    )
    assert "bar columns: close, predicted_return" in caplog.text
    assert read_csv(out("bars")).date.tolist() == [
        str(date) for date in DATES for _ in range(6)
    ]


def test_missing_sentiment_is_logged_and_defaults_to_neutral(
    spark, study, stored, out, caplog
):
    save_models(spark, {"m": LinearModel(0.1, ())}, out("model"))
    events = stored("events.csv", "stock_ticker string, date date", [("A", DATES[0])])
    build_bars(
        spark, study["raw_panel"], events, out("model"), study["market"], out("bars")
    )
    assert "bar columns: sentiment" in caplog.text
    assert read_csv(out("bars")).sentiment.tolist() == [0] * 144


def test_duplicate_market_dates_are_reported_before_writing(spark, stored, out):
    market = stored(
        "market.csv",
        MARKET_SCHEMA,
        [(date, 0, 0) for date in [*DATES, DATES[1], DATES[3]]],
    )
    holdings = stored("holdings.csv", HOLDINGS_SCHEMA, [(1, DATES[1], "A", 1, 0.1)])
    with pytest.raises(ValueError, match="these dates: 2020-02-29, 2020-04-30$"):
        portfolio.evaluate_performance(
            spark, holdings, market, out("metrics"), out("wealth")
        )
    with pytest.raises(ValueError, match="2020-02-29"):
        backtest_report(spark, stored("bars.csv", BARS_SCHEMA), market, out("metrics"))
    assert not Path(out("metrics")).exists()


def test_sentiment_is_scored_from_archive_and_csv_manifest(spark, study, tmp_path, out):
    bodies = {
        "lookup": "CIK=0000000007",
        "feed": feed(("2020-01-31", "u")),
        "filing": "<p>up",
    }
    for kind, body in bodies.items():
        (tmp_path / "archive" / kind).mkdir(parents=True)
        (tmp_path / "archive" / kind / "1.html").write_text(body)
    (tmp_path / "manifest.csv").write_text(
        "kind,fetch_id,file,fetched_at,stock_ticker,cik,form_type,url\n"
        "lookup,1,1.html,2024-01-01T00:00:00Z,A,,,\n"
        "feed,1,1.html,2024-01-01T00:00:00Z,,0000000007,8-K,\n"
        "filing,1,1.html,2024-01-01T00:00:00Z,,,,u\n"
        "filing,2,,2024-01-02T00:00:00Z,,,,u\n"
    )
    paths = map(out, ["archive", "manifest.csv", "pages", "toned", "unresolved"])
    archive_sentiment(spark, study["raw_panel"], *paths, study["lexicon"])
    assert read_csv(out("toned")).dropna().sentiment.tolist() == [0.25]
    pages = inputs.read_filing_pages(spark, out("pages/filing_pages.parquet"))
    assert rows(pages, "fetch_id", "html") == [(1, "<p>up"), (2, None)]


def test_backtest_report_writes_chart_tables(spark, study, stored, out):
    closes = [100, 110, 99, 121, 110, 132, 140, 150]
    bars = stored(
        "bars.csv",
        BARS_SCHEMA,
        [(0, "A", d, close, 1, 1) for d, close in zip(DATES, closes)],
    )
    backtest_report(
        spark,
        bars,
        study["market"],
        out("r"),
        "csv",
        TradingRule(stake=1, commission=0),
    )
    report = {path.stem: read_csv(path) for path in Path(out("r")).iterdir()}
    assert report["metrics"].total_return.tolist() == approx([0.5])
    assert report["yearly"].period_return.tolist() == approx([0.5])
    assert report["cumulative"].wealth.tolist() == approx(
        [close / 100 for close in closes[1:]]
    )
    assert report["monthly"].loc[0, "m01":"m03"].tolist() == approx([0, 0.1, -0.1])
    assert report["drawdowns"].drawdown.min() == approx(-0.1)
    assert report["longest_drawdowns"].depth.tolist() == approx([-0.1, -1 / 11])
    assert report["rolling"].dropna().date.tolist() == [
        str(date) for date in DATES[6:8]
    ]


class TestCommandLine:
    @pytest.mark.parametrize("job", CLI_JOBS)
    def test_every_job_has_help(self, job, capsys):
        with pytest.raises(SystemExit, match="0"):
            main([job.__name__.replace("_", "-"), "--help"])
        assert "usage: factorloom" in capsys.readouterr().out

    def test_options_are_passed_to_job(self, spark, study, out):
        paths = [
            "--raw-panel",
            study["raw_panel"],
            "--output",
            out("c"),
            "--unreadable",
            out("u"),
        ]
        main(["clean-panel", *paths, "--start", "2021-12-01"], spark)
        assert read_csv(out("c")).date.tolist() == ["2021-12-31"] * 6

    def test_streaming_job_infers_schema_and_awaits_termination(
        self, spark, stored, out
    ):
        input_path = stored(
            "inbox.csv",
            BARS_SCHEMA,
            [(1, "A", DATES[0], 1, 0.2, 1), (2, "A", DATES[1], 1, 0.4, 1)],
        )
        options = [
            "--bars",
            input_path,
            "--table",
            out("t.parquet"),
            "--sentiment-threshold",
            "0.3",
        ]
        main(["positions-stream", *options], spark)
        assert rows(read_snapshot(spark, out("t.parquet")), "bar_id", "action") == [
            (1, "none"),
            (2, "buy"),
        ]

    def test_analyses_write_results_and_side_outputs(self, spark, data_dir, out):
        options = ["--data", data_dir, "--output", out("a"), "--table-format", "csv"]
        main(["analyse", "--names", "filing_fetch_backlog", *options], spark)
        result = read_csv(out("a/results/filing_fetch_backlog.csv"))
        assert len(result) == len(read_csv(out("a/backlog.csv"))) > 0
        with pytest.raises(ValueError, match="choose from"):
            main(["analyse", "--names", "nothing", *options], spark)
