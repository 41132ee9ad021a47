"""Command-line interface. Each job is a subcommand whose options are the job's parameters."""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from factorloom.jobs import (
    backtest,
    cleaning,
    factors,
    models,
    portfolio,
    research,
    sentiment,
)
from factorloom.plans.catalogue import analyse
from factorloom.session import get_session
from factorloom.streaming.bars import account_values_stream, positions_stream
from factorloom.streaming.feeds import DEFAULT_BATCH_BYTES, Feed
from factorloom.streaming.filings import filing_sentiment_stream, refresh_filing_scores
from factorloom.streaming.holdings import portfolio_returns_stream
from factorloom.streaming.panel import clean_panel_stream, upsert_panel
from factorloom.streaming.sentiment import monthly_sentiment_stream

CLI_JOBS = (
    research.research_run,
    cleaning.clean_panel,
    factors.rank_factors,
    sentiment.load_archive,
    sentiment.filing_sentiment,
    sentiment.archive_sentiment,
    sentiment.combine_sentiment,
    sentiment.filing_reactions,
    sentiment.train_tone_classifier,
    sentiment.train_phrase_scorer,
    models.select_model,
    models.compare_models,
    models.fit_tree_model,
    models.tune_tree_model,
    models.explain_model,
    models.explain_predictions,
    portfolio.build_portfolio,
    portfolio.evaluate_performance,
    portfolio.attribute_returns,
    backtest.build_bars,
    backtest.backtest,
    backtest.backtest_report,
    backtest.backtest_tearsheet,
    upsert_panel,
    refresh_filing_scores,
    clean_panel_stream,
    filing_sentiment_stream,
    monthly_sentiment_stream,
    portfolio_returns_stream,
    positions_stream,
    account_values_stream,
    analyse,
)

_CONVERTERS = {int: int, float: float, dt.date: dt.date.fromisoformat}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one subcommand and wait for any streaming queries it starts to terminate."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("factorloom").setLevel(logging.INFO)

    job = options["job"]
    job_kwargs = {
        p.name: _resolve_argument(p, options) for p in _get_job_parameters(job)
    }
    result = job(spark or get_session(options["master"]), **job_kwargs)
    results = result if isinstance(result, list) else [result]
    _await_all_streams([item for item in results if isinstance(item, StreamingQuery)])


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Dataclass parameters get one option per field."""
    parser = argparse.ArgumentParser(
        "factorloom", description="Equity factor research on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default, whatever Spark is set up with"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in CLI_JOBS:
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.default):
                for name, hint in typing.get_type_hints(parameter.annotation).items():
                    _add_option(subparser, name, hint, getattr(parameter.default, name))
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        if any(parameter.annotation is Feed for parameter in _get_job_parameters(job)):
            _add_option(subparser, "batch_bytes", int, DEFAULT_BATCH_BYTES)
            _add_option(subparser, "multiline", bool, False)
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job, eval_str=True).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, hint: Any, default: Any
) -> None:
    option = "--" + name.replace("_", "-")
    required = default is inspect.Parameter.empty
    if hint is bool:
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=default
        )
        return
    sequence_types = [
        t for t in (hint, *typing.get_args(hint)) if typing.get_origin(t) is Sequence
    ]
    parser.add_argument(
        option,
        type=_CONVERTERS.get(
            typing.get_args(sequence_types[0])[0] if sequence_types else hint, str
        ),
        nargs="+" if sequence_types else None,
        required=required,
        default=default,
        help=None if required or default is None else f"default: {default}",
    )


def _resolve_argument(parameter: inspect.Parameter, options: dict[str, Any]) -> Any:
    if parameter.annotation is Feed:
        return Feed(
            options[parameter.name], None, options["batch_bytes"], options["multiline"]
        )
    if not dataclasses.is_dataclass(parameter.default):
        return options[parameter.name]
    return parameter.annotation(
        *(options[f.name] for f in dataclasses.fields(parameter.default))
    )


def _await_all_streams(queries: list[StreamingQuery]) -> None:
    """Poll the queries round-robin, so that a failure is raised while others are still running."""
    while queries:
        queries = [query for query in queries if not query.awaitTermination(1)]
