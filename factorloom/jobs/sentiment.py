"""Compute sentiment from stored lookup pages, feeds and filings, and join it to the panel."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.columns import require_columns
from factorloom.functions.dates import is_month_end, month_end
from factorloom.functions.numeric import nullify_non_finite
from factorloom.operators import filings, phrases, tone
from factorloom.operators.keys import join_skewed
from factorloom.operators.panel import PANEL_KEY, clean_panel, month_end_lines
from factorloom.operators.phrases import PhraseScorerConfig
from factorloom.operators.reactions import (
    MAX_GAP_DAYS,
    price_reactions,
    reactions_by_tone,
)
from factorloom.operators.sentiment import (
    attach_events,
    attach_mean_sentiment,
    union_events,
    deduplicate_events,
)
from factorloom.operators.tone_network import score_pages_with_network
from factorloom.session import run_concurrently
from factorloom.sources import inputs
from factorloom.sources.archive import PAGE_TABLES, read_archive, read_fetches
from factorloom.sources.tables import (
    is_parquet,
    read_table,
    write_and_reload,
    write_table,
    write_tables,
)
from factorloom.study import STUDY_PERIOD, Period
from factorloom.workspace import materialize_to_parquet

log = logging.getLogger(__name__)

TEST_START_DATE = dt.date(2022, 1, 1)


def load_archive(spark: SparkSession, archive: str, output: str) -> None:
    """Compact a download archive, which has one file per document, into a single table."""
    write_table(read_archive(spark, archive).hint("rebalance", "path"), output)


def filing_sentiment(
    spark: SparkSession,
    panel: str,
    company_pages: str,
    filing_feeds: str,
    filing_pages: str,
    output: str,
    unresolved: str,
    lexicon: str | None = None,
    network: str | None = None,
    whole_text: bool = False,
    monthly: bool = False,
    period: Period = STUDY_PERIOD,
) -> None:
    """Write the cleaned panel joined with filing sentiment on ticker and date.

    Filings are scored with a ``lexicon`` table or with the ``network`` in a model directory, using
    their first 512 tokens unless ``whole_text`` is set. With ``monthly``, each row gets the mean
    sentiment of that month's filings, so mid-month filings count and no row is duplicated. Tickers
    without a company id are written to ``unresolved``; their rows are kept with neutral sentiment.
    A bucketed panel is not shuffled, and Parquet output preserves its bucketing.
    """
    page_scorer = _build_page_scorer(spark, lexicon, network, whole_text)
    panel_df = clean_panel(inputs.read_panel(spark, panel, reused=True), period)
    pages = inputs.read_filing_pages(spark, filing_pages)
    ticker_filings = _resolve_ticker_filings(
        panel_df, company_pages, filing_feeds, pages, unresolved, period
    )

    # Scoring is expensive, so first filter out filings that match no panel row.
    candidates = (
        ticker_filings
        if monthly
        else ticker_filings.filter(is_month_end("filing_date"))
    )
    candidates = candidates.withColumn("date", month_end("filing_date"))
    matched = join_skewed(
        candidates, panel_df.select(*PANEL_KEY).distinct(), PANEL_KEY, "left_semi"
    )
    events = materialize_to_parquet(
        tone.filing_events(materialize_to_parquet(matched), pages, page_scorer)
    )
    bucket_spec = inputs.get_panel_bucket_spec(spark, panel)
    if monthly:
        month_end_events = events.withColumn("date", month_end("date"))
        enriched = attach_mean_sentiment(
            panel_df, month_end_events, bucketed=bool(bucket_spec)
        )
    else:
        enriched = attach_events(panel_df, events, bucketed=bool(bucket_spec))
    write_table(enriched, output, bucket_spec if is_parquet(output) else None)


def archive_sentiment(
    spark: SparkSession,
    panel: str,
    archive: str,
    manifest: str,
    page_tables: str,
    output: str,
    unresolved: str,
    lexicon: str | None = None,
    network: str | None = None,
    whole_text: bool = False,
    monthly: bool = False,
    period: Period = STUDY_PERIOD,
) -> None:
    """Build the cleaned panel with sentiment from a download archive and its manifest.

    The three intermediate page tables are written to the ``page_tables`` directory, where the other
    filing jobs can read them. See ``filing_sentiment`` for the remaining options.
    """
    fetches = read_table(spark, manifest, multiline=True)
    tables_by_path = {
        f"{page_tables}/{table}.parquet": read_fetches(fetches, archive, kind)
        for kind, (table, *_) in PAGE_TABLES.items()
    }
    write_tables(spark, tables_by_path)
    filing_sentiment(
        spark,
        panel,
        *tables_by_path,
        output,
        unresolved,
        lexicon,
        network,
        whole_text,
        monthly,
        period,
    )


def combine_sentiment(
    spark: SparkSession,
    panel: str,
    company_pages: str,
    filing_feeds: str,
    filing_pages: str,
    outside_events: str,
    output: str,
    unresolved: str,
    lexicon: str | None = None,
    network: str | None = None,
    whole_text: bool = False,
    period: Period = STUDY_PERIOD,
) -> None:
    """Write the union of the panel tickers' scored filings and externally scored events.

    The ``source`` column identifies each event's origin. Events are not matched across sources, so
    similar events are all kept; only repeated deliveries of an external event are deduplicated.
    """
    page_scorer = _build_page_scorer(spark, lexicon, network, whole_text)
    panel_df = month_end_lines(inputs.read_panel(spark, panel), period)
    raw_events = inputs.read_sentiment(
        spark, outside_events, ["event_id", "form_type", "sentiment"]
    )
    external_events = nullify_non_finite(
        deduplicate_events(raw_events.filter(period.contains()), "form_type")
    )
    pages = inputs.read_filing_pages(spark, filing_pages)
    ticker_filings = _resolve_ticker_filings(
        panel_df, company_pages, filing_feeds, pages, unresolved, period
    )
    filing_events = tone.filing_events(
        materialize_to_parquet(ticker_filings), pages, page_scorer
    )
    all_events = union_events(
        filing_events.withColumn("source", F.lit("filing")),
        external_events.withColumn("source", F.lit("outside")),
    )
    columns = ["source", "event_id", *PANEL_KEY, "form_type", "filing_url", "sentiment"]
    write_table(all_events.select(columns), output)


def filing_reactions(
    spark: SparkSession,
    events: str,
    bars: str,
    output: str,
    summary: str,
    max_gap_days: int = MAX_GAP_DAYS,
    period: Period = STUDY_PERIOD,
) -> None:
    """Compute the price reaction to each scored filing and aggregate by form type and tone.

    The result uses post-filing closes, so it has look-ahead bias: use it for analysis only, not as
    a trading signal.
    """
    raw_events = inputs.read_sentiment(
        spark, events, required=("sentiment", "form_type")
    )
    unique_events = deduplicate_events(
        raw_events.filter(period.contains()), "form_type"
    )
    reactions = price_reactions(
        unique_events, inputs.read_bars(spark, bars), max_gap_days
    )
    write_table(
        reactions_by_tone(write_and_reload(reactions, output), ["form_type"]), summary
    )


def _build_page_scorer(
    spark: SparkSession, lexicon: str | None, network: str | None, whole_text: bool
) -> tone.PageScorer:
    if (lexicon is None) == (network is None):
        raise ValueError("pass either a lexicon or a network")
    if network is not None:
        return lambda pages: score_pages_with_network(
            pages, network, whole_text=whole_text
        )
    if phrases.is_phrase_scorer(scorer_df := read_table(spark, lexicon)):
        return lambda pages: phrases.score_pages(
            pages, scorer_df, tone.token_limit(whole_text)
        )
    weights = inputs.read_lexicon(spark, lexicon)
    return lambda pages: tone.score_pages(pages, weights, tone.token_limit(whole_text))


def _resolve_ticker_filings(
    panel_df: DataFrame,
    company_pages: str,
    filing_feeds: str,
    pages: DataFrame,
    unresolved: str,
    period: Period,
) -> DataFrame:
    """Link tickers to stored filings by ``fetch_id``, and write out tickers with no company id."""
    spark = panel_df.sparkSession
    listings = filings.parse_feeds(
        inputs.read_filing_feeds(spark, filing_feeds), period=period
    )
    lookup_pages = inputs.read_company_pages(spark, company_pages)
    companies = materialize_to_parquet(
        filings.resolve_company_ids(panel_df, lookup_pages)
    )
    unresolved_count = write_and_reload(
        filings.unresolved_tickers(companies), unresolved
    ).count()
    log.info("%d tickers have no company id; see %s", unresolved_count, unresolved)
    return filings.link_filings(
        companies, listings, filings.get_latest_successful_fetches(pages)
    )


def train_tone_classifier(
    spark: SparkSession,
    filing_pages: str,
    classifier: str,
    output: str,
    test_from: dt.date = TEST_START_DATE,
) -> None:
    """Train a tone lexicon on labelled filings, save it, and score each filing's full text.

    Labelled pages fetched on or after ``test_from`` (UTC) are held out, and their accuracy is
    logged. The saved ``classifier`` can be passed wherever a lexicon is expected.
    """
    texts = _build_train_test_split(spark, filing_pages, test_from)
    lexicon = write_and_reload(
        tone.learn_lexicon(texts.filter(F.col("split") == "train")), classifier
    )
    scored = tone.score_texts(texts, lexicon, ["url", "split", "tone_label"])
    predictions = write_and_reload(
        scored.withColumn("predicted_label", tone.likeliest_tone()), output
    )
    for row in tone.label_accuracy(predictions).collect():
        log.info("%s accuracy: %.3f on %d pages", row.split, row.accuracy, row.pages)


def train_phrase_scorer(
    spark: SparkSession,
    filing_pages: str,
    scorer: str,
    output: str,
    report: str,
    settings: PhraseScorerConfig = PhraseScorerConfig(),
    test_from: dt.date = TEST_START_DATE,
) -> None:
    """Train a phrase-based tone scorer, save it, and score each filing's text.

    A unigram baseline is trained on the same pages and assigns each filing a ``word_label``.
    Labelled pages fetched on or after ``test_from`` (UTC) are held out, and the per-split accuracy
    of both scorers is written to ``report``. The batch jobs accept the saved ``scorer`` in place of
    a lexicon.
    """
    texts = _build_train_test_split(spark, filing_pages, test_from)
    train_df = texts.filter(F.col("split") == "train")

    def predict_with_phrases() -> DataFrame:
        scorer_df = write_and_reload(
            phrases.fit_phrase_scorer(train_df, settings), scorer
        )
        scored = phrases.score_texts(texts, scorer_df, ["url", "split", "tone_label"])
        return scored.withColumn("predicted_label", tone.likeliest_tone())

    def predict_with_words() -> DataFrame:
        scored = tone.score_texts(
            texts, materialize_to_parquet(tone.learn_lexicon(train_df)), ["url"]
        )
        return materialize_to_parquet(
            scored.select("url", tone.likeliest_tone().alias("word_label"))
        )

    phrase_scores, word_labels = run_concurrently(
        spark, [predict_with_phrases, predict_with_words]
    )
    scores = write_and_reload(phrase_scores.join(word_labels, "url"), output)
    phrase_accuracy, word_accuracy = (
        tone.label_accuracy(scores, label_col).withColumnRenamed(
            "accuracy", f"{kind}_accuracy"
        )
        for kind, label_col in (("phrase", "predicted_label"), ("word", "word_label"))
    )
    for row in write_and_reload(
        phrase_accuracy.join(word_accuracy, ["split", "pages"]), report
    ).collect():
        log.info("%s accuracy on %d pages: %.3f by phrases, %.3f by words", *row)


def _build_train_test_split(
    spark: SparkSession, filing_pages: str, test_from: dt.date
) -> DataFrame:
    """Return a materialized table of each URL's latest text, label and ``split``."""
    pages = inputs.read_filing_pages(spark, filing_pages)
    require_columns(pages, ["fetched_at", "tone_label"], filing_pages)
    split = tone.training_split(
        dt.datetime.combine(test_from, dt.time(), dt.timezone.utc)
    )
    return materialize_to_parquet(
        filings.get_latest_texts(pages).withColumn("split", split)
    )
