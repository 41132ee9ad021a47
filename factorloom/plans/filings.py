"""Filing analyses: download requests, fetch coverage, tone scoring and joins to the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.dates import is_month_end
from factorloom.jobs import sentiment as sentiment_jobs
from factorloom.operators import filings, panel, sentiment, tone
from factorloom.plans.dataset import Dataset
from factorloom.sources.tables import read_table, write_and_reload, write_table
from factorloom.study import STUDY_PERIOD, TARGET
from factorloom.workspace import materialize_to_parquet

_TONE_COLUMNS = (
    "url split predicted_label p_negative p_positive p_neutral sentiment".split()
)


def resolve_company_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each panel ticker's company ID from its lookup page, with a reason if unresolved."""
    return Dataset(spark, data_dir).companies


def filing_request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lookup and feed URLs that a downloader must fetch for the panel's tickers."""
    dataset = Dataset(spark, data_dir)
    return write_and_reload(
        filings.build_request_urls(dataset.companies), dataset.output("requests.csv")
    )


def parse_filing_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored feeds into a list of 8-K and 10-K filings in the study period."""
    return Dataset(spark, data_dir).listings


def filing_paragraph_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the paragraph text of every stored filing page."""
    pages = Dataset(spark, data_dir).pages
    return filings.with_paragraph_text(pages.select("fetch_id", "url", "html"))


def link_ticker_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each panel ticker to its stored filings, and write the tickers without a company ID."""
    dataset = Dataset(spark, data_dir)
    companies = materialize_to_parquet(dataset.companies)
    write_table(
        filings.unresolved_tickers(companies), dataset.output("unresolved_tickers.csv")
    )
    linked = filings.link_filings(
        companies,
        dataset.listings,
        filings.get_latest_successful_fetches(dataset.pages),
    )
    return linked.select("stock_ticker", *filings.LISTING_KEY, "fetch_id")


def filing_fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the filings that are listed in feeds but not yet stored, so a download can resume."""
    dataset = Dataset(spark, data_dir)
    return write_and_reload(
        filings.fetch_backlog(dataset.listings, dataset.pages),
        dataset.output("backlog.csv"),
    )


def filing_coverage_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many filings per ticker are dropped between the feed and the panel."""
    dataset = Dataset(spark, data_dir)
    return filings.filing_coverage(
        dataset.month_end_lines, dataset.companies, dataset.listings, dataset.pages
    )


def filing_tone_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored filing's tone on its first 512 tokens, the neural model's input limit."""
    dataset = Dataset(spark, data_dir)
    return tone.score_pages(dataset.pages, dataset.lexicon)


def filing_tone_whole_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored filing's tone without truncation, so later passages are included."""
    dataset = Dataset(spark, data_dir)
    return tone.score_pages(dataset.pages, dataset.lexicon, max_tokens=None)


def train_tone_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a tone classifier on the labelled filings, then score all filings with it."""
    dataset = Dataset(spark, data_dir)
    scores_path = dataset.output("learned_tone_scores.parquet")
    sentiment_jobs.train_tone_classifier(
        spark,
        dataset.path("filing_pages"),
        dataset.output("tone_classifier.parquet"),
        scores_path,
    )
    return read_table(spark, scores_path).select(_TONE_COLUMNS)


def phrase_tone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a phrase-level scorer, then score all filings with it and a word-level one.

    Every row includes both scorers' accuracy on the held-out pages.
    """
    dataset = Dataset(spark, data_dir)
    scores_path = dataset.output("phrase_tone_scores.parquet")
    report_path = dataset.output("tone_accuracy.csv")
    sentiment_jobs.train_phrase_scorer(
        spark,
        dataset.path("filing_pages"),
        dataset.output("phrase_scorer.parquet"),
        scores_path,
        report_path,
    )
    test_metrics = (
        read_table(spark, report_path).filter(F.col("split") == "test").first()
    )
    accuracy_cols = (
        F.lit(test_metrics and test_metrics[name]).cast("double").alias(name)
        for name in ("phrase_accuracy", "word_accuracy")
    )
    return read_table(spark, scores_path).select(
        *_TONE_COLUMNS, "word_label", *accuracy_cols
    )


def attach_sentiment_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join scored filings to month-end records on an exact ticker and date match."""
    dataset = Dataset(spark, data_dir)
    records = dataset.month_end_lines.select("line_id", "stock_ticker", "date")
    events = sentiment.deduplicate_events(
        dataset.events.filter(is_month_end("date")), "form_type"
    )
    joined = sentiment.attach_events(records, events)
    return joined.select(
        "line_id", "event_id", "stock_ticker", "date", "form_type", "sentiment"
    )


def attach_sentiment_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each month-end record to the mean sentiment of its ticker's filings in that month."""
    dataset = Dataset(spark, data_dir)
    records = dataset.month_end_lines.select("line_id", "stock_ticker", "date")
    return sentiment.attach_mean_sentiment(records, dataset.events, span="month")


def attach_latest_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join month-end records to their ticker's latest filing sentiment within 90 days."""
    dataset = Dataset(spark, data_dir)
    record_cols = ["line_id", *panel.PANEL_KEY]
    events = dataset.events.filter(STUDY_PERIOD.contains())
    scores = events.select("event_id", *panel.PANEL_KEY, "form_type", "sentiment")
    joined = sentiment.attach_latest_event(
        dataset.month_end_lines.select(record_cols), scores
    )
    return joined.select(
        *record_cols, "event_id", "filing_date", "form_type", "age_days", "sentiment"
    )


def returns_after_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the trading rule's assumption that the prior month's filing tone predicts returns."""
    dataset = Dataset(spark, data_dir)
    records = panel.get_latest_records(
        dataset.month_end_lines.select("line_id", *panel.PANEL_KEY, TARGET)
    )
    return sentiment.returns_after_sentiment(records, dataset.events)


def filing_reactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closes just before and after every scored filing, and the return between them."""
    dataset = Dataset(spark, data_dir)
    output_path = dataset.output("filing_reactions.parquet")
    summary_path = dataset.output("reactions_by_tone.csv")
    input_paths = dataset.path("sentiment_events"), dataset.path("price_bars")
    sentiment_jobs.filing_reactions(spark, *input_paths, output_path, summary_path)
    return read_table(spark, output_path)


def combined_sentiment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel tickers' scored filings and the external sentiment events as one table."""
    dataset = Dataset(spark, data_dir)
    input_tables = (
        "stock_panel",
        "company_pages",
        "filing_feeds",
        "filing_pages",
        "sentiment_events",
    )
    events_path = dataset.output("combined_events.parquet")
    sentiment_jobs.combine_sentiment(
        spark,
        *map(dataset.path, input_tables),
        output=events_path,
        unresolved=dataset.output("unresolved_tickers.csv"),
        lexicon=dataset.path("tone_lexicon"),
    )
    return read_table(spark, events_path)
