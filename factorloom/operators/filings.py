"""Link tickers to stored filings: resolve company ids, parse feeds and extract page text.

This module makes no network calls. :func:`build_request_urls` and :func:`fetch_backlog` list the
URLs for an external downloader to fetch, and the other operators process what it has stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions import markup
from factorloom.functions.dates import is_month_end, parse_iso_date, month_end
from factorloom.functions.feeds import extract_feed_entries, is_simple_feed
from factorloom.operators.keys import join_skewed, latest_per_key
from factorloom.operators.panel import PANEL_KEY, distinct_tickers
from factorloom.study import STUDY_PERIOD, Period
from factorloom.workspace import materialize

FORMS = ("8-K", "10-K")
LISTING_KEY = ("cik", "form_type", "filing_date", "filing_url")

# Base URL of the filing service, and query templates for its ticker lookup and filing feed.
SERVICE_URL = "https://filings.example/browse"
_LOOKUP_QUERY = "?CIK=%s&Find=Search&owner=exclude&action=getcompany"
_FEED_QUERY = (
    "?action=getcompany&CIK=%s&type=%s&dateb=%s&datea=%s&owner=exclude&output=atom"
)


def resolve_company_ids(panel: DataFrame, company_pages: DataFrame) -> DataFrame:
    """Resolve each ticker's ``cik`` from its latest stored lookup page.

    ``status`` is ``resolved``, ``no_match`` (the page has no id) or ``no_page``.
    """
    lookups = company_pages.filter(F.col("html").isNotNull()).select(
        "stock_ticker", "fetch_id", markup.company_id("html").alias("cik")
    )
    status = (
        F.when(F.col("cik").isNotNull(), "resolved")
        .when(F.col("fetch_id").isNotNull(), "no_match")
        .otherwise("no_page")
    )
    return (
        distinct_tickers(panel)
        .join(
            latest_per_key(lookups, ["stock_ticker"], "fetch_id"),
            "stock_ticker",
            "left",
        )
        .select("stock_ticker", "cik", status.alias("status"))
    )


def unresolved_tickers(companies: DataFrame) -> DataFrame:
    """Return the tickers without a company id, with the reason in ``status``."""
    return companies.filter(F.col("cik").isNull()).select("stock_ticker", "status")


def build_request_urls(
    companies: DataFrame,
    forms: Sequence[str] = FORMS,
    period: Period = STUDY_PERIOD,
    service_url: str = SERVICE_URL,
) -> DataFrame:
    """Build one ``lookup`` URL per ticker, plus one feed URL per form if its id is resolved."""
    date_bounds = [F.lit(day.strftime("%Y%m%d")) for day in (period.end, period.start)]
    queries = {
        "lookup": F.format_string(_LOOKUP_QUERY, F.url_encode("stock_ticker"))
    } | {
        form: F.format_string(
            _FEED_QUERY, "cik", F.url_encode(F.lit(form)), *date_bounds
        )
        for form in forms
    }
    requests = [
        F.struct(
            F.lit(request).alias("request"),
            F.concat(F.lit(service_url), query).alias("url"),
        )
        for request, query in queries.items()
    ]
    ticker_requests = F.when(F.col("cik").isNull(), F.array(requests[0])).otherwise(
        F.array(*requests)
    )
    return companies.select("stock_ticker", F.inline(ticker_requests))


def parse_feed_entries(
    feeds: DataFrame, forms: Sequence[str] = FORMS, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Parse feeds into one row per entry for the given forms and period. Supports streaming input.

    Malformed feeds and entries without a valid date or a URL are skipped.
    """
    return (
        feeds.filter(F.col("form_type").isin(*forms))
        .withColumn("ordinary", is_simple_feed("xml"))
        .select(
            "cik",
            "form_type",
            F.inline_outer(extract_feed_entries("xml", F.col("ordinary"))),
        )
        .withColumn("filing_date", parse_iso_date("filing_date"))
        .filter(period.contains("filing_date") & (F.col("filing_url") != ""))
    )


def parse_feeds(
    feeds: DataFrame, forms: Sequence[str] = FORMS, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Deduplicate :func:`parse_feed_entries`, counting each filing's entries in ``listings``."""
    entries = parse_feed_entries(feeds, forms, period)
    return entries.groupBy(*LISTING_KEY).agg(F.count("*").alias("listings"))


def with_paragraph_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with a ``paragraphs`` count and the full paragraph ``text``."""
    return (
        pages.withColumn("html", markup.extract_paragraph_markup("html"))
        .withColumn("paragraphs", F.coalesce(F.array_size("html"), F.lit(0)))
        .withColumn("text", markup.extract_paragraph_text("html"))
        .withColumn("text", markup.decode_html_entities("text"))
        .drop("html")
    )


def get_latest_texts(pages: DataFrame) -> DataFrame:
    """Return the text of each URL's latest successful fetch, ignoring any later failures."""
    texts = with_paragraph_text(pages.filter(F.col("html").isNotNull()))
    return latest_per_key(texts, ["url"], "fetch_id")


def fetch_status(pages: DataFrame) -> DataFrame:
    """Return ``attempts`` and the latest successful ``fetch_id``, if any, per ``filing_url``."""
    return pages.groupBy(F.col("url").alias("filing_url")).agg(
        F.count("*").alias("attempts"),
        F.max(F.when(F.col("html").isNotNull(), F.col("fetch_id"))).alias("fetch_id"),
    )


def link_filings(
    companies: DataFrame, listings: DataFrame, documents: DataFrame
) -> DataFrame:
    """Inner-join resolved tickers to their listed filings and the matching ``documents`` rows.

    ``documents`` must have one row per ``url``. Tickers sharing a company each get all its filings.
    """
    stored_filings = join_skewed(
        listings.select(*LISTING_KEY),
        documents.withColumnRenamed("url", "filing_url"),
        ["filing_url"],
        "inner",
    )
    return join_skewed(
        companies.select("stock_ticker", "cik"), stored_filings, ["cik"], "inner"
    )


def get_latest_successful_fetches(pages: DataFrame) -> DataFrame:
    """Return the ``url`` and ``fetch_id`` of :func:`get_latest_texts` without shuffling content."""
    successful_fetches = pages.filter(F.col("html").isNotNull())
    return successful_fetches.groupBy("url").agg(F.max("fetch_id").alias("fetch_id"))


def fetch_backlog(listings: DataFrame, pages: DataFrame) -> DataFrame:
    """Return listed URLs with no stored page: ``never_fetched``, or ``failed`` on every attempt."""
    listed_urls = listings.groupBy("filing_url").agg(
        F.min("filing_date").alias("filing_date")
    )
    reason = F.when(F.col("attempts") > 0, "failed").otherwise("never_fetched")
    return (
        listed_urls.join(fetch_status(pages), "filing_url", "left")
        .filter(F.col("fetch_id").isNull())
        .fillna(0, ["attempts"])
        .select("filing_url", "filing_date", "attempts", reason.alias("reason"))
    )


def filing_coverage(
    panel: DataFrame, companies: DataFrame, listings: DataFrame, pages: DataFrame
) -> DataFrame:
    """Count each ticker's filings at each stage of matching them to the month-end panel.

    The stages are ``listed``, ``stored``, dated in a month of the panel (``matched_month``), and
    dated on that month's last day (``matched_day``). Filings are pre-aggregated per company and
    month to avoid join fan-out for companies with many tickers or filings.
    """
    is_stored = F.col("fetch_id").isNotNull()
    monthly_counts = materialize(
        join_skewed(listings, fetch_status(pages), ["filing_url"], "left")
        .groupBy("cik", month_end("filing_date").alias("date"))
        .agg(
            F.count("*").alias("listed"),
            F.count_if(is_stored).alias("stored"),
            F.count_if(is_stored & is_month_end("filing_date")).alias("on_month_end"),
        )
    )
    totals = monthly_counts.groupBy("cik").agg(
        *(F.sum(name).alias(name) for name in ("listed", "stored"))
    )
    tickers = companies.select("stock_ticker", "cik")
    ticker_dates = join_skewed(
        panel.select(*PANEL_KEY).distinct(), tickers, ["stock_ticker"], "inner"
    )
    matched_counts = (
        join_skewed(ticker_dates, monthly_counts, ["cik", "date"], "inner")
        .groupBy("stock_ticker")
        .agg(
            F.sum("stored").alias("matched_month"),
            F.sum("on_month_end").alias("matched_day"),
        )
    )
    with_totals = join_skewed(tickers, totals, ["cik"], "left")
    return with_totals.join(matched_counts, "stock_ticker", "left").fillna(0)
