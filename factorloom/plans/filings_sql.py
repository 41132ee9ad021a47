"""DuckDB queries for the filing analyses.

DuckDB has no HTML/XML parser, so these queries parse well-formed markup with regular expressions
and decode only common entities. Malformed markup is covered by the operator tests.
"""

from factorloom.plans.dataset_sql import (
    BARS,
    EVENTS,
    STUDY_PERIOD_FILTER,
    LATEST_RECORDS,
    MONTH_END_RECORDS,
    finite_or_null,
)

# HTML entities mapped to Unicode code points. "amp" must come last to avoid double decoding.
_HTML_ENTITIES = {
    "quot": 34,
    "lt": 60,
    "gt": 62,
    "nbsp": 160,
    "copy": 169,
    "eacute": 233,
    "#x2014": 8212,
    "#8217": 8217,
    "euro": 8364,
    "amp": 38,
}


def _decode_entities(expr: str) -> str:
    for entity, code_point in _HTML_ENTITIES.items():
        expr = f"replace({expr}, '&{entity};', chr({code_point}))"
    return expr


def _extract_xml_field(tag: str) -> str:
    return _decode_entities(
        rf"regexp_extract(entry, '(?s)<{tag}>\s*(.*?)\s*</{tag}>', 1)"
    )


RESOLVE_COMPANY_IDS = f"""
WITH pages AS (
    SELECT stock_ticker, arg_max(html, fetch_id) AS html
    FROM company_pages WHERE html IS NOT NULL GROUP BY 1)
SELECT stock_ticker, nullif(regexp_extract(html, 'CIK=([0-9]{{10}})', 1), '') AS cik,
       CASE WHEN html IS NULL THEN 'no_page' WHEN cik IS NULL THEN 'no_match' ELSE 'resolved' END
           AS status
FROM (SELECT DISTINCT stock_ticker FROM ({MONTH_END_RECORDS})) LEFT JOIN pages USING (stock_ticker)
"""

FILING_REQUEST_URLS = f"""
WITH companies AS ({RESOLVE_COMPANY_IDS})
SELECT stock_ticker, 'lookup' AS request,
       'https://filings.example/browse?CIK='
       || replace(replace(replace(url_encode(stock_ticker), '%20', '+'), '%2A', '*'), '~', '%7E')
       || '&Find=Search&owner=exclude&action=getcompany' AS url
FROM companies
UNION ALL
SELECT stock_ticker, form,
       'https://filings.example/browse?action=getcompany&CIK=' || cik || '&type=' || form
       || '&dateb=20231231&datea=20000101&owner=exclude&output=atom'
FROM (SELECT *, unnest(['8-K', '10-K']) AS form FROM companies WHERE cik IS NOT NULL)
"""

PARSE_FILING_FEEDS = rf"""
WITH entries AS (
    SELECT cik, form_type, unnest(regexp_extract_all(xml, '(?s)<entry>.*?</entry>')) AS entry
    FROM filing_feeds
    WHERE form_type IN ('8-K', '10-K') AND regexp_matches(xml, '</feed>\s*$')),
fields AS (
    SELECT cik, form_type, {_extract_xml_field("filing-date")} AS day, {_extract_xml_field("filing-href")} AS filing_url
    FROM entries)
SELECT cik, form_type, try_cast(day AS DATE) AS filing_date, filing_url, count(*) AS listings
FROM fields
WHERE regexp_full_match(day, '\d{{4}}-\d\d-\d\d') AND filing_url <> ''
  AND year(try_cast(day AS DATE)) BETWEEN 2000 AND 2023
GROUP BY ALL
"""

FILING_PARAGRAPH_TEXT = rf"""
WITH visible AS (
    SELECT fetch_id, url,
           regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>|<style.*?</style>', '', 'g')
               AS body
    FROM filing_pages),
pieces AS (
    SELECT fetch_id, url,
           [regexp_replace(regexp_replace(piece, '(?is)</p\s*>.*', ''), '<[^>]*>', '', 'g')
            FOR piece IN regexp_split_to_array(body, '(?i)<p(\s[^>]*)?>')[2:]] AS texts
    FROM visible)
SELECT fetch_id, url, coalesce(len(texts), 0)::INT AS paragraphs,
       CASE WHEN len(texts) = 0 THEN '' ELSE {_decode_entities("array_to_string(texts, ' ')")} END AS text
FROM pieces
"""

LATEST_SUCCESSFUL_FETCHES = """
SELECT url AS filing_url, max(fetch_id) AS fetch_id FROM filing_pages WHERE html IS NOT NULL
GROUP BY url
"""

LINK_TICKER_FILINGS = f"""
SELECT stock_ticker, cik, form_type, filing_date, filing_url, fetch_id
FROM ({RESOLVE_COMPANY_IDS})
JOIN ({PARSE_FILING_FEEDS}) USING (cik)
JOIN ({LATEST_SUCCESSFUL_FETCHES}) USING (filing_url)
"""

FILING_FETCH_BACKLOG = f"""
SELECT filing_url, min(filing_date) AS filing_date, count(DISTINCT fetch_id) AS attempts,
       CASE WHEN attempts = 0 THEN 'never_fetched' ELSE 'failed' END AS reason
FROM ({PARSE_FILING_FEEDS}) LEFT JOIN filing_pages ON url = filing_url
GROUP BY filing_url HAVING count(html) = 0
"""

FILING_COVERAGE_BY_TICKER = f"""
WITH months AS (SELECT DISTINCT stock_ticker AS ticker, date FROM ({MONTH_END_RECORDS}))
SELECT stock_ticker, cik, count(filing_url) AS listed, count(fetch_id) AS stored,
       count(fetch_id) FILTER (date IS NOT NULL) AS matched_month,
       count(fetch_id) FILTER (date = filing_date) AS matched_day
FROM ({RESOLVE_COMPANY_IDS})
LEFT JOIN ({PARSE_FILING_FEEDS}) USING (cik)
LEFT JOIN ({LATEST_SUCCESSFUL_FETCHES}) USING (filing_url)
LEFT JOIN months ON ticker = stock_ticker AND date = last_day(filing_date)
GROUP BY ALL
"""


def _build_tone_scores_query(token_slice: str) -> str:
    return f"""
    WITH pages AS (
        SELECT url, fetch_id, regexp_extract_all(text, '[A-Za-z]+'){token_slice} AS words
        FROM ({FILING_PARAGRAPH_TEXT}) JOIN ({LATEST_SUCCESSFUL_FETCHES}) USING (fetch_id)),
    logits AS (
        SELECT url, sum(w_negative) AS a, sum(w_positive) AS b, sum(w_neutral) AS c,
               greatest(a, b, c) AS top
        FROM (SELECT url, lower(unnest(words)) AS token FROM pages) JOIN tone_lexicon USING (token)
        GROUP BY url),
    powers AS (
        SELECT url, fetch_id, len(words)::INT AS tokens, exp(coalesce(a - top, 0)) AS x,
               exp(coalesce(b - top, 0)) AS y, exp(coalesce(c - top, 0)) AS z
        FROM pages LEFT JOIN logits USING (url))
    SELECT url, fetch_id, tokens, x / (x + y + z) AS p_negative, y / (x + y + z) AS p_positive,
           z / (x + y + z) AS p_neutral, p_positive - p_negative AS sentiment
    FROM powers
    """


FILING_TONE_SCORES = _build_tone_scores_query("[:512]")

FILING_TONE_WHOLE_TEXT = _build_tone_scores_query("")

ATTACH_SENTIMENT_EXACT = f"""
SELECT line_id, event_id, stock_ticker, date, form_type,
       coalesce({finite_or_null("sentiment")}, 0) AS sentiment
FROM ({MONTH_END_RECORDS}) LEFT JOIN ({EVENTS}) USING (stock_ticker, date)
"""

ATTACH_SENTIMENT_MONTHLY = f"""
SELECT line_id, l.stock_ticker, l.date, count(event_id) AS events,
       coalesce(avg(e.sentiment), 0) AS sentiment
FROM ({MONTH_END_RECORDS}) AS l
LEFT JOIN (FROM ({EVENTS}) WHERE isfinite(sentiment)) AS e
    ON e.stock_ticker = l.stock_ticker AND last_day(e.date) = l.date
GROUP BY ALL
"""

ATTACH_LATEST_FILING = f"""
SELECT line_id, l.stock_ticker, l.date, event_id, e.date AS filing_date, form_type,
       (l.date - e.date)::INT AS age_days, coalesce(e.sentiment, 0) AS sentiment
FROM ({MONTH_END_RECORDS}) AS l
LEFT JOIN (FROM ({EVENTS}) WHERE isfinite(sentiment) AND {STUDY_PERIOD_FILTER}) AS e
    ON e.stock_ticker = l.stock_ticker AND l.date - e.date BETWEEN 0 AND 90
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY e.date DESC, event_id DESC) = 1
"""

FILING_REACTIONS_JOB = f"""
SELECT event_id, e.stock_ticker, e.date, form_type, e.sentiment,
       if(e.date - b.date <= 45, b.date, NULL) AS date_before,
       if(e.date - b.date <= 45, b.close, NULL) AS close_before,
       if(a.date - e.date <= 45, a.date, NULL) AS date_after,
       if(a.date - e.date <= 45, a.close, NULL) AS close_after,
       {finite_or_null("close_after / close_before - 1")} AS reaction
FROM (FROM ({EVENTS}) WHERE isfinite(sentiment) AND {STUDY_PERIOD_FILTER}) AS e
ASOF LEFT JOIN ({BARS}) AS b ON b.stock_ticker = e.stock_ticker AND e.date > b.date
ASOF LEFT JOIN ({BARS}) AS a ON a.stock_ticker = e.stock_ticker AND e.date <= a.date
"""

RETURNS_AFTER_SENTIMENT = f"""
WITH months AS (
    SELECT stock_ticker, last_day(last_day(e.date) + 1) AS date, round(avg(sentiment), 9) AS score
    FROM ({EVENTS}) AS e WHERE isfinite(sentiment) GROUP BY 1, 2)
SELECT year(date)::INT AS year,
       CASE WHEN score IS NULL THEN 'none' WHEN score > 0 THEN 'positive'
            WHEN score < 0 THEN 'negative' ELSE 'neutral' END AS tone,
       count(*) AS n_rows, avg(stock_exret) AS mean_return,
       stddev_samp(stock_exret) / sqrt(count(*)) AS standard_error
FROM ({LATEST_RECORDS}) LEFT JOIN months USING (stock_ticker, date)
WHERE isfinite(stock_exret) GROUP BY 1, 2
"""

COMBINED_SENTIMENT_EVENTS = f"""
SELECT 'filing' AS source, NULL::BIGINT AS event_id, stock_ticker, filing_date AS date, form_type,
       filing_url, sentiment
FROM ({LINK_TICKER_FILINGS}) JOIN ({FILING_TONE_SCORES}) USING (fetch_id)
UNION ALL
SELECT 'outside', event_id, stock_ticker, date, form_type, NULL, {finite_or_null("sentiment")}
FROM ({EVENTS}) WHERE {STUDY_PERIOD_FILTER}
"""
