import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pytest import approx

from factorloom.functions import dates, markup, numeric, statistics
from factorloom.functions.columns import require_columns
from factorloom.functions.feeds import parse_feed
from factorloom.functions.tone import tone_columns, words
from tests.support import INF, NAN, day, rows


def evaluate(table, data_type, inputs, function):
    df = table(f"x {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(function("x")).collect()]


def test_compact_date_requires_valid_eight_digit_date(table):
    invalid_dates = [
        20230229,
        20231301,
        20230100,
        20230431,
        200001,
        1000131,
        -20000131,
        2**31 - 1,
        None,
    ]
    actual = evaluate(
        table, "int", [20000229, 99991231, *invalid_dates], dates.compact_date
    )
    assert actual == [
        day("2000-02-29"),
        day("9999-12-31"),
        *[None] * len(invalid_dates),
    ]


def test_parse_date_accepts_compact_and_iso_formats(table):
    texts = [
        "20000229",
        "2000-02-29",
        "2001-02-29",
        "2000-2-9",
        "2000-02",
        "2000-02-29x",
        "",
    ]
    actual = evaluate(table, "string", texts, dates.parse_date)
    assert actual == [day("2000-02-29")] * 2 + [None] * 5


def test_strict_parsing_reports_invalid_value_and_allows_null(table):
    def parse_strict(column):
        return dates.parse_date(column, strict=True)

    assert evaluate(table, "string", [None], parse_strict) == [None]
    with pytest.raises(PySparkException, match="unreadable date: soon"):
        evaluate(table, "string", ["soon"], parse_strict)


def test_month_ends_respect_leap_years(table):
    days = [day("2000-02-28"), day("2000-02-29"), day("2001-02-28"), None]
    assert evaluate(table, "date", days, dates.is_month_end) == [
        False,
        True,
        True,
        None,
    ]


def test_nullify_non_finite_handles_special_characters_in_column_names(table):
    df = table(
        "`a.b` double, `c``d` float, t string", [(NAN, -INF, "NaN"), (1e308, 2.0, None)]
    )
    cleaned = numeric.nullify_non_finite(df)
    assert cleaned.dtypes == df.dtypes
    assert list(map(tuple, cleaned.collect())) == [
        (None, None, "NaN"),
        (1e308, 2.0, None),
    ]
    assert [
        row[0] for row in df.select(numeric.count_finite(["a.b", "c`d"])).collect()
    ] == [0, 2]


def test_double_literals_round_trip_through_sql(spark):
    numbers = (-0.1, 5e-324, 1e22, 1 / 3)
    assert (
        spark.range(1).selectExpr(*map(numeric.double_sql, numbers)).first() == numbers
    )


def test_require_columns_is_case_sensitive_and_reports_missing_columns(table):
    with pytest.raises(ValueError, match="bars lacks required columns: close, date"):
        require_columns(table("Close double"), ["close", "date"], "bars")


def test_constant_series_has_zero_variance_across_partitions(spark):
    series = spark.range(0, 1000, numPartitions=7).select(
        F.lit(0.1).alias("r"), (F.col("id") / 999).alias("m")
    )
    actual = series.agg(
        statistics.sample_stddev("r"),
        statistics.sharpe_ratio("r"),
        statistics.beta("r", "m"),
        statistics.beta("m", "r"),
        statistics.correlation("r", "m"),
        statistics.sortino_ratio("r"),
        statistics.r_squared("r", "r"),
        statistics.r_squared("r", "m"),
    ).first()
    assert actual == (0.0, None, 0.0, None, None, None, 1.0, 0.0)


def test_regression_uses_pairwise_complete_rows(table):
    series = table(
        "r double, m double", [(1.0, 0.0), (3.0, 1.0), (50.0, None), (None, 9.0)]
    )
    assert series.agg(
        statistics.alpha("r", "m"), statistics.beta("r", "m")
    ).first() == (12, 2)


def test_company_id_extracts_first_ten_digit_cik(table):
    pages = [
        "CIK=123 CIK=00000123456 CIK=9999999999",
        "cik=0000012345",
        "CIK=" + "٣" * 10,
        None,
    ]
    assert evaluate(table, "string", pages, markup.company_id) == [
        "0000012345",
        None,
        None,
        None,
    ]


# Synthetic pages, some of them deliberately malformed.
HTML_TO_TEXT_CASES = {
    "<p>a <b>b</b></p><div>x</div><p>c &amp; d</p>": "a b c & d",
    "<P ALIGN=left>one<p>two</P>outside<p\n>three": "one two three",
    "<p></p><p> </p>": "  ",
    "<pre>no</pre><param><p>yes<pre>too</pre></p>": "yestoo",
    '<p title="a>b" class=it\'s>in<a href="?x>y">si</a>de</p>': "inside",
    "<!-- <p>draft</p> --><SCRIPT>'<p>x</p>'</script ><p>a<style>p{}</style>b</p>": "ab",
    "<!-- <script> --><p>kept</p><script>'<!--'</script><p>too</p>": "kept too",
    "<p>&amp;lt;b&amp;gt; &lt;i&gt; &#8217;&#x2014;&nbsp;&Omega;</p>": "&lt;b&gt; <i> ’—\xa0Ω",
    "<p>1 < 2 and 3 > 2\r\n港</p>": "1 < 2 and 3 > 2\r\n港",
    "<p>&#" + "9" * 5000 + ";&amp;": "\N{REPLACEMENT CHARACTER}&",
    "<div>none</div>": "",
    "": "",
    None: None,
}


def text_of(page):
    return markup.decode_html_entities(
        markup.extract_paragraph_text(markup.extract_paragraph_markup(page))
    )


def test_paragraph_text(table):
    assert evaluate(table, "string", HTML_TO_TEXT_CASES, text_of) == list(
        HTML_TO_TEXT_CASES.values()
    )


def test_large_paragraph_is_not_truncated(table):
    attributes = 'a="b" ' * 50_000
    comment = "x-" * 200_000
    page = f"<p {attributes}>" + "<b>word</b> " * 200_000 + f"<!--{comment}-->end"
    assert evaluate(table, "string", [page], text_of) == ["word " * 200_000 + "end"]


def test_parse_feed_uses_first_matching_fields_at_any_depth():
    feed = """<?xml version="1.0" encoding="ISO-8859-1"?>
    <feed xmlns="urn:example">
      <!-- <entry><filing-date>1999-01-01</filing-date></entry> -->
      <entry><a><b><filing-date> 2020-01-02 </filing-date></b></a>
        <filing-date>2021-01-01</filing-date><filing-href>é?a=1&amp;b=2</filing-href></entry>
      <group><entry id="2"><filing-href><![CDATA[x&y]]></filing-href></entry></group>
    </feed>"""
    assert parse_feed(feed) == [("2020-01-02", "é?a=1&b=2"), ("", "x&y")]


@pytest.mark.parametrize("ending", ["", "</feed>junk", "&nbsp;</feed>", "</other>"])
def test_malformed_feed_returns_no_entries(ending):
    entry = "<entry><filing-date>2020-01-02</filing-date><filing-href>u</filing-href></entry>"
    assert parse_feed(f"<feed>{entry}{ending}") == []


def test_tokenizer_extracts_runs_of_ascii_letters(table):
    assert evaluate(table, "string", ["Café R&D 4th"], words) == [
        ["Caf", "R", "D", "th"]
    ]


def test_softmax_is_stable_for_large_logits(table):
    logits = table(
        "negative double, positive double, neutral double",
        [(0, math.log(2), 0), (5e3, 0, 0)],
    )
    actual = rows(
        logits.select(*tone_columns({name: F.col(name) for name in logits.columns}))
    )
    assert actual == [approx((0.25, 0.5, 0.25, 0.25)), (1, 0, 0, -1)]


def test_large_batch_is_fully_decoded_in_bounded_chunks(table, monkeypatch):
    texts = [f"{i} &eacute;" + "x" * 10_000 if i % 5 else None for i in range(300)]
    texts[7] = "&eacute;" * 50_000
    pages = table("no int, text string", enumerate(texts)).coalesce(1)
    actual = rows(pages.select("no", markup.decode_html_entities("text").alias("text")))
    assert actual == [
        (i, text and text.replace("&eacute;", "é")) for i, text in enumerate(texts)
    ]

    def count_chunk_chars(chunk):
        num_chars = str(sum(map(len, chunk.dropna())))
        return chunk.map(lambda _: num_chars)

    monkeypatch.setattr(markup, "_decode_entities", count_chunk_chars)
    chunk_sizes = rows(
        pages.select(markup.decode_html_entities("text").cast("long").alias("held"))
    )
    assert max(chunk_sizes) == (len(texts[7]),)
