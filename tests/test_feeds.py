"""Test that the JVM and Python feed parsers agree. The malformed markup is intentional."""

from random import Random

from pyspark.sql import functions as F

from factorloom.functions import feeds
from factorloom.operators.filings import parse_feed_entries
from tests.support import FEEDS_SCHEMA, feed, rows

FILING_ELEMENTS = [
    "<filing-date>2020-01-02</filing-date>",
    "<filing-date> \r\n2020-01-03\t</filing-date>",
    "<filing-date></filing-date>",
    "<filing-href> u?a=1&amp;amp;b= &lt;2&gt;\r\n'c' </filing-href>",
    "<filing-href>007</filing-href>",
    "<filing-href>null</filing-href>",
    "<filing-href> </filing-href>",
]
OTHER_ELEMENTS = [
    "\n ",
    "<title>é &quot;港&quot; > 🙂</title>",
    '<link href="u?a&amp;b" rel="self"/>',
    "<author>\n<name>N</name><author><name/></author></author>",
    "<feed></feed>",
    "<ROW>x</ROW>",
]
EDGE_CASE_FRAGMENTS = [
    *"<>&\"'/ x\x00퟿\N{NO-BREAK SPACE}",
    *FILING_ELEMENTS,
    "]]>",
    "&#65;",
    "&nbsp;",
    "<!-- note -->",
    "<![CDATA[<b>]]>",
    "<a:b/>",
    ' rel="again"',
    ' xmlns="a}b"',
    "<entry/>",
    "<content></content>",
    f"<group>{FILING_ELEMENTS[0]}</group>",
    f"<group><entry>{FILING_ELEMENTS[3]}</entry></group>",
]


def random_feed(seed):
    rng = Random(seed)

    def shuffle_with_noise(parts):
        parts = [*parts, *rng.choices(OTHER_ELEMENTS, k=rng.randrange(3))]
        return "".join(rng.sample(parts, len(parts)))

    def make_entry():
        fields = shuffle_with_noise(
            [rng.choice(FILING_ELEMENTS[:3]), rng.choice(FILING_ELEMENTS[3:])][
                : 1 + seed % 3
            ]
        )
        nested = shuffle_with_noise([f'<content type="text/xml">{fields}</content>'])
        return f"<entry>{rng.choice([fields, nested, nested, ''])}</entry>"

    entries = shuffle_with_noise(make_entry() for _ in range(rng.randrange(4)))
    xml = f'<?xml version="1.0" encoding="ISO-8859-1" ?>\n<feed xmlns="urn:x">{entries}</feed>\n'
    if seed % 2:
        offsets = [i + 1 for i, char in enumerate(xml) if char in '>"' or seed % 8 == 1]
        offset = rng.choice(offsets)
        xml = xml[:offset] + rng.choice(
            [*(fragment + xml[offset:] for fragment in EDGE_CASE_FRAGMENTS), ""]
        )
    return xml


def test_entries_match_full_parser_for_simple_and_malformed_feeds(table):
    large_feed = feed(*[("2020-01-02", "u")] * 20_000)
    documents = [*map(random_feed, range(4000)), large_feed, large_feed[:-1], None, ""]
    is_simple_col = F.col("ordinary")
    actual = rows(
        table("no int, xml string", enumerate(documents))
        .repartition(4)
        .withColumn("ordinary", feeds.is_simple_feed("xml"))
        .select(
            "no",
            is_simple_col,
            feeds.extract_feed_entries("xml", is_simple_col).alias("entries"),
        )
    )
    for (_, _, entries), xml in zip(actual, documents, strict=True):
        assert [*filter(any, entries)] == [*filter(any, feeds.parse_feed(xml))], xml
    assert all(is_simple for _, is_simple, _ in actual[:4001:2])


def test_only_complex_feeds_fall_back_to_python(table, monkeypatch):
    monkeypatch.setattr(
        feeds, "parse_feed", lambda xml: [("2020-01-02", "python")] * bool(xml)
    )
    simple_xml = feed(("2020-01-02", "jvm"))
    feeds_df = table(
        FEEDS_SCHEMA,
        [(1, "1", "8-K", simple_xml), (2, "2", "8-K", f"<!-- note -->{simple_xml}")],
    )
    assert rows(parse_feed_entries(feeds_df), "cik", "filing_url") == [
        ("1", "jvm"),
        ("2", "python"),
    ]
