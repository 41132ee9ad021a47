"""Entry extraction from stored XML filing feeds.

Spark's ``from_xml`` reads fields at a fixed depth and returns partial results for malformed XML. A
regex therefore first identifies *simple* feeds: well-formed feeds in which each field appears at
most once per entry, either all as direct children or all under ``content``. These are parsed in the
JVM. The rest fall back to a Python UDF, which finds fields at any depth and returns no entries for
a malformed feed.
"""

from __future__ import annotations

from itertools import count
from xml.etree import ElementTree

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorloom.functions.columns import ColumnOrName, as_column

# Maps each output column to its XML tag.
_FIELDS = {"filing_date": "filing-date", "filing_url": "filing-href"}

_ELEMENTS = ", ".join(f"`{tag}`: string" for tag in _FIELDS.values())
_FEED = f"entry array<struct<{_ELEMENTS}, content: struct<{_ELEMENTS}>>>"
_ENTRIES = f"array<struct<{', '.join(f'{name}: string' for name in _FIELDS)}>>"


def is_simple_feed(xml: ColumnOrName) -> Column:
    """Return whether ``from_xml`` is guaranteed to parse the feed as :func:`parse_feed` does."""
    return as_column(xml).rlike(_build_simple_feed_pattern())


def extract_feed_entries(xml: ColumnOrName, is_simple: Column) -> Column:
    """Return an array of each entry's trimmed ``filing_date`` and ``filing_url``, empty if missing.

    ``is_simple`` is a precomputed :func:`is_simple_feed` column, so the regex is evaluated once.
    """

    def extract_fields(entry: Column) -> Column:
        texts = (
            F.coalesce(entry[tag], entry.content[tag], F.lit(""))
            for tag in _FIELDS.values()
        )
        trimmed = (F.btrim(text, F.lit(" \t\r\n")) for text in texts)
        return F.struct(*(text.alias(name) for text, name in zip(trimmed, _FIELDS)))

    native = F.transform(
        F.from_xml(F.when(is_simple, as_column(xml)), _FEED)["entry"], extract_fields
    )
    fallback = F.udf(parse_feed, _ENTRIES, useArrow=True)(
        F.when(~is_simple, as_column(xml))
    )
    return F.coalesce(native, fallback)


def parse_feed(xml: str | None) -> list[tuple[str, str]]:
    """Return each entry's date string and URL, or an empty list if the feed is malformed."""
    if not xml:
        return []
    try:
        root = ElementTree.fromstring(xml)
    except (ElementTree.ParseError, ValueError):
        return []
    for element in root.iter():
        element.tag = element.tag.rpartition("}")[2]
    return [
        tuple(_get_first_tag_text(e, tag) for tag in _FIELDS.values())
        for e in root.iter("entry")
    ]


def _get_first_tag_text(entry: ElementTree.Element, tag: str) -> str:
    element = next(entry.iter(tag), None)
    return "" if element is None else "".join(element.itertext()).strip()


def _build_simple_feed_pattern() -> str:
    """Build the simple-feed regex. Possessive quantifiers keep matching linear and stack-safe."""
    group_names = (f"g{i}" for i in count())
    field_tags = "|".join(_FIELDS.values())
    space = r"[ \t\r\n]"
    entity = "&(?:amp|lt|gt|quot|apos);"
    text = rf"(?:[^<&\]\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]++|{entity})*+"
    ascii_text = rf"(?:[\x20-\x7E\t\r\n&&[^<\x26\]]]++|{entity})*+"

    def attrs_regex() -> str:
        group = next(group_names)
        value = rf'"(?:[^<>&"}}\x00-\x1F\uFFFE\uFFFF]++|{entity})*+"'
        return rf"(?:{space}++(?<{group}>[a-z]++)={value}(?![^<>]*\k<{group}>=))*+{space}*+"

    def ignored_regex(depth: int = 3) -> str:
        """Return a regex for whitespace or an element that does not affect the entries."""
        group = next(group_names)
        tag = rf"(?!entry|content|{field_tags})(?<{group}>[A-Za-z][\w-]*+)"
        body = rf"(?>{text}(?=</)|(?:{ignored_regex(depth - 1)})*+)" if depth else text
        return rf"{space}++|<{tag}{attrs_regex()}(?:/>|>{body}</\k<{group}>>)"

    def fields_regex() -> str:
        group = next(group_names)
        duplicate_tag = rf"(?:[^<]++|<(?!/entry>|\k<{group}>>))*+<\k<{group}>>"
        return rf"(?:<(?<{group}>{field_tags})>{ascii_text}</\k<{group}>>(?!{duplicate_tag})|{ignored_regex()})*+"

    nested = f"(?:{ignored_regex()})*+<content{attrs_regex()}>{fields_regex()}</content>(?:{ignored_regex()})*+"
    entry = f"<entry{attrs_regex()}>(?:{nested}|{fields_regex()})</entry>"
    declaration = (
        r'(?:<\?xml version="1\.0"(?: encoding="(?i:utf-8|iso-8859-1)")? ?\?>)?'
    )
    return rf"\A{declaration}{space}*+<feed{attrs_regex()}>(?:{entry}|{ignored_regex()})*+</feed>{space}*+\z"
