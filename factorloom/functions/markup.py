"""Field and text extraction from the HTML of stored lookup pages and filings."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from factorloom.functions.columns import ColumnOrName, as_column

# The company id is the ten-digit CIK in a lookup page.
_COMPANY_ID = r"CIK=(\d{10})"

# Possessive quantifiers keep matching linear and avoid stack overflows on long pages.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+(?:>|\z)"""
_HIDDEN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>|\z))"
_PARAGRAPH = rf"<[pP](?=[\s/>]){_ATTRIBUTES}((?:[^<]++|<(?!/?[pP][\s/>]))*+)"
_TAG = rf"<[A-Za-z/!?]{_ATTRIBUTES}"

# "amp" must come last to avoid double-decoding.
_COMMON_ENTITIES = (
    "nbsp #160 lt gt quot #39 rsquo #8217 ldquo rdquo ndash mdash amp".split()
)
_RARE_ENTITY = rf"&(?!(?:{'|'.join(_COMMON_ENTITIES)});)[#A-Za-z]"
# Limit the bytes decoded at once, since Python strings use several times the text's raw size.
_DECODED_BYTES = 2**18


def company_id(page: ColumnOrName) -> Column:
    """Extract the first ten-digit company id (CIK) from a lookup page, or null if there is none."""
    return F.nullif(F.regexp_extract(page, _COMPANY_ID, 1), F.lit(""))


def extract_paragraph_markup(page: ColumnOrName) -> Column:
    """Extract the inner HTML of each paragraph, excluding comments, scripts and styles.

    A paragraph ends at the next opening or closing ``p`` tag, or at the end of the page, so the
    text of an unclosed paragraph is not duplicated.
    """
    return F.regexp_extract_all(
        F.regexp_replace(page, _HIDDEN, ""), F.lit(_PARAGRAPH), 1
    )


def extract_paragraph_text(paragraphs: ColumnOrName) -> Column:
    """Concatenate :func:`extract_paragraph_markup` output and strip tags. Entities stay encoded."""
    return F.regexp_replace(F.array_join(paragraphs, " "), _TAG, "")


def decode_html_entities(text: ColumnOrName) -> Column:
    """Decode HTML entities once. Only texts with a rare entity are sent to the Python UDF."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in _chunk_texts_by_bytes(batch):
                decoded = _decode_entities(pd.Series(texts.to_pylist(), dtype=object))
                yield pa.array(decoded, pa.string())

    jvm_decoded = as_column(text)
    for entity in _COMMON_ENTITIES:
        jvm_decoded = F.replace(
            jvm_decoded, F.lit(f"&{entity};"), F.lit(html.unescape(f"&{entity};"))
        )
    udf_input = F.when(as_column(text).rlike(_RARE_ENTITY), as_column(text))
    return F.coalesce(decode(udf_input), jvm_decoded)


def _chunk_texts_by_bytes(texts: pa.Array) -> list[pa.Array]:
    """Split the texts into ordered chunks, each at most ``_DECODED_BYTES`` or a single text."""
    if len(texts) < 2 or texts.nbytes <= _DECODED_BYTES:
        return [texts]
    return _chunk_texts_by_bytes(texts[: len(texts) // 2]) + _chunk_texts_by_bytes(
        texts[len(texts) // 2 :]
    )


def _decode_entities(texts: pd.Series) -> pd.Series:
    return texts.map(_unescape, na_action="ignore")


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits, which are invalid code points anyway.
        return html.unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))
