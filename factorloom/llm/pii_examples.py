"""Generate training data for the tagger by injecting synthetic PII into ordinary passages.

Each entity appears once in a sentence with context cues, and may be repeated without them earlier
or later in the text. Sentences without PII serve as hard negatives. Names are random pairings of
common names or random syllables, and all other values are random too, so none is real PII.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random

from factorloom.llm import pii_phrases as phrases
from factorloom.llm.pii_patterns import Span, find_pattern_spans, luhn_checksum

_FILLER_WORDS = (
    "the report was filed on time. It lists what each office spent, and why.".split()
)
_CHOICE = re.compile(r"\[([^][]*)\]")
_SLOT = re.compile(r"\{(\w+)\}")
# Key-value pairs and numbers in a passage may be real PII, which must not be labeled as negative.
_POSSIBLE_PII_PATTERN = re.compile(r"\S* ?[:=] ?\S*|\S*\d{3}\S*")

_PLACEHOLDERS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "?": string.ascii_letters + string.digits,
}
_VALUE_FORMATS = {
    "secret": (
        "a#" + "%" * 38,
        "#f" + "%" * 30,
        *("k#" + "?" * length for length in (4, 8, 14, 22)),
    ),
    "phone": ("###-###-####", "### ### ####", "##### ######", "###-####", "#" * 10),
    "card": ("#### #### #### ####", "####-####-####-####", "#" * 16),
    "account": ("###-##-####", "#" * 9, "#" * 8, "DE" + "#" * 20, "XB#######"),
}
_KIND_BY_SLOT = {
    **dict.fromkeys(("name", "known", "given", "family"), "name"),
    **{kind: kind for kind in (*_VALUE_FORMATS, "address")},
    "password": "secret",
}

# A text fragment and its PII kind, or None if it is not PII.
_Fragment = tuple[str, str | None]


def inject_synthetic_pii(passage: str, seed: int) -> tuple[str, list[Span]]:
    """Insert synthetic entities and hard negatives, and return the text with all entity spans."""
    random = Random(seed)
    words = (
        _POSSIBLE_PII_PATTERN.sub("", passage).split(" ") + _FILLER_WORDS[: seed % 16]
    )
    segments = [[(word + " ", None)] for word in words]
    for generate in (
        *[_generate_pii_sentences] * 3,
        *[_generate_hard_negatives] * 2,
        _generate_pattern_sentences,
    ):
        for segment in generate(random):
            segments.insert(random.randint(0, len(segments)), segment)
    text, spans = "", []
    for value, kind in (fragment for segment in segments for fragment in segment):
        spans += [Span(kind, len(text), len(text) + len(value))] if kind else []
        text += value
    return text, spans + find_pattern_spans(text)


def _generate_pii_sentences(random: Random) -> Iterator[list[_Fragment]]:
    yield (sentence := _generate_sentence(random, random.choice(phrases.PII_TEMPLATES)))
    for value, kind in sentence:
        variants = (
            [value, *value.split()] if kind == "name" else [value] * (" " not in value)
        )
        if kind and (variants := [variant for variant in variants if len(variant) > 5]):
            for variant in random.choices(variants, k=random.choice([0, 0, 0, 1, 3])):
                yield _wrap_in_context(random, variant, kind)


def _generate_hard_negatives(random: Random) -> Iterator[list[_Fragment]]:
    yield _generate_sentence(random, random.choice(phrases.NON_PII_TEMPLATES))
    value = _generate_slot_value(
        random, random.choice(["thing", "place", "place", "code"])
    )
    for _ in range(random.choice([1, 1, 2, 3])):
        yield _wrap_in_context(random, value, None)


def _generate_pattern_sentences(random: Random) -> Iterator[list[_Fragment]]:
    """Occasionally yield regex-detectable PII, repeating a phone number's local part on its own."""
    card_prefix, local_number = _fill_placeholders(
        random, "4" + "#" * 14
    ), _fill_placeholders(random, "###-####")
    candidates = [
        [f"{_generate_syllables(random)}@{_generate_syllables(random)}.example"],
        [".".join(str(random.randrange(256)) for _ in range(4))],
        [card_prefix + str(-luhn_checksum(card_prefix + "0") % 10)],
        [_fill_placeholders(random, "+# (###) ") + local_number, local_number],
        *[[]] * 8,
    ]
    for value in random.choice(candidates):
        yield _wrap_in_context(
            random, value, "phone" if value == local_number else None
        )


def _wrap_in_context(random: Random, value: str, kind: str | None) -> list[_Fragment]:
    prefix = random.choice(["", "", "so. "])
    suffix = random.choice([" ", " ", ", ", ". "])
    return [(prefix, None), (value, kind), (suffix, None)]


def _generate_sentence(random: Random, template: str) -> list[_Fragment]:
    prefix = random.choice(["\n", "then. "])
    suffix = random.choice(["\n", ". ", ", ", " "])
    return _render_template(random, prefix + template + suffix)


def _render_template(random: Random, template: str) -> list[_Fragment]:
    while _CHOICE.search(template):
        template = _CHOICE.sub(
            lambda match: random.choice(match[1].split("|")), template
        )
    return [
        (
            (_generate_slot_value(random, part), _KIND_BY_SLOT.get(part))
            if i % 2
            else (part, None)
        )
        for i, part in enumerate(_SLOT.split(template))
    ]


def _generate_slot_value(random: Random, slot: str) -> str:
    def generate_one_of(*formats: str) -> str:
        return " ".join(
            _generate_slot_value(random, slot_name)
            for slot_name in random.choice(formats).split()
        )

    pseudoword = _generate_syllables(random)
    name_suffix = random.choice(phrases.NAME_SUFFIXES)
    match slot:
        case "name":
            return generate_one_of(
                *["given family"] * 6, "given given family", "given initial family"
            )
        case "known":
            return f"{random.choice(phrases.GIVEN_NAMES)} {generate_one_of('family')}"
        case "given":
            return random.choice(
                [random.choice(phrases.GIVEN_NAMES), *[pseudoword.capitalize()] * 3]
            )
        case "family":
            pseudoword += random.choice(["", name_suffix])
            return random.choice(
                [random.choice(phrases.FAMILY_NAMES), *[pseudoword.capitalize()] * 2]
            )
        case "initial":
            return random.choice(string.ascii_uppercase) + "."
        case "address":
            return "".join(
                text for text, _ in _render_template(random, phrases.ADDRESS_TEMPLATE)
            )
        case "password":
            word = random.choice(
                [pseudoword, pseudoword, pseudoword.capitalize()]
            ) + _generate_syllables(random)
            return word + _fill_placeholders(
                random, random.choice(["", "", "#", "####"])
            )
        case "thing":
            return " ".join(
                random.choices(phrases.COMMON_WORDS, k=random.choice([1, 1, 2, 2, 3]))
            )
        case "place":
            second_part = random.choice([" ", " ", ""]) + _generate_syllables(random)
            return (
                pseudoword
                + random.choice(["", "", second_part, second_part, name_suffix])
            ).title()
        case "word":
            return random.choice(
                [pseudoword, random.choice(phrases.COMMON_WORDS).lower()]
            )
        case "number":
            return str(random.randrange(1, 10 ** random.randint(1, 4)))
        case "code":
            return generate_one_of(*_VALUE_FORMATS)
    return _fill_placeholders(random, random.choice(_VALUE_FORMATS[slot]))


def _fill_placeholders(random: Random, value_format: str) -> str:
    return "".join(
        random.choice(_PLACEHOLDERS.get(char, char)) for char in value_format
    )


def _generate_syllables(random: Random) -> str:
    char_choices = [
        "bcdfghjklmnprstvwz",
        "aeiou",
        ["", "", "", *"lnrs"],
    ] * random.randint(2, 3)
    return "".join(map(random.choice, char_choices))[random.randrange(2) :]
