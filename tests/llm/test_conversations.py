"""All chat turns in this module are synthetic test data."""

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise, product
from random import Random

import pytest

from factorloom.llm import edit_paths
from factorloom.llm.conversations import (
    DEFECT_TYPES,
    build_edit_script,
    build_repair_report,
    apply_edit_script,
    hash_transcripts,
)
from factorloom.llm.corpus import stored
from factorloom.llm.edit_paths import END, START, EditCosts
from tests.llm.support import corpus, random_text
from tests.support import rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SOUND = re.compile("(s?(ua)+)?")
UNFINISHED = re.compile("s?(ua)*u?")


def reference_min_cost_repair(turns, defects, costs=EditCosts()):
    """Return (cost, audit, turns) of the first valid repair, searching in (cost, audit) order."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, pos, repaired = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if not UNFINISHED.fullmatch(initials) or (pos, initials[-1:]) in visited:
            continue
        if pos == len(turns) and SOUND.fullmatch(initials):
            return cost, audit, repaired
        visited.add((pos, initials[-1:]))
        edits = [(costs.insert, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if pos < len(turns):
            edits.append((costs.delete, "D", 1, []))
        if pos < len(turns) and defects[pos] not in ("blank", "duplicate"):
            penalty, text = (
                costs.truncated * (defects[pos] == "truncated"),
                turns[pos][1],
            )
            edits.append((penalty, "K", 1, [turns[pos]]))
            edits += [
                (penalty + costs.rerole, "R", 1, [(r, text)])
                for r in ("user", "assistant")
            ]
        for edit_cost, op, consumed, added in edits:
            heapq.heappush(
                heap,
                (cost + edit_cost, audit + op, pos + consumed, (*repaired, *added)),
            )


def reference_report(turn_rows):
    """Map each conversation ID to its report fields followed by its repaired transcript's hash."""
    grouped, reports = defaultdict(list), {}
    for conv_id, turn, role, text in turn_rows:
        grouped[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, conv_rows in grouped.items():
        turns = [row[2:] for row in sorted(conv_rows)]
        turn_numbers = {row[1] for row in conv_rows} - {None}
        defects = []
        for i, (role, text) in enumerate(turns):
            stripped = text.strip(" \t\n\x0b\x0c\r")
            flags = [
                not stripped,
                (role, text) in turns[:i],
                stripped[-1:] not in ".!?",
            ]
            defects.append(DEFECT_TYPES[flags.index(True)] if any(flags) else None)
        cost, audit, repaired = reference_min_cost_repair(turns, defects)
        reports[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(defects.count, DEFECT_TYPES),
            sum(
                a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                for a, b in pairwise(turns)
            ),
            cost,
            audit,
            hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
        )
    return reports


def random_turns(conv_id, count):
    rng = Random(conv_id)
    roles = ["user", "assistant"] * 4 + ["system", "agent", "tool", "User", "", None]
    texts = [None, "", " \t\x0b", "Same.", "\x85"]
    texts += [f"t{i}{'.!? '[i % 4]}\n" for i in range(count)]
    turn_numbers = [None, *range(-2, 2 * count)]
    return [
        (conv_id, *map(rng.choice, (turn_numbers, roles, texts))) for _ in range(count)
    ]


TURN_ROWS = [
    *(row for i in range(300) for row in random_turns(i, 1 + i % 12)),
    *random_turns(1000, 700),
    *[(None, 1, "user", "No id?")] * 9,
    (1001, None, "system", "Alone."),
    (1002, 0, "assistant", random_text(0, 200_000)),
]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(5, 9, 1, 2)]
)
def test_min_cost_path_matches_reference_for_all_short_conversations(costs):
    for symbols in (s for size in range(5) for s in product("suaoSUAx", repeat=size)):
        defects = ["blank" if s == "x" else "truncated" * s.isupper() for s in symbols]
        layers = [edit_paths.turn_edges(symbol, costs) for symbol in symbols]
        path = edit_paths.find_min_cost_path(layers, START, END, costs)
        actual = (
            sum(edge.cost for edge in path),
            b"".join(edge.letters for edge in path).decode(),
        )
        assert (
            actual
            == reference_min_cost_repair(
                [(s.lower(), "") for s in symbols], defects, costs
            )[:2]
        )


@pytest.mark.parametrize("segment_rows", [1000, 7])
def test_reports_match_reference_regardless_of_segment_size(spark, segment_rows):
    script = stored(
        build_edit_script(
            corpus(spark, TURN_ROWS, TURNS_SCHEMA), segment_rows=segment_rows
        )
    )
    digests = dict(hash_transcripts(apply_edit_script(script)).collect())
    actual = {
        conv_id: (*report, digests.get(conv_id, hashlib.sha256().hexdigest()))
        for conv_id, *report in build_repair_report(script).collect()
    }
    assert actual == reference_report(TURN_ROWS)


def test_edit_script_matches_hand_computed_example(table):
    turns = [
        ("chat", 0, "system", "Be brief."),
        ("chat", 2, "assistant", "Hello."),
        ("chat", 3, "user", "Why?"),
        ("chat", 3, "user", "Why?"),
        ("chat", 4, "user", "Because"),
    ]
    script = build_edit_script(
        table(TURNS_SCHEMA.replace("conv_id long", "conv_id string"), turns)
    )
    assert [row[2:] for row in rows(script)] == [
        ("K", 0, 0, "system", None, "system", "Be brief."),
        ("I", 2, None, None, None, "user", ""),
        ("K", 0, 2, "assistant", None, "assistant", "Hello."),
        ("K", 0, 3, "user", None, "user", "Why?"),
        ("D", 3, 3, "user", "duplicate", None, "Why?"),
        ("R", 3, 4, "user", "truncated", "assistant", "Because"),
    ]
    assert rows(build_repair_report(script)) == [("chat", 1, 0, 1, 1, 3, 8, "KIKKDR")]


def test_empty_input_produces_no_edits(spark):
    script = build_edit_script(corpus(spark, [], TURNS_SCHEMA))
    assert build_repair_report(script).collect() == []
    assert hash_transcripts(apply_edit_script(script)).collect() == []
