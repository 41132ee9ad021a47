import hashlib
import re
from collections import defaultdict

import pytest

from factorloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
)
from tests.llm.support import CONFLICTING_COLUMNS, corpus, edge_case_rows
from tests.support import final_plan, rows

ROWS = [
    *edge_case_rows(),
    *((i, "Hot TEXT" if i % 2 else "hot text") for i in range(100)),
    *((i, f"text {i // 2}") for i in range(100, 300)),
    *[(99, "hot text"), (None, "hot text"), (300, "É"), (301, "é"), (302, "hot  text")],
    *[(303, "twice"), (303, "twice"), (None, "unnamed"), (None, "unnamed")],
]


def digest(text):
    return hashlib.sha256((text or "").encode().lower()).hexdigest()


@pytest.mark.parametrize("counters", [2, 8, 4096])
def test_duplicate_groups_are_independent_of_heavy_hitter_split(spark, counters):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[digest(text)].append(doc_id)
    canonical_ids = {
        key: max(set(ids) - {None}, default=None) for key, ids in groups.items()
    }
    marked_df = mark_exact_duplicates(corpus(spark, ROWS), counters)
    assert sorted(rows(marked_df.drop("kept")), key=repr) == sorted(
        (
            (i, canonical_ids[key], len(ids), key)
            for key, ids in groups.items()
            for i in ids
        ),
        key=repr,
    )
    assert rows(marked_df.where("kept"), "text_sha256", "doc_id") == sorted(
        canonical_ids.items()
    )

    deduped_df = drop_exact_duplicates(corpus(spark, ROWS), counters)
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sorted((digest(row[1]), row[0]) for row in deduped_df.collect()) == sorted(
        canonical_ids.items()
    )
    assert not re.search(
        "Python|Pandas|Arrow", final_plan(marked_df) + final_plan(deduped_df)
    )


def test_heavy_hitters_include_only_frequent_digests(spark):
    digests = spark.range(9000, numPartitions=5).selectExpr(
        "id AS doc_id",
        "id AS row_id",
        "IF(id % 3 = 0, 'third', IF(id < 900, 'early', string(id))) AS text_sha256",
    )
    actual = rows(
        find_heavy_hitters(digests, counters=16),
        "text_sha256",
        "winner.doc_id",
        "group_size",
    )
    assert actual == [("early", 899, 600), ("third", 8997, 3000)]


def test_empty_input(spark):
    assert mark_exact_duplicates(corpus(spark, [])).collect() == []
    assert drop_exact_duplicates(corpus(spark, [])).collect() == []
