from random import Random

import pytest

from factorloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import corpus, edge_case_rows, random_text, words
from tests.support import rows


def reference_removed_positions(docs, window):
    seen, removed = set(), {}
    for doc_id, text in sorted(docs):
        tokens, removed[doc_id] = words(text), set()
        for start in range(len(tokens) - window + 1):
            ngram = " ".join(tokens[start : start + window])
            if ngram in seen:
                removed[doc_id].update(range(start, start + window))
            seen.add(ngram)
    return removed


def generate_overlapping_texts(count, window, vocab_size):
    """Generate texts that mix random words with copied passages of about `window` words."""
    rng = Random(count)
    texts = [random_text(0, 4 * window, vocab_size).split()]
    for i in range(count):
        tokens = []
        for segment in range(rng.randrange(7)):
            source = rng.choice([*texts, tokens])
            start = rng.randrange(len(source) + 1)
            tokens += source[start : start + rng.randrange(2 * window)]
            tokens += random_text(
                i * 10 + segment, rng.choice([0, 0, 1, window]), vocab_size
            ).split()
        texts.append(tokens)
    rng.shuffle(texts)
    return [
        (doc_id, rng.choice([" ", "\n\t"]).join(tokens))
        for doc_id, tokens in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("window", "anchor_words", "vocabulary"),
    [(20, 8, 10**6), (20, 8, 2), (6, 1, 5), (3, 8, 30)],
)
def test_removal_matches_sliding_window_reference(
    spark, window, anchor_words, vocabulary
):
    docs = [
        *generate_overlapping_texts(200, window, vocabulary),
        (900, "la " * 99),
        (901, "LA " * window),
        *edge_case_rows(),
    ]
    expected = reference_removed_positions(docs, window)
    tokens_by_id = {doc_id: words(text) for doc_id, text in docs}
    actual = remove_repeated_passages(
        corpus(spark, docs), window, anchor_words, 50
    ).collect()
    assert sorted(row.doc_id for row in actual) == sorted(tokens_by_id)
    for row in actual:
        tokens, removed = tokens_by_id[row.doc_id], expected[row.doc_id]
        assert {pos for start, end in row.spans for pos in range(start, end)} == removed
        assert (row.n_words, row.n_removed) == (len(tokens), len(removed))
        assert row.text == " ".join(
            word for pos, word in enumerate(tokens) if pos not in removed
        )
        for start, end, source_id, source_start in row.factors:
            assert (source_id, source_start) < (row.doc_id, start)
            assert (
                tokens[start:end]
                == tokens_by_id[source_id][source_start : source_start + end - start]
            )


def test_copied_passage_is_single_factor_referencing_first_occurrence(spark):
    first = random_text(1, 300)
    second = random_text(2, 200)
    docs = [(1, first), (2, f"{second} end"), (3, f"new {first} {second}"), (4, first)]
    actual = rows(
        remove_repeated_passages(corpus(spark, docs)), "doc_id", "factors", "spans"
    )
    assert actual[2] == (3, [(1, 301, 1, 0), (301, 501, 2, 0)], [(1, 501)])
    assert actual[3] == (4, [(0, 300, 1, 0)], [(0, 300)])


def test_duplicate_rows_count_as_one_document_and_null_ids_rank_last(spark):
    text = random_text(1, 30)
    other_text = random_text(2, 30)
    docs = [(doc_id, text) for doc_id in (None, 7, 7, 8, 8)] + [
        (9, other_text),
        (9, f"{other_text} more"),
    ]
    actual = rows(remove_repeated_passages(corpus(spark, docs)), "doc_id", "n_removed")
    assert actual == [(None, 30), (7, 0), (7, 0), (8, 30), (8, 30), (9, 0), (9, 30)]


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, docs):
    actual = rows(remove_repeated_passages(corpus(spark, docs)))
    assert actual == [(1, 0, 0, "", [], [])] * len(docs)
