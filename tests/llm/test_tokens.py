import base64
import os
import tracemalloc
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from factorloom.llm import bpe
from factorloom.llm.token_files import read_token_files, write_token_files
from factorloom.llm.tokenizing import TextEncoder
from tests.llm.support import corpus, edge_case_rows, random_text
from tests.support import rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
WORD_BPE, BYTE_BPE = (
    str(TOKENIZER_DIR / name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)
ALPHABET = "aeinst'ASİſΣ1٣.,!- \n\t\x1c\x85  ́é港🙂"
TEXTS = st.lists(
    st.text(ALPHABET, max_size=60) | st.text("ab", min_size=100, max_size=300),
    max_size=5,
)
DOCS = [
    *edge_case_rows()[:-1],
    (None, "no id"),
    *((doc_id, random_text(doc_id, doc_id, 300)) for doc_id in range(80)),
    (79, random_text(79, 79, 300)),
]


@pytest.fixture(scope="module")
def ranks():
    lines = (TOKENIZER_DIR / "byte_bpe_50k.tiktoken").read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def codec(ranks):
    return bpe.BytePairCodec(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(TEXTS)
def test_bpe_matches_tiktoken_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_tied_pairs_merge_leftmost_first_across_tree_widths(codec, library):
    texts = [char * length for char in "a=0 " for length in range(1, 270)]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode_ordinary_batch(
        texts
    )


def test_token_unreachable_by_merges_only_matches_whole_pretoken():
    ranks = {**{bytes([byte]): byte for byte in range(256)}, b"bc": 256, b"abcd": 257}
    reference = tiktoken.Encoding(
        "small", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["abcd", "abcde abcd,abcd", ""]
    actual = bpe.BytePairCodec(ranks).encode(pa.array(texts)).to_pylist()
    assert actual == reference.encode_ordinary_batch(texts) and actual[0] == [257]


def test_pretokenization_matches_tiktoken_across_unicode_versions(codec, library):
    code_points = [cp for cp in range(0, 0x40000, 7) if not 0xD800 <= cp < 0xE000]
    texts = [f"{chr(cp)}'s a{chr(cp)}1" for cp in code_points]
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


def test_split_pattern_with_capture_groups_preserves_text(ranks):
    codec = bpe.BytePairCodec(ranks, r"'(s|t)| ?\p{L}+|.")
    assert codec.decode(codec.encode(pa.array(["it's so, 1"]))).to_pylist() == [
        b"it's so, 1"
    ]


def test_long_pretoken_uses_bounded_memory_per_byte(codec, library):
    text = "".join(np.random.default_rng(0).choice(list("abcdefgh"), 2**17))
    tracemalloc.start()
    ids = codec.encode(pa.array([text]))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert ids.to_pylist() == [library.encode_ordinary(text)] and peak < 150 * len(text)


def test_documents_are_encoded_and_decoded_row_by_row(spark, table, codec, library):
    docs = [*DOCS, edge_case_rows()[-1]]
    actual = rows(bpe.decode(bpe.encode(corpus(spark, docs), codec), codec))
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in docs
    ]
    assert actual == sorted(expected, key=lambda row: (row[0] is not None, row[0]))
    assert rows(bpe.decode(bpe.encode(corpus(spark, []), codec), codec)) == []
    assert rows(
        bpe.decode(table("doc_id long, ids array<int>", [(1, None)]), codec)
    ) == [(1, None, b"")]


@pytest.fixture(scope="module")
def forgetful():
    return TextEncoder(Path(WORD_BPE).read_text(), memory=20), Tokenizer.from_file(
        WORD_BPE
    )


@given(TEXTS)
def test_encoder_with_small_cache_matches_tokenizer(forgetful, texts):
    encoder, tokenizer = forgetful
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize(
    ("vocabulary", "end_id"), [(WORD_BPE, 1), (BYTE_BPE, 70_000)], ids=["word", "byte"]
)
def test_token_files_contain_all_documents_in_id_order(
    spark, tmp_path, configure, vocabulary, end_id
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = sorted(
        [*DOCS, (2**63 - 1, random_text(0, 150_000, 999))],
        key=lambda row: (row[0] is not None, row[0]),
    )
    write_token_files(
        corpus(spark, docs[::-1]), vocabulary, str(tmp_path), end_id, file_bytes=500
    )
    tokenizer = Tokenizer.from_file(vocabulary)
    sequences = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in docs
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), offset, ids in zip(docs, offsets, sequences)
    ]
    assert rows(read_token_files(spark, str(tmp_path))) == expected
    assert len(list(tmp_path.glob("tokens-*.bin"))) > 8
    token_counts = Counter(sum(sequences, []))
    ranked_ids = np.fromfile(tmp_path / "ranks.bin", "<u4").tolist()
    assert ranked_ids == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )


def test_empty_corpus_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    write_token_files(corpus(spark, []), WORD_BPE, str(tmp_path), end_id=1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(corpus(spark, DOCS), WORD_BPE, str(tmp_path), end_id=1)


def test_reading_truncated_token_file_raises(spark, tmp_path):
    write_token_files(
        corpus(spark, [(1, "one text")]), WORD_BPE, str(tmp_path), end_id=1
    )
    (token_file,) = tmp_path.glob("tokens-*.bin")
    # Simulate a truncated file by dropping the last byte.
    token_file.write_bytes(token_file.read_bytes()[:-1])
    with pytest.raises(PySparkException, match="length that its header states"):
        read_token_files(spark, str(tmp_path)).collect()


def test_encoder_matches_tokenizer_for_latin_letters_before_punctuation():
    texts = [f"{chr(cp)}. A{chr(cp)}?! {chr(cp)}b," for cp in range(0x250)]
    ids, counts = TextEncoder(Path(WORD_BPE).read_text()).encode(pa.array(texts))
    expected = Tokenizer.from_file(WORD_BPE).encode_batch(
        texts, add_special_tokens=False
    )
    actual = np.split(ids, np.cumsum(counts)[:-1])
    assert [sequence.tolist() for sequence in actual] == [enc.ids for enc in expected]


@pytest.mark.parametrize("added", ["ledger", "Ledger.", "general ledger"])
def test_encoder_recognizes_word_like_added_tokens(added):
    tokenizer = Tokenizer.from_file(WORD_BPE)
    tokenizer.add_tokens([added])
    text = f"the {added} and sub{added}s"
    ids, _ = TextEncoder(tokenizer.to_str()).encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
