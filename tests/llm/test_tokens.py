"""Test batch tokenization and token counts against the ``tokenizers`` library."""

from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chattally.llm.bpe import ByteBpe
from chattally.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_token_ids,
    get_tokenizer_path,
)
from tests.support import collect_multiset, collect_rows

TEXT_FRAGMENTS = [" ", "\n", "'", "s", "l", "re", "7", "!", " ", "<|endoftext|>"]


def assert_encoding_matches_reference(tokenizer: ByteBpe, texts: list[str]) -> None:
    text_array = pa.array(texts, pa.string())
    expected = list(map(reference_token_ids, texts))
    token_ids, offsets = tokenizer.encode(text_array, end_id=9)
    actual = [token_ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [[*expected_ids, 9] for expected_ids in expected]
    assert tokenizer.count(text_array)[0].tolist() == list(map(len, expected))


def test_encoding_matches_reference_for_edge_case_combinations(tokenizer):
    texts = [
        "".join(fragments)
        for size in range(5)
        for fragments in product(TEXT_FRAGMENTS, repeat=size)
    ]
    assert_encoding_matches_reference(
        tokenizer, [*texts, "<|endof", "text|>", "it'", "s"]
    )


def test_encoding_matches_reference_for_repeated_patterns(tokenizer):
    patterns = ["a", "ab", "é", "0", "=", "'", " ", "\n", "\n ", "\U0001f600"]
    texts = [
        f"x {pattern * repeats}y"
        for pattern in patterns
        for repeats in (*range(50), 5000)
    ]
    assert_encoding_matches_reference(tokenizer, texts)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join)
    )
)
def test_encoding_matches_reference_for_arbitrary_text(tokenizer, texts):
    assert_encoding_matches_reference(tokenizer, texts)


def test_fast_path_contains_only_single_token_strings(tokenizer):
    whole_tokens = tokenizer.whole_tokens.to_pylist()
    assert {b" the", None} <= set(whole_tokens)
    assert all(
        reference_token_ids(token_bytes.decode()) == [token_id]
        for token_id, token_bytes in enumerate(whole_tokens)
        if token_bytes
    )
    assert [
        counts.tolist() for counts in tokenizer.count(pa.array(["the cat zqxj"]))
    ] == [[6], [2]]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="plain byte-level"):
        ByteBpe.from_file(get_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_counts_all_bytes_and_tokens_per_row(spark, tokenizer, rows):
    counts_df = count_tokens(create_documents_df(spark, rows), tokenizer)
    assert collect_multiset(
        [row[:3] for row in collect_rows(counts_df)]
    ) == collect_multiset(
        [
            (doc_id, len((text or "").encode()), len(reference_token_ids(text)))
            for doc_id, text, _ in rows
        ]
    )
