"""Test SimHash, the Hamming index and contamination detection against brute-force references."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from chattally.llm.decontamination import (
    contamination_report,
    find_contamination,
    remove_contaminated,
)
from chattally.llm.simhash import HammingIndex, with_fingerprint
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    SCHEMAS,
    create_documents_df,
    replace_words,
    prose,
)
from tests.support import collect_multiset, create_df, collect_dict, collect_rows

INSTRUCTION = prose(50, 40)
BENCHMARK_ITEMS = [
    *((size, prose(1000 + size, size)) for size in (*range(5, 42), 58, 59, 78, 300)),
    *((500 + n, f"{INSTRUCTION} {prose(500 + n, 6)}") for n in range(8)),
    *(
        (600, None),
        (601, ""),
        (602, "One"),
        (None, prose(603, 20)),
        (20, prose(1020, 20)),
    ),
]


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def bitwise_majority(hashes: list[int]) -> int:
    votes = [sum(bits >> bit & 1 for bits in hashes) for bit in range(64)]
    return sum(1 << bit for bit, count in enumerate(votes) if count > len(hashes) / 2)


def shingles(words: list[str], size: int) -> set[tuple]:
    return set(zip(*(words[offset:] for offset in range(size))))


def brute_force_best_matches(
    rows: list[tuple], items: list[tuple] = BENCHMARK_ITEMS
) -> dict:
    words_by_item = {
        item_id: re.findall(r"[^\W_]+", (text or "").lower()) for item_id, text in items
    }
    shingle_counts = Counter(
        shingle
        for item_words in words_by_item.values()
        for shingle in shingles(item_words, min(len(item_words), 5))
    )
    best_scores = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        doc_shingles = [shingles(words, size) for size in range(6)]
        for item_id, item_words in words_by_item.items():
            size = min(len(item_words), 5)
            weights = {
                shingle: 1 / shingle_counts[shingle]
                for shingle in shingles(item_words, size)
            }
            for start in range(
                len(words) if weights.keys() & doc_shingles[size] else 0
            ):
                window_shingles = shingles(words[start : start + len(item_words)], size)
                similarity = sum(
                    weights.get(shingle, 0) for shingle in window_shingles
                ) / sum(weights.values())
                if similarity >= best_scores.get((doc_id, item_id), 0.8):
                    best_scores[doc_id, item_id] = similarity
    return best_scores


@pytest.mark.parametrize("max_size", [1, 7, 63])
def test_fingerprint_is_bitwise_majority_of_word_hashes(spark, max_size):
    rng = Random(1)
    hashes = [rng.getrandbits(64) for _ in range(80)]
    windows = [(start, size) for start in (0, 17) for size in range(1, max_size + 1)]
    rows = [(list(map(to_signed_int64, hashes)), *window) for window in windows]
    windows_df = create_df(spark, "hashes array<bigint>, start int, size int", rows)
    assert collect_dict(with_fingerprint(windows_df, max_size).drop("hashes")) == {
        (start, size): to_signed_int64(bitwise_majority(hashes[start : start + size]))
        for start, size in windows
    }


@pytest.mark.parametrize(
    "index", [HammingIndex(), HammingIndex(3, 2), HammingIndex(9, 8)], ids=str
)
def test_hamming_index_radius_search_is_exact(spark, index):
    def create_windows_df(fingerprints: list[int]):
        rows = [(i, 9, to_signed_int64(bits)) for i, bits in enumerate(fingerprints)]
        return create_df(spark, "number int, size int, fingerprint bigint", rows)

    rng = Random(2)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 12)) for n in range(1200)
    ]
    indexed_fingerprints = [rng.getrandbits(64) for _ in flip_masks]
    query_fingerprints = [
        bits ^ mask for bits, mask in zip(indexed_fingerprints, flip_masks, strict=True)
    ]
    entries_df = index.entries(create_windows_df(indexed_fingerprints)).select(
        "block", F.col("fingerprint").alias("indexed")
    )
    candidates_df = index.probes(create_windows_df(query_fingerprints)).join(
        entries_df, "block"
    )
    matches_df = candidates_df.filter(index.are_near("fingerprint", "indexed")).select(
        "number"
    )
    assert set(collect_rows(matches_df)) == {
        (n,) for n in range(1200) if n % 12 <= index.radius
    }


def test_injected_item_detection_matches_brute_force(spark):
    item_texts = dict(BENCHMARK_ITEMS)
    texts_with_items = [
        f"{prose(n, n % 17)} {text} {prose(-n, n % 3)}"
        for n, (_, text) in enumerate(BENCHMARK_ITEMS)
    ]
    uppercase_punctuated = item_texts[30].encode().upper().decode().replace(" ", "!! ")
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts_with_items, 1000),
        (30, f"{prose(30, 20_000)} {uppercase_punctuated}\n{item_texts[9]}"),
        *[(31, f"{prose(31, 9)} {replace_words(item_texts[300], {40, 41, 200})}")] * 2,
        (31, prose(32, 50)),
        (33, item_texts[78].split(maxsplit=2)[2]),
        (34, f"{INSTRUCTION} {prose(34, 6)}"),
        (35, " ".join(reversed(item_texts[41].split()))),
        (36, replace_words(item_texts[59], range(0, 59, 9))),
        (None, item_texts[12]),
    ]
    docs_df = create_documents_df(spark, rows)
    benchmark_df = create_df(spark, SCHEMAS["benchmark"], BENCHMARK_ITEMS)
    matches_df = find_contamination(docs_df, benchmark_df, entries_per_scan=30_000)
    expected = brute_force_best_matches(rows)
    assert {doc_id for doc_id, _ in expected} & {*range(40), None} == {
        5,
        30,
        31,
        33,
        None,
    }
    actual = collect_dict(matches_df["doc_id", "item_id", "similarity"])
    assert actual.keys() ^ expected.keys() == set()
    assert actual == pytest.approx(expected)

    report = collect_multiset(
        contamination_report(docs_df, matches_df).drop("similarity")
    )
    assert report.total() == len(rows)
    assert report[30, True, 2, 9, 20_030] == report[2, False, 0, None, None] == 1
    assert (report[31, True, 1, 300, 9], report[31, False, 0, None, None]) == (2, 1)


def test_detects_all_edited_quotes_meeting_threshold(spark):
    # Synthetic items, quoted with deliberate word substitutions, deletions, insertions or repeats.
    items = [(size, prose(2000 + size, size)) for size in (15, 18, 29, 37, 44, 59)]
    items.append((60, f"{prose(60, 7)} " * 4))
    quotes = []
    for _, text in items:
        words = text.split()
        for i in range(len(words)):
            quotes += [
                replace_words(text, range(i, i + num_replaced))
                for num_replaced in (1, 2, 3)
            ]
            quotes += [" ".join(words[:i] + words[i + 1 :]), " ".join(words[:i] * 2)]
            quotes.append(" ".join([*words[:i], "extra", *words[i:]]))
    rows = [
        (n, f"{prose(n, n % 61)} {text} {prose(-n, n % 5)}")
        for n, text in enumerate(quotes)
    ]
    docs_df = create_documents_df(spark, rows)
    benchmark_df = create_df(spark, SCHEMAS["benchmark"], items)
    expected = brute_force_best_matches(rows, items)
    for options in ({}, {"entries_per_scan": 25}):
        matches_df = find_contamination(docs_df, benchmark_df, **options)
        actual = collect_dict(matches_df["doc_id", "item_id", "similarity"])
        assert len(actual) == len(expected)
        assert actual == pytest.approx(expected)


def test_item_shorter_than_shingle_requires_full_match(spark):
    # Synthetic benchmark items and documents.
    items = [
        (1, "Who wrote Zorn Hall?"),
        (2, "月は何色ですか。答えは緑です。"),
        (3, "?!"),
    ]
    rows = [
        (1, "Quiz: WHO wrote 'Zorn Hall' and why"),
        (2, "問題、その一：月は何色ですか。答えは緑です。"),
        (3, "who wrote Zorn Hallway?!"),
    ]
    docs_df = create_documents_df(spark, rows)
    benchmark_df = create_df(spark, SCHEMAS["benchmark"], items)
    matches_df = find_contamination(docs_df, benchmark_df).drop("text_hash")
    assert sorted(collect_rows(matches_df)) == [(1, 1, 1.0, 1), (2, 2, 1.0, 2)]


@pytest.mark.parametrize(
    ("rows", "items", "gone"),
    [
        (EDGE_CASE_ROWS, [(1, prose(9, 20)), (2, prose(8, 12))], {None, 8}),
        (EDGE_CASE_ROWS, [], ()),
        ([], BENCHMARK_ITEMS, ()),
    ],
    ids=["odd rows", "no items", "no rows"],
)
def test_removes_only_contaminated_rows(spark, rows, items, gone):
    clean_df = remove_contaminated(
        create_documents_df(spark, rows), create_df(spark, SCHEMAS["benchmark"], items)
    )
    assert collect_multiset(clean_df) == collect_multiset(
        [(*row, *CONFLICTING_COLUMNS) for row in rows if row[0] not in gone]
    )
