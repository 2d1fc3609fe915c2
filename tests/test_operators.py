"""Test operators against plain Python references, using low thresholds to hit large-data paths."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from chattally.operators import graph, keys, ordered, ranking, skew, zero_fill
from chattally.workspace import session_settings
from tests import brute_force
from tests.support import (
    collect_multiset,
    create_df,
    collect_dict,
    collect_rows,
    create_word_set,
)

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.mark.parametrize("k", [3, 10])
def test_top_k_assigns_sequential_ranks(spark, k):
    df = create_df(
        spark, "name string, size int", [("b", 2), ("a", 2), ("c", 3), ("d", 1)]
    )
    top_df = ranking.top_k(df.repartition(4), [F.desc("size"), "name"], k)
    assert (
        collect_rows(top_df) == [(1, "c", 3), (2, "a", 2), (3, "b", 2), (4, "d", 1)][:k]
    )
    assert collect_dict(top_df.filter("name = 'b'").groupBy("name").max("place")) == {
        "b": 3
    }


@pytest.mark.parametrize("k", [2, 1_200])
def test_top_k_per_group_handles_skewed_and_null_groups(spark, k):
    df = spark.range(3_000).select(F.when(F.col("id") > 0, "hot").alias("group"), "id")
    expected = [
        (None, 0, 1),
        *(("hot", 3_000 - rank, rank) for rank in range(1, k + 1)),
    ]
    assert collect_multiset(
        ranking.top_k_per_group(df, ["group"], [F.desc("id")], k)
    ) == collect_multiset(expected)


def test_null_safe_join_matches_null_but_not_empty_string(spark):
    left_df = create_df(spark, "key string, a int", [(None, 1), ("", 2)])
    right_df = create_df(spark, "key string, b int", [(None, 3), ("x", 4)])
    joined_df = keys.null_safe_join(left_df, right_df, ["key"], "full")
    assert collect_multiset(joined_df) == collect_multiset(
        [(None, 1, 3), ("", 2, None), ("x", None, 4)]
    )


def test_merge_outcome_distinguishes_null_from_empty_string(spark):
    schema = "key string, name string"
    before_df = create_df(spark, schema, [(None, None), ("a", None)])
    after_df = create_df(spark, schema, [(None, None), ("a", ""), ("b", None)])
    outcomes_df = keys.with_merge_outcome(before_df, after_df, ["key"]).select(
        "key", "outcome"
    )
    assert collect_dict(outcomes_df) == {
        None: "unchanged",
        "a": "updated",
        "b": "inserted",
    }


def test_zero_fill_adds_missing_slots_to_every_group(spark):
    counts_df = create_df(
        spark, "group string, slot int, count bigint", [("a", 3, 7), (None, 1, 2)]
    )
    assert collect_multiset(
        zero_fill.zero_fill(counts_df, ["group"], "slot", range(1, 4))
    ) == collect_multiset(
        [
            ("a", 1, 0),
            ("a", 2, 0),
            ("a", 3, 7),
            (None, 1, 2),
            (None, 2, 0),
            (None, 3, 0),
        ]
    )


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    rows = [
        *(("hot", n) for n in range(30)),
        *[("copies", 0), ("lost", 0), (None, 0)] * 20,
    ]
    skewed_df = create_df(spark, "key string, a int", [*rows, ("cold", 1)])
    lookup_df = create_df(
        spark,
        "key string, b int",
        [(k, 1) for k in ("hot", "copies", "cold", "x", None)],
    )
    assert collect_multiset(
        skew.salted_join(skewed_df, lookup_df, "key", how, rows_per_shard=2)
    ) == collect_multiset(skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    ("max_keys", "salted"), [(5, False), (skew.MAX_BROADCAST_ROWS + 1, True)]
)
def test_salted_join_broadcasts_only_within_row_limit(spark, capsys, max_keys, salted):
    skew.salted_join(spark.range(9), spark.range(5), "id", max_keys=max_keys).explain()
    assert ("_shard" in capsys.readouterr().out) == salted


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(9_000).select(
        F.least("id", F.lit(1_000)).alias("key"), "id"
    )
    lookup_df = spark.range(2_000).toDF("key")
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = skew.salted_join(skewed_df, lookup_df, "key", rows_per_shard=100)
        partition_sizes = collect_dict(
            joined_df.groupBy(F.spark_partition_id()).count()
        ).values()
    assert sum(partition_sizes) == 9_000
    assert max(partition_sizes) < 9_000 / 4


@pytest.mark.parametrize("inline_limit", [100, 1], ids=["inline", "joined"])
def test_inline_and_joined_word_sets_are_equivalent(spark, inline_limit):
    word_set = create_word_set(
        spark, "le", "été", "le", "l'a", "\\", "') OR ('", inline_limit=inline_limit
    )
    words_df = create_df(
        spark, "word string", [("le",), ("été",), ("chat",), ("chat",)]
    )
    word_lists_df = create_df(
        spark, "id int, words array<string>", [(1, ["b", "le", "a", "b"]), (2, ["le"])]
    )
    assert collect_multiset(word_set.keep(words_df)) == collect_multiset(
        [("le",), ("été",)]
    )
    assert collect_rows(word_set.remove(words_df)) == [("chat",), ("chat",)]
    assert collect_rows(word_set.count_others(words_df)) == [("chat", 2)]
    assert collect_rows(word_set.remove_from_lists(word_lists_df)) == [
        (1, ["b", "a", "b"])
    ]


def test_empty_word_set_removes_nothing(spark):
    assert collect_rows(
        create_word_set(spark).remove(create_df(spark, "word string", [("a",)]))
    ) == [("a",)]


@pytest.mark.parametrize("blocks", [1, 7, 50])
def test_preceding_max_propagates_across_blocks(spark, blocks):
    rng = random.Random(blocks)
    times = [rng.choice([5, rng.randrange(10)]) for _ in range(200)]
    values = [rng.choice([None, rng.randrange(n + 1)]) for n in range(200)]
    rows = sorted(zip(times, range(200), values, strict=True))
    df = create_df(spark, "time int, id int, value int", rng.sample(rows, len(rows)))
    result_df = ordered.with_preceding_max(
        df, ["time", "id"], "value", "before", blocks
    )
    assert collect_multiset(result_df) == collect_multiset(
        [
            (
                *row,
                max(
                    (value for *_, value in rows[:index] if value is not None),
                    default=None,
                ),
            )
            for index, row in enumerate(rows)
        ]
    )


def test_finds_missing_ranges_across_block_boundaries(spark):
    rng = random.Random(5)
    boundaries = [-(1 << 43), 0, 64, 1 << 22, 1 << 43, 1 << 62]
    boundary_values = [
        boundary + offset for boundary in boundaries for offset in range(-6, 6)
    ]
    groups = {
        0: [7],
        1: list(range(200)),
        2: boundary_values,
        3: sorted(rng.sample(boundary_values, 40)),
    }
    rows = [(group, number) for group, numbers in groups.items() for number in numbers]
    df = create_df(spark, "group int, number bigint", rows + rows[::3])
    assert collect_multiset(
        ordered.find_missing_ranges(df, "group", "number")
    ) == collect_multiset(
        [
            (group, low + 1, high - 1)
            for group, numbers in groups.items()
            for low, high in pairwise(numbers)
            if high > low + 1
        ]
    )


@pytest.mark.parametrize("rows_per_shard", [1_000, 4], ids=["plain", "sharded"])
def test_page_rank_handles_hubs_and_dangling_nodes(spark, rows_per_shard):
    rng = random.Random(2)
    pairs = {(f"n{rng.randrange(15)}", f"n{rng.randrange(25)}") for _ in range(40)}
    pairs |= {("fan", f"n{n}") for n in range(25)} | {
        (f"n{n}", "star") for n in range(12)
    }
    edges = [(source, target, rng.randint(1, 5)) for source, target in sorted(pairs)]
    edges_df = create_df(spark, "source string, target string, weight bigint", edges)
    ranks = collect_rows(
        graph.page_rank(edges_df, iterations=7, rows_per_shard=rows_per_shard)
    )

    expected = brute_force.page_rank(edges, 7)
    assert len(ranks) == len(expected)
    assert {node: score for node, _, score in ranks} == pytest.approx(
        expected, rel=1e-10
    )
    for node, in_weight, _ in ranks:
        assert in_weight == sum(edge[2] for edge in edges if edge[1] == node)


@pytest.mark.parametrize("rows_per_shard", [10_000, 60], ids=["plain", "sharded"])
def test_connected_components_handles_long_chain_star_and_pairs(spark, rows_per_shard):
    edges = [(str(n), str(n + 1)) for n in range(100)] + [
        ("hub", f"s{n}") for n in range(100)
    ]
    edges += [("b", "a"), ("a", "b"), ("\U0001f600", "\uff21")]
    edges_df = create_df(spark, "source string, target string", edges)
    components_df = graph.connected_components(edges_df, rows_per_shard)
    assert collect_multiset(components_df) == collect_multiset(
        brute_force.components(edges)
    )
