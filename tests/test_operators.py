"""Test the generic operators against brute-force implementations on skewed data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scene_ledger.operators import ordering, quantiles
from scene_ledger.operators.allocation import allocate_to_queues
from scene_ledger.operators.patterns import match_patterns
from scene_ledger.operators.ranges import with_range_min
from scene_ledger.operators.skew import (
    sample_hot_key_hashes,
    lazy_salted_join,
    salted_join,
)
from tests.awkward import ADDRESSES, TIMES
from tests.build import make_df, make_scene_name, values
from tests.large import session_settings
from tests.laws import assert_fair_allocation, matches_pattern


@pytest.fixture
def plain_shuffles(spark):
    """Disable automatic broadcast joins and AQE so the operator must handle skew itself."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows share one hot key."""
    return spark.range(200_000).selectExpr("id", "if(id % 2 = 0, -1, id % 1001) AS key")


def largest_partition_fraction(df, condition):
    partition_counts_df = df.groupBy(F.spark_partition_id()).agg(F.count_if(condition))
    sizes = [size for _, size in partition_counts_df.collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("groups", [[], ["name"], ["name", "flag"]])
def test_running_aggregates_match_window_functions(spark, as_if_large, groups):
    choice = random.Random(1).choice
    names = [None, "", 'q"\\\n', "å", "😀", "￿", *["hot"] * 6]
    flags = [None, True]
    times = [None, *TIMES]
    amounts = [None, -5, 2**53 + 1]
    df = make_df(
        "id long, name string, flag boolean, ts timestamp_ntz, amount long",
        [
            (i, choice(names), choice(flags), choice(times), choice([*amounts, i]))
            for i in range(400)
        ],
    )
    actual_df = ordering.with_running_aggregates(
        df,
        groups,
        [*ordering.newest_first("ts"), "id"],
        total=ordering.running_total("amount"),
        least=ordering.running_min("amount"),
        before=ordering.preceding_max("amount"),
    )
    window = Window.partitionBy(*groups).orderBy(F.desc_nulls_last("ts"), "id")
    expected_df = df.select(
        "*",
        F.zeroifnull(F.sum("amount").over(window)),
        F.min("amount").over(window),
        F.max("amount").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert values(actual_df) == values(expected_df)


@pytest.mark.parametrize(
    "large", [False, True], ids=["on the map side", "by landmarks"]
)
def test_top_n_keeps_first_rows_of_each_group(request, skewed, large):
    if large:
        request.getfixturevalue("as_if_large")
    top_n_df = ordering.top_n_per_group(skewed, "place", ["key"], ["id"], 3)
    assert top_n_df.count() == 3 * 1002
    assert values(top_n_df.filter("key = -1"), "id", "place") == [
        (0, 1),
        (2, 2),
        (4, 3),
    ]


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_row_numbering_avoids_partition_skew(skewed, plain_shuffles, groups):
    numbered_df = ordering.with_row_numbers(skewed, "place", groups, ["id"])
    assert largest_partition_fraction(numbered_df, F.col("place") > 0) < 0.3


def test_salted_join_avoids_partition_skew(spark, skewed, plain_shuffles):
    lookup_df = spark.range(-1, 1001).toDF("key")
    assert largest_partition_fraction(skewed.join(lookup_df, "key"), F.lit(True)) > 0.5
    assert (
        largest_partition_fraction(salted_join(skewed, lookup_df, ["key"]), F.lit(True))
        < 0.3
    )
    joined_duplicates_df = salted_join(
        skewed.select("key"), lookup_df, ["key"], with_copies=True
    )
    assert largest_partition_fraction(joined_duplicates_df, F.lit(True)) < 0.4


def test_lazy_salted_join_avoids_partition_skew(spark, skewed, plain_shuffles):
    lookup_df = spark.range(-1, 1001).toDF("key")
    assert (
        largest_partition_fraction(
            lazy_salted_join(skewed, lookup_df, ["key"], ["id"]), F.lit(True)
        )
        < 0.3
    )


def test_lazy_salted_join_matches_unsalted_join(spark, as_if_large):
    keys = ["a", None, "x"] * 30 + ["b"]
    df = make_df(
        "key string, id long", [(key, i % 9 or None) for i, key in enumerate(keys)]
    )
    lookup_df = make_df(
        "key string, found long", [("a", 1), ("a", 1), ("b", 3), (None, 4), ("z", 5)]
    )
    actual_df = lazy_salted_join(df, lookup_df, ["key"], ["id"])
    assert values(actual_df) == values(df.join(lookup_df, "key"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    hot_key_rows = [(key, i % 9) for i, key in enumerate(["a", None, "x"] * 30)]
    df = make_df("key string, id long", [*hot_key_rows, ("b", 1), ("y", 2)])
    lookup_df = make_df(
        "key string, found long", [("a", 1), ("a", 2), ("b", 3), (None, 4), ("z", 5)]
    )
    assert len(sample_hot_key_hashes(df, ["key"])) == 3
    assert values(salted_join(df, lookup_df, ["key"], how)) == values(
        df.join(lookup_df, "key", how)
    )


def test_percentiles_match_numpy(spark, as_if_large):
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(40) / 4 for _ in range(size)]
        for size in (1, 2, 20, 21, 300)
    }
    df = make_df(
        "size long, x double", [(size, x) for size, xs in groups.items() for x in xs]
    )
    grouped = quantiles.ranked_values(df, ["size"], "x").groupBy("size")
    percentiles_df = grouped.agg(
        quantiles.interpolated_percentile(95), quantiles.nearest_rank_percentile(95)
    )
    for size, interpolated, nearest_rank in percentiles_df.collect():
        assert interpolated == pytest.approx(np.percentile(groups[size], 95))
        assert nearest_rank == np.percentile(groups[size], 95, method="inverted_cdf")


@pytest.mark.parametrize("max_inlined", [0, 64], ids=["joined", "inlined"])
def test_pattern_matching_agrees_with_brute_force(spark, as_if_large, max_inlined):
    texts = [*ADDRESSES, "a\\b", "ends in %", "x"]
    patterns = [
        "",
        "%",
        "_",
        "__%%_",
        "MSIL1C",
        "msil1c",
        "T33V__",
        "L2A%COG",
        "å_😀",
        "e_break",
    ]
    patterns += [
        "100\\%\\_",
        "\\T34",
        "a\\\\b",
        "in \\",
        "%\\%",
        "x",
        make_scene_name(),
        ".stac.",
        "'",
    ]
    df = make_df("id long, text string", list(enumerate(texts)))
    patterns_df = make_df("pattern string", [(pattern,) for pattern in patterns])
    expected = [
        (i, p)
        for i, text in enumerate(texts)
        for p in patterns
        if matches_pattern(text, p)
    ]
    actual_df = match_patterns(df, "text", patterns_df, max_inlined)
    assert values(actual_df, "id", "pattern") == sorted(expected)


@pytest.mark.parametrize(
    "claim", ["lane", "xxhash64(lane, item)"], ids=["by rank", "by lot"]
)
def test_allocation_is_fair_across_overlapping_queues(spark, claim):
    rng = random.Random(3)
    items = [f"item{i:02}" for i in range(60)]
    queues = {
        "all": items,
        "same": items,
        "few": items[:3],
        "shuffled": rng.sample(items, 30),
    }
    demand = {"all": 20, "same": 7, "few": 5, "shuffled": 12, "none": 2}
    candidates = [
        (queue, x, i + 1)
        for queue, queue_items in queues.items()
        for i, x in enumerate(queue_items)
    ]
    allocated_df = allocate_to_queues(
        make_df("lane string, item string, place long", candidates),
        make_df("lane string, demand long", demand.items()),
        F.expr(claim),
    )
    allocations = defaultdict(list)
    for queue, position, item in values(allocated_df, "lane", "turn", "item"):
        allocations[queue].append(item)
        assert position == len(allocations[queue])
    assert all(
        assigned == sorted(assigned, key=queues[queue].index)
        for queue, assigned in allocations.items()
    )
    assert_fair_allocation(allocations, queues, demand)


def test_range_min_matches_brute_force(spark, as_if_large):
    rng = random.Random(4)
    probes = [(i, rng.choice([1, 1, 2, 3]), rng.randrange(-40, 40)) for i in range(200)]
    events = [
        (rng.choice([1, 1, 2]), rng.randrange(-40, 40), i % 37) for i in range(50)
    ]
    actual_df = with_range_min(
        make_df("id long, key long, time long", probes),
        make_df("key long, time long, seq long", events),
        ["key"],
        "time",
        "seq",
        width=7,
    )
    expected = [
        (
            i,
            min(
                (s for k, t, s in events if k == key and time <= t <= time + 7),
                default=None,
            ),
        )
        for i, key, time in probes
    ]
    assert values(actual_df, "id", "seq") == expected
    assert Counter(seq is None for _, seq in expected).keys() == {True, False}
