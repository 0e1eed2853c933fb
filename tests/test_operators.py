"""Test the generic operators against brute force, lowering size thresholds to cover every code path."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, combinations, permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from spinledger.operators import (
    cliques,
    graphs,
    joins,
    minhash,
    neighbours,
    ordered,
    overlaps,
)
from spinledger.operators.quantiles import values_at_ranks
from spinledger.plans import habits, sequences
from spinledger.session import setting
from tests.builders import timestamp_at, columns, collect_sorted_rows


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and automatic broadcast joins so small shuffles use several tasks."""
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


@pytest.fixture
def events(spark):
    rng = Random(0)
    return columns(
        spark,
        key=[rng.choice("aaab") for _ in range(400)],
        time=[timestamp_at(rng.randrange(-300, 300) * 10) for _ in range(400)],
        id=range(400),
        value=[rng.choice([None, *range(-5, 50)]) for _ in range(400)],
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, many_tasks, how):
    skewed_df = spark.range(200_000).selectExpr(
        "id", "array(0, NULL, id)[int(id % 3)] AS k"
    )
    lookup_df = spark.createDataFrame(
        list(zip([0, 0, 2, 5, None], "abcde")), "k int, label string"
    )
    for hot_keys in (None, joins.HotKeys.of(skewed_df, ["k"], "id")):
        salted_df = joins.skew_join(skewed_df, lookup_df, ["k"], how, hot_keys)
        checksum_exprs = F.count("*"), bit_xor(xxhash64(*salted_df.columns))
        assert (
            salted_df.agg(*checksum_exprs).first()
            == skewed_df.join(lookup_df, "k", how).agg(*checksum_exprs).first()
        )


def test_skew_join_spreads_hot_key_across_partitions(spark, many_tasks):
    skewed_df = spark.range(900_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS k"
    )
    with setting(spark, "spark.sql.shuffle.partitions", "16"):
        hot_keys = joins.HotKeys.of(skewed_df, ["k"], "id")
        joined_df = joins.skew_join(
            skewed_df, skewed_df.groupBy("k").count(), ["k"], hot=hot_keys
        )
        partition_counts = collect_sorted_rows(
            joined_df.groupBy(spark_partition_id()).agg(F.count("count"))
        )
    assert max(count for _, count in partition_counts) < 900_000 / 6


def test_running_aggregates_match_window_functions(events):
    value = col("value")
    window = Window.partitionBy("key").orderBy("time", "id")
    actual_df = ordered.with_running(
        events,
        ["key"],
        ["time", "id"],
        total=ordered.running_sum(value),
        highest=ordered.running_max(value, ordered.PRECEDING_ROWS),
        lowest=ordered.running_min(value, ordered.FOLLOWING_ROWS),
    )
    expected_columns = {
        "total": zeroifnull(
            F.sum(value).over(window.rowsBetween(*ordered.UP_TO_CURRENT_ROW))
        ),
        "highest": F.max(value).over(window.rowsBetween(*ordered.PRECEDING_ROWS)),
        "lowest": F.min(value).over(window.rowsBetween(*ordered.FOLLOWING_ROWS)),
    }
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        events.withColumns(expected_columns)
    )


def test_next_row_is_found_across_block_boundaries(events):
    max_gap = timedelta(minutes=30)
    rows = collect_sorted_rows(events, "key", "time", "id")
    expected = {
        a[2]: b[2]
        for a, b in zip(rows, rows[1:])
        if a[0] == b[0] and b[1] - a[1] <= max_gap
    }
    actual_df = ordered.with_next_row(events, ["key"], ["time", "id"], max_gap)
    pairs = collect_sorted_rows(actual_df.selectExpr("id", "following.id AS next"))
    assert pairs == [(event_id, expected.get(event_id)) for event_id in range(400)]


def test_single_listener_burst_is_spread_across_partitions(spark, many_tasks):
    plays_df = spark.range(0, 120_000, 1, 4).selectExpr(
        "if(id < 100000, 0, id) AS user_id",
        "timestamp_millis(id * 10) AS played_at",
        "string(id % 7) AS track_id",
    )
    with_next_df = ordered.with_next_row(
        plays_df, ["user_id"], ["played_at"], timedelta(minutes=30)
    )
    partition_counts = collect_sorted_rows(
        with_next_df.groupBy(spark_partition_id()).agg(F.count("following"))
    )
    assert (
        sum(count for _, count in partition_counts) == 99_999
        and max(count for _, count in partition_counts) < 70_000
    )
    (session,) = sequences.sessions(plays_df).filter("plays > 1").collect()
    assert (session.plays, session.tracks, session.last_track_id) == (100_000, 7, "4")


def test_recent_plays_handles_mostly_duplicate_rows(spark, many_tasks):
    string_columns = [
        "track_id",
        "track_name",
        "artists",
        "track_duration",
        "unique_id",
    ]
    plays_df = spark.range(0, 120_000, 1, 4).selectExpr(
        "0 AS user_id",
        "timestamp_seconds(if(id % 1000 = 0, id, 500000)) AS played_at",
        "timestamp_seconds(0) AS upload_timestamp",
        *[f"string(if(id % 1000 = 0, id, -1)) AS {name}" for name in string_columns],
    )
    actual = collect_sorted_rows(habits.recent_plays(plays_df, 3), "place", "track_id")
    assert actual == [(1, "-1"), (2, "119000"), (3, "118000")]


def test_global_rank_continues_across_range_partitions(events, many_tasks):
    filled_df = events.fillna(0)
    ranked_df = ordered.with_global_rank(filled_df, ["value", "id"], so_far="value")
    values, ids = zip(*collect_sorted_rows(filled_df, "value", "id"))
    expected = zip(range(1, 401), ids, accumulate(values))
    assert collect_sorted_rows(ranked_df, "rank", "id", "so_far") == list(expected)


def test_order_statistics_are_exact(spark):
    rng = Random(0)
    groups = {
        "narrow": [120 + rng.random() / 1000 for _ in range(501)],
        "wide": [
            rng.randint(-1, 1) * 10.0 ** rng.randint(-300, 300) for _ in range(500)
        ],
        "single": [7.0],
    }
    pairs = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame([*pairs, ("empty", None)], "key string, value double")
    rank_funcs = {"third": lambda n: ceil(n / 3), "last": lambda n: n}
    actual_df = values_at_ranks(df, ["key"], "value", **rank_funcs)
    expected = [
        (k, sorted(v)[(len(v) - 1) // 3], max(v)) for k, v in sorted(groups.items())
    ]
    assert collect_sorted_rows(actual_df) == expected


def test_connected_components_of_chain_star_and_pair(spark, many_tasks):
    chain = [(f"c{n:03}", f"c{n + 1:03}") for n in range(150)]
    star = [("hub", f"s\0{n}") for n in range(50)]
    edges_df = spark.createDataFrame(
        [*chain, *star, ("", "é"), ("é", ""), ("x", "x")], ["a", "b"]
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(graphs.connected_components(edges_df)):
        nodes_by_component[component].append(node)
    expected = [
        sorted({endpoint for edge in subgraph for endpoint in edge})
        for subgraph in (chain, star)
    ]
    assert sorted(nodes_by_component.values()) == [["", "é"], *expected]


@pytest.mark.parametrize("blocks", [None, 1000])
def test_top_similar_items_are_exact_with_hot_items_and_large_baskets(
    spark, monkeypatch, blocks
):
    for name, size in {
        "ITEMS_PER_TILE": 500,
        "ITEMS_PER_SEGMENT": 50,
        "MAX_TASKS": 4,
    }.items():
        monkeypatch.setattr(overlaps, name, size)
    rng = Random(0)
    items = ["", "～", "🎵", *[f"i{n}" for n in range(120)]]
    baskets = [{"hot", *rng.sample(items, 3)} for _ in range(300)]
    baskets += [set(items), set(items[:90]), set(items[40:])]
    frequency = Counter(item for basket in baskets for item in basket)
    candidates = defaultdict(list)
    for (a, b), shared in Counter(
        p for basket in baskets for p in permutations(basket, 2)
    ).items():
        if shared >= 2:
            candidates[a].append(
                (-shared / (frequency[a] + frequency[b] - shared), b, shared)
            )
    expected = [
        (a, rank, b, shared, -negated_similarity)
        for a in sorted(candidates)
        for rank, (negated_similarity, b, shared) in enumerate(
            sorted(candidates[a])[:4], 1
        )
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items = spark.createDataFrame(basket_items * 2, ["n", "item"])
    actual_df = overlaps.top_similar_items(basket_items, ["n"], 4, 2, blocks)
    assert (
        collect_sorted_rows(
            actual_df, "item", "rank", "partner", "shared", "similarity"
        )
        == expected
    )


def test_tile_lists_use_integer_ids_and_ties_break_by_item_name(spark, monkeypatch):
    captured_results = []
    original_lists_for_tiles = overlaps.lists_for_tiles

    def spy_lists_for_tiles(*args):
        captured_results.append(original_lists_for_tiles(*args))
        return captured_results[0]

    monkeypatch.setattr(overlaps, "lists_for_tiles", spy_lists_for_tiles)
    # Every item has Jaccard similarity 0.5 with "x": 2/4 for rare items, 3/6 for common items.
    rare, common = "acegi", "bdfhj"
    baskets = [f"x{rare}{common}"] * 2 + [f"x{common}", "x", common, common]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual_df = overlaps.top_similar_items(
        spark.createDataFrame(basket_items, ["n", "item"]), ["n"], 3, 2
    )
    top_matches = collect_sorted_rows(
        actual_df.filter("item = 'x'"), "rank", "partner", "shared", "similarity"
    )
    assert top_matches == [(1, "a", 2, 0.5), (2, "b", 3, 0.5), (3, "c", 2, 0.5)]
    dtypes = dict(captured_results[0][0].dtypes)
    assert dtypes["own"] == dtypes["partners"] == "array<int>"


def test_tile_list_row_count_does_not_exceed_basket_item_count(spark):
    basket_items_df = spark.range(3000).selectExpr(
        "id div 60 AS n", "string(id) AS item", "2L AS baskets", "60L AS length"
    )
    tile_lists_df, _ = overlaps.lists_for_tiles(basket_items_df, ["n"], blocks=1000)
    assert tile_lists_df.count() <= 3000


def test_neighbour_counts_are_exact_without_expanding_large_groups_into_pairs(
    spark, monkeypatch
):
    rng = Random(0)
    captured_dfs = []
    original_touching_circles = cliques.touching_circles

    def spy_touching_circles(memberships_df):
        captured_dfs.append(original_touching_circles(memberships_df))
        return captured_dfs[0]

    monkeypatch.setattr(cliques, "CIRCLES_PER_PART", 2)
    monkeypatch.setattr(cliques, "touching_circles", spy_touching_circles)
    groups = [
        set(range(5000)),
        set(range(2500, 7500)),
        set(range(7490, 7520)),
        {9000},
        set(),
    ]
    groups += [{n, rng.randrange(8000)} for n in range(8000)]
    neighbour_masks = defaultdict(int)
    for group in groups:
        mask = sum(1 << member for member in group)
        for member in group:
            neighbour_masks[member] |= mask
    groups_df = columns(spark, members=list({tuple(sorted(group)) for group in groups}))
    expected = sorted(
        (member, mask.bit_count() - 1) for member, mask in neighbour_masks.items()
    )
    assert collect_sorted_rows(cliques.neighbour_counts(groups_df)) == expected
    assert captured_dfs[0].count() < 25


def test_minhash_has_no_false_positives_and_bucket_splitting_preserves_results(
    spark, monkeypatch
):
    rng = Random(0)
    sets = [{0, 1, 2, *rng.sample(range(10, 3000), 8)} for _ in range(200)]
    sets += [set(rng.sample(range(20), 13)) for _ in range(40)]
    sets += [set(range(50, 62))] * 20 + [set(range(50, 74)), {1, 2}, {1, 2}]
    expected = {
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= 10 and len(x & y) / len(x | y) >= 0.5
    }
    memberships = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    memberships = spark.createDataFrame(memberships * 2, ["owner", "element"])

    monkeypatch.setattr(minhash, "CROWDED", len(sets))
    actual = collect_sorted_rows(minhash.find_similar_sets(memberships, 0.5, 10))
    assert set(actual) <= expected and len(set(actual)) == len(actual) >= 0.9 * len(
        expected
    )
    monkeypatch.setattr(minhash, "CROWDED", 1)
    assert (
        collect_sorted_rows(minhash.find_similar_sets(memberships, 0.5, 10)) == actual
    )


def collect_nearest_neighbours(spark, points):
    points_df = columns(
        spark, id=list(map(str, range(len(points)))), point=points.tolist()
    )
    neighbours_df = neighbours.nearest_neighbours(points_df, 5)
    return collect_sorted_rows(
        neighbours_df.selectExpr("int(id)", "rank", "int(neighbour)", "distance")
    )


def test_approximate_nearest_neighbours_have_high_recall(spark):
    uniform_points = np.random.default_rng(0).random((12_000, 7))
    points = np.vstack(
        [uniform_points, np.full((6000, 7), 0.5), np.zeros((1, 7)), np.ones((1, 7))]
    )
    ids, _, neighbour_ids, distances = (
        np.reshape(c, (-1, 5)) for c in zip(*collect_nearest_neighbours(spark, points))
    )
    assert (ids.T == np.arange(len(points))).all()
    assert all(len({point_id, *row}) == 6 for point_id, row in enumerate(neighbour_ids))
    np.testing.assert_allclose(
        distances, np.linalg.norm(points[ids] - points[neighbour_ids], axis=2)
    )
    assert (np.diff(distances) >= 0).all() and not distances[12_000:18_000].any()
    fifth_nearest_distances = [
        np.sort(np.linalg.norm(points - point, axis=1))[5] for point in points[:1000]
    ]
    assert (distances[:1000].T <= np.add(fifth_nearest_distances, 1e-9)).mean() >= 0.93


def test_nearest_neighbours_are_independent_of_batch_size_and_partitioning(
    spark, many_tasks, monkeypatch
):
    points = np.random.default_rng(1).random((3000, 7))
    baseline = collect_nearest_neighbours(spark, points)
    monkeypatch.setattr(neighbours, "RUNS_PER_STRETCH", 1)
    with (
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "100"),
        setting(spark, "spark.sql.shuffle.partitions", "11"),
    ):
        assert collect_nearest_neighbours(spark, points) == baseline


@pytest.mark.parametrize("size", [1, 3])
def test_nearest_neighbours_returns_all_pairs_for_small_inputs(spark, size):
    actual = collect_nearest_neighbours(spark, np.eye(7)[:size])
    assert [(a, b) for a, _, b, _ in actual] == list(permutations(range(size), 2))
