"""Compare the operators' large-data code paths against brute-force reference implementations."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.operators import cooccurrence, joins, matching, ridge
from marketlake.operators.components import connected_components
from marketlake.operators.dedupe import first_per_key, flag_duplicates, last_per_key
from marketlake.operators.keys import with_new_ids
from marketlake.operators.kmeans import refine_clusters
from marketlake.operators.medians import exact_median
from marketlake.operators.ordered import SplitWindow, as_of_join
from marketlake.operators.smoothing import apply_exponential_smoothing
from tests.builders import day, make_df
from tests.compare import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("spark")


def largest_task_share(df) -> float:
    sizes = Counter(
        task for *_, task in collect_rows(df.withColumn("task", F.spark_partition_id()))
    )
    return max(sizes.values()) / sum(sizes.values())


@pytest.fixture
def skewed():
    keys = ["hot"] * 900 + [None] * 40 + [f"cold{n}" for n in range(60)]
    return make_df("row_no bigint, key string", enumerate(keys))


@pytest.fixture
def lookup():
    return make_df("key string, value int", [("hot", 1), ("cold7", 2), ("unused", 3)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(at_scale, skewed, lookup, how):
    salted_df = joins.lookup_join(skewed, lookup, ["key"], "row_no", how)
    assert_same_rows(
        collect_rows(salted_df), collect_rows(skewed.join(lookup, "key", how))
    )


def test_salted_join_reduces_partition_skew(at_scale, skewed, lookup):
    assert largest_task_share(skewed.join(lookup, "key", "left")) >= 0.9
    assert (
        largest_task_share(joins.lookup_join(skewed, lookup, ["key"], "row_no", "left"))
        < 0.5
    )


def test_only_small_data_is_broadcast(spark):
    assert joins.fits_broadcast(spark.range(1_000))
    assert not joins.fits_broadcast(spark.range(1_000_000_000))


def test_tiled_join_matches_plain_join_and_avoids_output_skew(at_scale):
    left_df = make_df(
        "a int, key string", enumerate(["hot"] * 30 + ["cold", "left", None])
    )
    right_df = make_df(
        "b int, key string", enumerate(["hot"] * 21 + ["cold"] * 2 + [None])
    )
    tiled_df = joins.tiled_join(left_df, right_df, "key", "a", "b")
    assert_same_rows(
        collect_rows(tiled_df), collect_rows(left_df.join(right_df, "key"))
    )
    assert largest_task_share(tiled_df) < 0.5


def test_interval_join_includes_start_and_excludes_end():
    boundaries = [0, 1, 4, 70, 71]
    intervals = [
        ("k", day(start), day(end)) for start, end in itertools.pairwise(boundaries)
    ]
    joined_df = joins.interval_join(
        make_df("key string, day date", [("k", day(n)) for n in range(-2, 75)]),
        make_df("key string, start date, end date", [*intervals, ("k", None, day(0))]),
        *("key", "day", "start", "end"),
    )
    expected = [
        ("k", day(n), day(start), day(end))
        for start, end in itertools.pairwise(boundaries)
        for n in range(start, end)
    ]
    assert_same_rows(collect_rows(joined_df), expected)


def test_interval_join_distributes_single_key_and_day_across_all_partitions(at_scale):
    joined_df = joins.interval_join(
        make_df(
            "key string, day date, id int", [("k", day(1), n) for n in range(4_000)]
        ),
        make_df("key string, start date, end date", [("k", day(0), day(2))]),
        *("key", "day", "start", "end"),
    )
    sizes = [
        n for _, n in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(sizes) == 4_000
    assert len(sizes) == 4 and max(sizes) < 1_500


def test_first_and_last_per_key_preserve_nulls_in_selected_row():
    df = make_df(
        "key string, stamp int, id int, note string",
        [
            ("k", None, 3, None),
            ("k", 5, 1, "middle"),
            ("k", 5, 2, None),
            (None, 1, 4, "alone"),
        ],
    )
    null_key_row = (None, 1, 4, "alone")
    first_df = first_per_key(df, ["key"], ["stamp", "id"])
    last_df = last_per_key(df, ["key"], ["stamp", "id"])
    assert_same_rows(collect_rows(first_df), [("k", None, 3, None), null_key_row])
    assert_same_rows(collect_rows(last_df), [("k", 5, 2, None), null_key_row])


def test_null_keys_are_not_flagged_as_duplicates(at_scale, skewed):
    duplicates_df = flag_duplicates(skewed, ["key"], "row_no", "is_repeat").filter(
        "is_repeat"
    )
    assert sorted(collect_rows(duplicates_df.select("row_no"))) == [
        (n,) for n in range(1, 900)
    ]


def test_new_ids_increase_monotonically_across_partitions(at_scale, skewed):
    numbered_df = with_new_ids(skewed.repartition(5), "id", ["row_no"], above=2**40)
    ids = [new_id for _, _, new_id in sorted(collect_rows(numbered_df))]
    assert ids[0] == 2**40 + 1
    assert ids == sorted(set(ids))
    assert largest_task_share(numbered_df) < 0.5


def test_running_sums_carry_across_chunks(at_scale, skewed):
    window = SplitWindow("key", ["row_no"])
    totals_df = window.sum_before(
        window.split(skewed.dropna()), F.col("row_no"), "total"
    )
    expected = [(n, n * (n - 1) // 2) for n in range(900)] + [
        (n, 0) for n in range(940, 1000)
    ]
    assert_same_rows(collect_rows(totals_df.select("row_no", "total")), expected)
    assert largest_task_share(totals_df) < 0.5


def test_as_of_join_matches_brute_force(at_scale):
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["a", "b"]
    versions = [(rng.choice(keys), rng.randrange(5, 30), n) for n in range(25)]
    versions.append(("a", None, 99))
    rows = [
        (n, rng.choice([*keys, "unknown", None]), rng.randrange(35)) for n in range(300)
    ]

    def get_version_as_of(key, time):
        candidates = [
            (s or -1, n) for k, s, n in versions if k == key and (s or -1) <= time
        ]
        return max(candidates)[1] if candidates else None

    joined_df = as_of_join(
        make_df("row_no int, key string, time int", rows),
        make_df("key string, since int, version int", versions),
        "key",
        at=F.col("time"),
        since="since",
        spread_by="row_no",
    )
    assert_same_rows(
        collect_rows(joined_df), [(*row, get_version_as_of(*row[1:])) for row in rows]
    )


def sequential_greedy_match(pairs):
    matches = []
    for position, (code, name) in enumerate(pairs):
        if all(code != c and name != n for _, c, n in matches):
            matches.append((position, code, name))
    return matches


def assert_greedy_matching(pairs):
    candidates_df = make_df(
        "turn int, code int, name int", [(n, *p) for n, p in enumerate(pairs)]
    )
    matched_df = matching.greedy_match(candidates_df, ["code"], ["name"], ["turn"])
    assert_same_rows(collect_rows(matched_df), sequential_greedy_match(pairs))


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 4)), max_size=12))
def test_greedy_match_equals_sequential_reference(pairs):
    with patch.object(matching, "ROWS_IN_TURN", 2):
        assert_greedy_matching(pairs)


def test_greedy_match_accepts_alternate_rows_in_long_conflict_chain():
    assert_greedy_matching([((n + 1) // 2, n // 2) for n in range(2_500)])


def test_exact_median_of_small_tied_and_large_groups():
    rng = random.Random(4)
    groups = {
        None: [3.0],
        "even": [1.0, 2.0, 10.0, 20.0],
        "tied": [0.0] * 5_000 + [1.0] * 5_000,
        "large": [rng.lognormvariate(0, 2) for _ in range(120_000)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians_df = exact_median(
        make_df("key string, x double", rows).repartition(5), ["key"], "x"
    )
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert_same_rows(collect_rows(medians_df), expected)


def test_connected_components_of_long_chain_star_and_pair():
    chain, star = range(100), range(1_000, 1_050)
    edges = [
        *itertools.pairwise(chain),
        *((star[0], n) for n in star),
        (-1, -2),
        (-2, -1),
        (7, 7),
    ]
    members = defaultdict(set)
    for node, component in collect_rows(
        connected_components(make_df("a long, b long", edges))
    ):
        members[component].add(node)
    assert sorted(members.values(), key=min) == [{-1, -2}, set(chain), set(star)]


@pytest.fixture
def baskets():
    rng = random.Random(5)
    items = [f"i{n:02}" for n in range(70)]
    hub_baskets = [["hub", *rng.sample(items, rng.randrange(3))] for _ in range(60)]
    return [*hub_baskets, items, ["x", "y"], ["y", "x", "x"], ["y", "z"], ["alone"]]


def create_baskets_df(baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return cooccurrence.distinct_baskets(
        make_df("no long, name string", rows), "no", "name"
    )


def count_pairs(baskets) -> Counter:
    return Counter(
        p for basket in baskets for p in itertools.combinations(sorted(set(basket)), 2)
    )


def test_pair_overlaps_match_brute_force(at_scale, baskets):
    expected = [
        (a, b, n, n / sum(a in basket or b in basket for basket in baskets))
        for (a, b), n in count_pairs(baskets).items()
    ]
    assert_same_rows(
        collect_rows(cooccurrence.pair_overlaps(create_baskets_df(baskets))), expected
    )


def test_centrality_matches_closed_form_pagerank(at_scale, baskets):
    pair_counts = count_pairs(baskets)
    items = sorted({item for pair in pair_counts for item in pair})
    weights = np.array(
        [[pair_counts[min(a, b), max(a, b)] for a in items] for b in items], dtype=float
    )
    system = np.eye(len(items)) - 0.85 * weights / weights.sum(axis=0)
    expected = np.linalg.solve(system, np.full(len(items), 0.15 / len(items)))

    ranks_df = cooccurrence.centrality(create_baskets_df(baskets))
    names, degrees, scores = zip(*sorted(collect_rows(ranks_df)))
    assert list(names) == items
    assert list(degrees) == list((weights > 0).sum(axis=0))
    assert scores == pytest.approx(expected, rel=1e-3)


def make_ridge_problem(n_features: int):
    """Return sparse feature matrix entries and the expected rows from the closed-form solution."""
    rng = np.random.default_rng(6)
    shape = (10 * n_features, n_features)
    x = rng.normal(size=shape) * (rng.random(shape) < 1.8 / n_features)
    targets = [rng.normal(size=1 + row % 3) for row in range(len(x))]
    entries_df = make_df(
        "row_id long, feature string, value double, n_examples long, summed_target double",
        [
            (r, f"f{c}", x[r, c], len(targets[r]), targets[r].sum())
            for r, c in zip(*x.nonzero())
        ],
    )
    examples = np.repeat(x, [len(target) for target in targets], axis=0)
    gram = examples.T @ examples + np.eye(n_features)
    coefficients = np.linalg.solve(gram, examples.T @ np.concatenate(targets))
    counts = (examples != 0).sum(axis=0)
    return entries_df, [
        (f"f{c}", int(counts[c]), float(coefficients[c])) for c in range(n_features)
    ]


@pytest.mark.parametrize("n_features", [3, 600])
def test_ridge_matches_closed_form_solution(n_features):
    entries_df, expected = make_ridge_problem(n_features)
    assert_same_rows(collect_rows(ridge.ridge_coefficients(entries_df)), expected)


def test_ridge_returns_no_coefficients_for_empty_input():
    assert ridge.ridge_coefficients(
        make_ridge_problem(3)[0].filter("row_id < 0")
    ).isEmpty()


def test_ridge_and_kmeans_raise_on_non_convergence(monkeypatch):
    monkeypatch.setattr(ridge, "MAX_STEPS", 2)
    monkeypatch.setattr("marketlake.operators.kmeans.MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="2 steps"):
        ridge.ridge_coefficients(make_ridge_problem(3)[0])
    with pytest.raises(ArithmeticError, match="1 passes"):
        refine_clusters(
            make_df("x double", [(0.0,), (9.0,)]), [F.col("x")], F.lit(0), k=2
        )


def test_kmeans_populates_initially_empty_clusters():
    points = [(float(centre + n),) for centre in (0, 100, 1_000) for n in range(5)]
    df = make_df("x double", points)
    cluster_col = refine_clusters(df, [F.col("x")], start=F.lit(0), k=3)
    ranges_df = (
        df.groupBy(cluster_col.alias("no")).agg(F.min("x"), F.max("x")).drop("no")
    )
    assert sorted(collect_rows(ranges_df)) == [(0, 4), (100, 104), (1_000, 1_004)]


def test_smoothing_preserves_state_across_arrow_batches(spark):
    series = {"a": [4.0], "b": [8.0, 0.0, 0.0, 0.0, 0.0, 16.0, 0.0], "c": [2.0, 4.0]}
    rows = [(key, n, x) for key, values in series.items() for n, x in enumerate(values)]
    expected = [
        (key, n, mean)
        for key, values in series.items()
        for n, mean in enumerate(
            itertools.accumulate(values, lambda acc, x: acc + (x - acc) / 4)
        )
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        df = make_df("key string, n int, x double", reversed(rows))
        assert_same_rows(
            collect_rows(apply_exponential_smoothing(df, "key", "n", {"x": 0.25})),
            expected,
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
