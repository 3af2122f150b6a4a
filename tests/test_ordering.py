"""Range-partitioned ordering matches a single window over each group, even when groups span many tasks."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from doorstep.operators.keys import extend_key_map, key_maps
from doorstep.operators.ordering import (
    exact_medians,
    number_rows,
    with_preceding_aggregates,
)
from tests.compare import collect_sorted_tuples
from tests.tables import make_df

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def make_skewed_rows() -> list[tuple]:
    """Return (group, position, value) rows skewed toward one group, with long runs of null values."""
    rng = random.Random(1)
    groups = rng.choices(["hot", "a", "b", "z", None], [30, 1, 1, 2, 6], k=900)
    return [
        (group, position, rng.randrange(9) if rng.random() < 0.01 else None)
        for position, group in enumerate(groups)
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_are_contiguous_regardless_of_partitioning(spark, partitions):
    ids = [f"{i * 7919 % 1000}é" for i in range(500)]
    df = make_df(spark, [(value,) for value in ids], "id string").repartition(
        partitions
    )
    assert collect_sorted_tuples(number_rows(df, ["id"], "key")) == [
        (value, key) for key, value in enumerate(sorted(ids), 1)
    ]


def test_surrogate_keys_start_at_one_for_each_entity(spark):
    pairs = [(f"{i:03}", "only") for i in range(200)] + [("", None)]
    key_maps_df = key_maps(
        make_df(spark, pairs, "a string, b string"),
        {"many": "a", "few": "b", "same": "a"},
    )
    expected_keys = [(f"{i:03}", i + 1) for i in range(200)]
    assert collect_sorted_tuples(key_maps_df) == [
        ("few", "only", 1),
        *((entity, *row) for entity in ("many", "same") for row in expected_keys),
    ]


def test_extend_key_map_is_idempotent(spark):
    existing_df = make_df(spark, [("gone", 9), ("m", 2)], "id string, key bigint")
    ids_df = make_df(
        spark, [("z",), ("m",), ("a",), ("a",), ("",), (None,)], "id string"
    )
    extended_df = extend_key_map(existing_df, ids_df, "id", "key")
    assert collect_sorted_tuples(extended_df) == [
        ("a", 10, True),
        ("gone", 9, False),
        ("m", 2, False),
        ("z", 11, True),
    ]
    assert collect_sorted_tuples(
        extend_key_map(extended_df, ids_df, "id", "key").drop("is_new")
    ) == collect_sorted_tuples(extended_df.drop("is_new"))


def test_running_totals_and_last_values_carry_across_partitions(spark):
    rows, expected, state = make_skewed_rows(), [], {}
    for group, position, value in rows:
        count, last_value = state.get(group, (0, None))
        expected.append((position, count, last_value))
        state[group] = (count + 1, last_value if value is None else value)
    df = make_df(spark, rows, "grp string, place int, value int")
    result_df = with_preceding_aggregates(
        df, ["grp"], ["place"], sums={"count": F.lit(1)}, lasts={"last": F.col("value")}
    )
    assert collect_sorted_tuples(result_df.select("place", "count", "last")) == expected


def test_medians_are_exact_for_odd_even_and_tied_groups(spark):
    rows = [
        (group or "none", float(position // 3))
        for group, position, _ in make_skewed_rows()
    ]
    rows += [
        ("two", 1.0),
        ("two", 4.0),
        ("two", None),
        ("same", 2.0),
        ("same", 2.0),
        ("one", 5.0),
    ]
    values_by_group = defaultdict(list)
    for group, value in rows:
        if value is not None:
            values_by_group[group].append(value)
    result_df = exact_medians(
        make_df(spark, rows, "grp string, value double"), ["grp"], "value"
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (group, len(values), statistics.median(values))
        for group, values in values_by_group.items()
    )
