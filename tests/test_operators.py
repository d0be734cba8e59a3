"""Tests that skew-safe operators match their naive single-task equivalents."""

from datetime import date, datetime, timedelta
from itertools import product
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_list,
    count_distinct,
    desc,
    expr,
    md5,
    median,
    stddev_samp,
    struct,
    to_date,
    when,
)

from caderneta.operators import execution, sheets
from caderneta.operators.execution import (
    compute_once,
    map_concurrently,
    materialize_with_size,
    create_local_table,
    ensure_parallelism,
    materialize,
)
from caderneta.operators.lookups import join_lookup
from caderneta.operators.ordering import (
    SLICE_COLUMN,
    with_range_slices,
    number_rows,
    with_preceding_values,
)
from caderneta.operators.statistics import area_under_roc, describe, partition_by_score
from caderneta.operators.versions import (
    join_as_of_day,
    join_as_of_instant,
    forward_fill_quarters,
    latest_versions,
)
from tests.support import assert_same_rows, get_final_plan, collect_sorted_rows

EXTREME_VALUES = [
    -1e300,
    -2.0,
    -1.0,
    -5e-324,
    0.0,
    5e-324,
    1e-9,
    1.0,
    1.0000001,
    1.0002,
    1e300,
]


@pytest.fixture(scope="module")
def events(spark):
    """Skewed events: half share one hot key, with many duplicate timestamps and duplicate or clustered values."""
    rng = Random(1)
    rows = [
        (
            event_id,
            rng.choice(["hot"] * 4 + list("abc") + [f"single {event_id}"]),
            datetime(2024, 3, 8)
            + timedelta(hours=rng.choice([0, 1, 1, 23, 24, 50, rng.randint(0, 900)])),
            rng.choice(
                [None, 0.0, -1.5, 5.49, 1 + rng.random() * 1e-5, rng.gauss(0, 100)]
            ),
        )
        for event_id in range(800)
    ]
    return create_local_table(
        spark, rows, "id bigint, key string, at timestamp_ntz, value double"
    )


def test_range_slices_preserve_value_order(spark):
    values_df = create_local_table(
        spark, zip([None, *EXTREME_VALUES] * 3), "value double"
    )
    slice_ids = [
        slice_id
        for _, slice_id in collect_sorted_rows(
            with_range_slices(values_df, ["value"]).distinct()
        )
    ]
    assert (
        len(slice_ids) == len(EXTREME_VALUES) + 1
        and slice_ids == sorted(slice_ids)
        and len(set(slice_ids)) > 1
    )


def test_range_slices_stay_balanced_for_clustered_values(spark):
    clustered_df = spark.range(8000).selectExpr(
        "if(id = 0, 0, 1 - id * 1e-12) AS value"
    )
    assert (
        with_range_slices(clustered_df, ["value"])
        .groupBy(SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2000
    )


def test_describe_matches_built_in_aggregates(events, either_size):
    expected = events.groupBy("key").agg(
        F.count("*").alias("row_count"),
        F.count("value").alias("value_count"),
        avg("value").alias("mean"),
        median("value").alias("median"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        stddev_samp("value").alias("std"),
        count_distinct("at").alias("distinct_count"),
    )
    assert_same_rows(describe(events, ["key"], "value", distinct="at"), expected)


def test_stddev_of_constant_values_is_exactly_zero(spark, either_size):
    assert (
        describe(spark.range(7).selectExpr("0.1D AS value"), [], "value").first()["std"]
        == 0.0
    )


def test_area_under_roc_matches_pairwise_computation(events):
    scores_df = events.filter("key = 'hot' AND value IS NOT NULL").selectExpr(
        "value AS score", "int(id % 3 = 0) AS bads", "1 - bads AS goods"
    )
    bad_scores, good_scores = (
        [row.score for row in scores_df.filter(f"bads = {flag}").collect()]
        for flag in (1, 0)
    )
    u_statistic = sum(
        (b > g) + (b == g) / 2 for b, g in product(bad_scores, good_scores)
    )
    scores_df = partition_by_score(scores_df)
    assert area_under_roc(scores_df, []).first().auc == pytest.approx(
        u_statistic / (len(bad_scores) * len(good_scores))
    )
    assert area_under_roc(scores_df.filter("bads = 1"), []).first().auc is None


@pytest.mark.parametrize("count", [1, 8])
def test_preceding_values_span_hour_and_day_boundaries(events, count):
    window = Window.partitionBy("key").orderBy("at", "id").rowsBetween(-count, -1)
    expected = events.withColumn("before", collect_list("id").over(window))
    assert_same_rows(
        with_preceding_values(events, ["key"], "at", "id", col("id"), count, "before"),
        expected,
    )


def test_rows_are_numbered_across_partitions(spark):
    unsorted_df = spark.range(300_000).selectExpr(
        "id * 7919 % 300000 AS value", "sha1(string(id)) AS padding"
    )
    numbered_df = number_rows(unsorted_df, [desc("value")])
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_rows(
        numbered_df.selectExpr("row_no + value", "row_total").distinct()
    ) == [(300_000, 300_000)]


def test_join_as_of_instant_matches_naive_join(events):
    facts = events.filter("id % 4 > 0")
    versions = events.filter("id % 4 = 0").selectExpr(
        "key", "at AS since", "id AS edition"
    )
    value = struct("since", "edition")
    expected = (
        facts.join(versions, "key", "left")
        .groupBy(*facts.columns)
        .agg(F.max(when(col("since") <= col("at"), value)).alias("known"))
    )
    assert_same_rows(
        join_as_of_instant(facts, "at", versions, "since", "key", value, "known"),
        expected,
    )


def test_join_as_of_day_matches_naive_join_and_uses_salting(events):
    facts = events.filter("id % 4 > 0")
    versions = events.filter("id % 4 = 0").selectExpr(
        "key", "date(at) AS since", "id AS edition"
    )
    value = struct("since", "edition")
    day = to_date("at")
    versions_by_fact = facts.join(versions, "key", "left").groupBy(*facts.columns)
    expected = versions_by_fact.agg(
        F.max(when(col("since") <= day, value)).alias("known")
    )
    actual = join_as_of_day(
        facts, "id", day, versions, col("since"), "key", {"known": value}
    ).select(expected.columns)
    assert_same_rows(actual, expected)
    assert any(
        "Join" in line and "_salt" in line
        for line in get_final_plan(actual).splitlines()
    )


def test_latest_version_is_kept_even_with_null_values(spark):
    versions = create_local_table(
        spark,
        [(1, 1, "paid"), (1, 2, None), (1, 2, None)],
        "id int, version int, note string",
    )
    assert collect_sorted_rows(latest_versions(versions, "id", "version")) == [
        (1, 2, None)
    ]


def test_header_is_joined_to_every_block_of_long_sheet(table, either_size):
    row_indices = [
        0,
        1,
        2,
        sheets.ROWS_PER_BLOCK,
        5 * sheets.ROWS_PER_BLOCK + 1,
        2**31 - 1,
    ]
    sheet_df = table(
        "fuel_sheet_rows",
        [("long", idx, ["head" if idx in (1, 2) else "x"]) for idx in row_indices],
    )
    data_df = sheets.Sheets(
        sheet_df,
        materialize_with_size(
            sheets.find_headers(sheet_df, array_contains("cells", "head"))
        ),
    ).below_header()
    assert collect_sorted_rows(data_df, "row_idx", "header_row") == [
        (idx, 1) for idx in row_indices[2:]
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join(spark, events, either_size, how):
    labels = create_local_table(
        spark,
        [("hot", 1), ("a", None), ("absent", 3), (None, 4)],
        "key string, label int",
    )
    joined = join_lookup(
        events, materialize_with_size(labels), ["key"], col("id") % 5, how
    )
    assert_same_rows(joined, events.join(labels, "key", how))
    assert ("_salt" in get_final_plan(joined)) == (either_size == "large")


@pytest.mark.parametrize(
    "shape",
    ["{}", "array(named_struct('inner', array({}, NULL)), NULL)", "map(1, binary({}))"],
)
def test_size_estimate_uses_uncompressed_size(spark, shape):
    megabyte_col = expr(shape.format(f"repeat('x', {2**20})")).alias("a.b")
    assert materialize_with_size(spark.range(0).select(megabyte_col)).is_small
    assert materialize_with_size(spark.range(2).select(megabyte_col)).is_small
    assert not materialize_with_size(
        spark.range(execution.SMALL_BYTES // 2**20).select(megabyte_col)
    ).is_small


def test_expensive_column_is_computed_once_and_other_filters_are_pushed_down(events):
    hashed_df = compute_once(materialize(events), {"digest": md5("key")})
    plan = get_final_plan(hashed_df.filter("digest > '1' AND digest < 'e' AND id > 7"))
    assert plan.count("md5(") == 1 and "GreaterThan(id,7)" in plan


def test_quarters_are_forward_filled_until_next_change_or_end_date(spark):
    changes = [
        (1, date(2024, 1, 1), "a"),
        (1, date(2024, 7, 1), None),
        (2, date(2025, 1, 1), "too late"),
    ]
    changes_df = create_local_table(
        spark, changes, "id int, quarter_start date, note string"
    )
    filled_df = forward_fill_quarters(changes_df, "id", date(2024, 11, 15))
    assert collect_sorted_rows(filled_df, "month(quarter_start)", "note") == [
        (1, "a"),
        (4, "a"),
        (7, None),
        (10, None),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_ensure_parallelism_repartitions_only_underpartitioned_inputs(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert ensure_parallelism(partitioned_df) is partitioned_df
    assert (
        ensure_parallelism(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )


def test_map_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        map_concurrently(lambda divisor: 1 / divisor, [1, 0])
