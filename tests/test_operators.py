"""Test relational operators against pandas, using data with a hot key, null keys and ties."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import sha1, spark_partition_id

from riskloom.operators.actions import collect_summary, run_concurrently, memoize_action
from riskloom.operators.frames import create_local_dataframe, with_column_evaluated_once
from riskloom.operators.group_statistics import (
    STATISTICS,
    AggregationSpec,
    group_statistics,
)
from riskloom.operators.lookup import BROADCAST_SETTING, Lookup
from riskloom.operators.quantiles import exact_quantiles, explode_numeric_values
from riskloom.operators.running import row_numbers, running_totals
from riskloom.operators.sampling import seeded_sample
from tests.conftest import settings
from tests.helpers import assert_same_rows, collect_records

HOT_KEY = 7


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    keys = [HOT_KEY] * 400 + [None] * 90 + rng.integers(10, 60, 500).tolist() + [99]
    return [
        {
            "id": row_id,
            "key": key,
            "amount": (
                None
                if key == 11 or rng.random() < 0.2
                else float(rng.integers(-20, 60)) / 10
            ),
            "label": [None, "a", "A", "b"][rng.integers(4)],
        }
        for row_id, key in enumerate(keys)
    ]


@pytest.fixture
def table(spark, rows):
    df = create_local_dataframe(
        spark,
        [row.values() for row in rows],
        "id bigint, key bigint, amount double, label string",
    )
    return df.repartition(5)


def group_by_key(rows):
    return {
        key: [row for row in rows if row["key"] == key]
        for key in {row["key"] for row in rows}
    }


def test_running_totals_continue_across_partitions(table, rows, either_path):
    expected = []
    for key, group_rows in group_by_key(rows).items():
        ids = sorted((row["id"] for row in group_rows), reverse=True)
        for row_id, running_total, next_id in zip(
            ids, np.cumsum(ids).tolist(), [*ids[1:], None]
        ):
            expected.append(
                {
                    "key": key,
                    "id": row_id,
                    "id_running": running_total,
                    "id_total": sum(ids),
                    "id_next": next_id,
                }
            )
    actual = running_totals(
        table.select("key", "id"), ["key"], ["-id"], ["id"], with_next=True
    )
    assert_same_rows(collect_records(actual), expected)


def test_row_numbers_distributes_single_group_across_partitions(table, as_if_large):
    ranked = (
        row_numbers(table, [], ["id"])
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert (ranked.row_number == ranked.id + 1).all()
    assert ranked.task.nunique() > 2


def test_row_numbers_handles_empty_input(table):
    assert row_numbers(table.where("id < 0"), ["key"], ["id"]).count() == 0


@pytest.mark.parametrize("nulls_take_median", [False, True])
@pytest.mark.parametrize("offset", [0, 10_000], ids=["spread out", "all in one band"])
def test_exact_quantiles_interpolate_like_numpy(
    table, rows, either_path, offset, nulls_take_median
):
    levels = {
        "low": Fraction(0),
        "third": Fraction(1, 3),
        "half": Fraction(1, 2),
        "most": Fraction(3, 4),
    }
    levels["high"] = Fraction(1)
    values_df = explode_numeric_values(table, f"array(amount + {offset})", ["key"])
    expected = []
    for key, group_rows in group_by_key(rows).items():
        values = pd.Series([row["amount"] for row in group_rows], dtype=float) + offset
        if values.notna().any():
            values = (
                values.fillna(values.median()) if nulls_take_median else values.dropna()
            )
            expected.append(
                {"key": key}
                | {
                    name: float(np.quantile(values, float(q)))
                    for name, q in levels.items()
                }
            )
    assert_same_rows(
        collect_records(exact_quantiles(values_df, ["key"], levels, nulls_take_median)),
        expected,
    )


def test_group_statistics_match_pandas(table, rows, either_path):
    spec = AggregationSpec(
        measures={"size": "amount", "gain": "amount > 0"},
        flags=["gain"],
        counts={"records": "true", "lower": "label = 'a'"},
        distinct_counts={"labels": "label"},
    )
    expected = []
    for key, group_rows in group_by_key(rows).items():
        group = pd.DataFrame(group_rows).astype({"amount": float})
        row = {
            "key": key,
            "records": len(group),
            "lower": int((group.label == "a").sum()),
            "labels": group.label.nunique(),
        }
        for name, values in {
            "size": group.amount.dropna(),
            "gain": (group.amount > 0).astype(float),
        }.items():
            for statistic, value in values.agg(list(STATISTICS)).items():
                row[f"{name}_{statistic}"] = None if np.isnan(value) else float(value)
        expected.append(row)
    assert_same_rows(collect_records(group_statistics(table, "key", spec)), expected)


def test_stddev_is_zero_for_identical_large_values(spark):
    constant_df = create_local_dataframe(
        spark, [(1, 123456789.1)] * 7, "key int, amount double"
    )
    row = group_statistics(
        constant_df, "key", AggregationSpec({"size": "amount"})
    ).first()
    assert (row.size_mean, row.size_std) == (123456789.1, 0.0)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_is_null_safe_and_preserves_duplicates(
    spark, table, rows, either_path, how
):
    names = {HOT_KEY: "pooled", None: "nobody", 12: "twelve", -1: "unused"}
    lookup = Lookup.of(
        create_local_dataframe(spark, names.items(), "key bigint, name string"), ["key"]
    )
    expected_keys = [
        row["key"]
        for row in rows
        if how == "left" or (row["key"] in names) != (how == "left_anti")
    ]
    expected = [
        {"key": key} | ({"name": names.get(key)} if how in ("left", "inner") else {})
        for key in expected_keys
    ]
    assert_same_rows(collect_records(lookup.join(table.select("key"), how)), expected)


def test_non_broadcast_lookup_spreads_hot_key_across_partitions(
    spark, table, as_if_large
):
    lookup = Lookup.of(
        create_local_dataframe(spark, [(HOT_KEY, "pooled")], "key bigint, name string"),
        ["key"],
    )
    partition_ids = (
        lookup.join(table.select("key"), "inner")
        .select(spark_partition_id())
        .distinct()
    )
    assert not lookup.fits_broadcast
    assert partition_ids.count() > 2


def test_seeded_sample_depends_on_seed_but_not_partitioning(table):
    def sample_ids(df, seed):
        return {row.id for row in seeded_sample(df, "id", 100, seed).collect()}

    assert len(sample_ids(table, 1)) == 100
    assert (
        sample_ids(table, 1)
        == sample_ids(table.repartition(3).sortWithinPartitions("amount"), 1)
        != sample_ids(table, 2)
    )
    assert seeded_sample(table, "id", 10_000).count() == table.count()
    with pytest.raises(ValueError, match="at least 1"):
        seeded_sample(table, "id", 0)


def test_collect_summary_raises_when_max_rows_exceeded(table):
    with pytest.raises(ValueError, match="at most 10 rows"):
        collect_summary(table, "rows", max_rows=10)


def test_expensive_column_is_not_inlined_into_filters(table):
    filtered = with_column_evaluated_once(table, "digest", sha1("label")).where(
        "digest > 'a' AND digest < 'f'"
    )
    assert filtered._jdf.queryExecution().optimizedPlan().toString().count("sha1(") == 1


def test_memoized_action_runs_once(spark):
    calls = []
    memoized = memoize_action(lambda: calls.append(1) or len(calls))
    assert run_concurrently(spark, *[memoized] * 6) == [1] * 6


def test_oversized_lookup_is_not_auto_broadcast(spark):
    lookup_df = spark.range(50).selectExpr(
        "id AS key", "repeat('x', 1000) || id AS payload"
    )
    with settings(spark, {BROADCAST_SETTING: 10_000}):
        joined = Lookup.of(lookup_df, ["key"]).join(
            spark.range(200).selectExpr("id % 100 AS key")
        )
        assert Counter(row.payload is None for row in joined.collect()) == {
            True: 100,
            False: 100,
        }
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
