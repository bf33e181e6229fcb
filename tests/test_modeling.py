"""Test fold assignment, categorical encoding, binning and tree scoring on small datasets."""

import json
import pickle
import tracemalloc
from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskloom.modeling import queries
from riskloom.modeling.binning import DEFAULT_BINS, compute_bin_edges
from riskloom.modeling.dataset import Matrices
from riskloom.modeling.encoding import CategoryCodes
from riskloom.modeling.folds import assign_folds, inner_fold
from riskloom.modeling.forest import TREE_SCHEMA, forest_to_table
from riskloom.modeling.model import Model
from riskloom.operators.frames import create_local_dataframe
from tests.conftest import settings
from tests.helpers import (
    as_nodes,
    make_leaf,
    collect_records,
    split,
    expected_tree_value,
)


@pytest.fixture(scope="module")
def applicants():
    """Generate synthetic applicants with a known signal.

    Risk depends on a numeric feature, an interaction, a category and a missing value. Other features are uninformative.
    """
    rng, num_rows = np.random.default_rng(5), 3_300
    pdf = pd.DataFrame(
        rng.normal(size=(num_rows, 5)),
        columns=["debt", "left", "right", "gap", "noise"],
    )
    pdf["job"] = rng.choice(np.array(["clerk", "pilot", "", None]), num_rows)
    pdf.loc[rng.random(num_rows) < 0.3, "gap"] = np.nan
    signal = (
        1.5 * pdf.debt
        + 2 * ((pdf.left > 0) & (pdf.right > 0))
        + 1.5 * (pdf.job == "pilot")
    )
    pdf["truth"] = signal + 1.5 * pdf.gap.isna() - 4
    labels = rng.random(num_rows) < 1 / (1 + np.exp(-pdf.truth))
    return pdf.assign(
        sk_id_curr=range(num_rows),
        target=labels.astype("int32"),
        blank=np.nan,
        constant=1.0,
    )


def make_matrices(spark, applicants):
    df = spark.createDataFrame(applicants.drop(columns="truth")).replace(
        float("nan"), None
    )
    return Matrices(
        df.where("sk_id_curr < 3000"), df.where("sk_id_curr >= 3000").drop("target")
    )


@pytest.fixture(scope="module")
def matrices(spark, applicants):
    return make_matrices(spark, applicants)


def test_folds_are_stratified_shuffled_and_independent_of_partitioning(
    spark, data_dir, either_path
):
    folds = (
        queries.stratified_folds(spark, data_dir)
        .toPandas()
        .sort_values("sk_id_curr", ignore_index=True)
    )
    fold_sizes = folds.groupby(["target", "fold"]).size().unstack()
    assert (
        list(fold_sizes.columns) == [1, 2, 3, 4, 5]
        and (fold_sizes.max(axis=1) - fold_sizes.min(axis=1) <= 1).all()
    )
    assert 0.15 < (folds.groupby("target").fold.diff() == 0).mean() < 0.25
    repartitioned_df = spark.read.parquet(
        f"{data_dir}/application_train.parquet"
    ).repartition(7, "amt_credit")
    assert list(
        assign_folds(repartitioned_df).toPandas().sort_values("sk_id_curr").fold
    ) == list(folds.fold)
    assert list(
        assign_folds(repartitioned_df, seed=1).toPandas().sort_values("sk_id_curr").fold
    ) != list(folds.fold)


@pytest.mark.parametrize("held_out", [None, 1, 3, 5])
def test_inner_folds_are_stratified(matrices, held_out):
    train_df = matrices.dataset.rows.where(f"fold != {held_out or 0}")
    fold_sizes = Counter(
        map(tuple, train_df.selectExpr("target", inner_fold(held_out, 5, 3)).collect())
    )
    assert all(
        np.ptp([fold_sizes[label, fold] for fold in range(3)]) <= 1 for label in (0, 1)
    )


def test_category_codes_use_code_point_order_and_unseen_values_become_null(
    spark, either_path
):
    values = ["", "B", None, "a", "é", "～", "\U0001f600"]
    train_df = create_local_dataframe(spark, enumerate(values), "id int, word string")
    codes = CategoryCodes.fit(train_df.union(train_df), ["word"])
    encoded_df = codes.encode(
        train_df.union(
            create_local_dataframe(spark, [(99, "new")], "id int, word string")
        )
    )
    assert dict(encoded_df.select("id", "word").collect()) == {
        i: i for i in range(7)
    } | {99: None}


def test_bins_have_approximately_equal_frequency(matrices, applicants):
    edges = dict(zip(matrices.dataset.features, matrices.dataset.edges))
    bin_counts = np.bincount(np.searchsorted(edges["debt"], applicants.debt))[1:]
    assert (
        len(bin_counts) == DEFAULT_BINS - 1
        and bin_counts.max() < 1.2 * bin_counts.min()
    )
    assert list(edges["job"][1:5]) == [0.5, 1.5, 2.5, np.inf]
    assert np.isinf(edges["blank"][1:]).all() and np.isinf(edges["constant"][1:]).all()


def test_number_of_bins_is_configurable(spark, as_if_large):
    df = spark.range(1000).selectExpr(
        "array(1e9 + double(id), least(double(id), 10D)) AS values"
    )
    assert compute_bin_edges(df, "values", 2, bins=5)[:, 1:].tolist() == [
        [1e9 + 249.5, 1e9 + 499.5, 1e9 + 749.5, np.inf],
        [9.5, np.inf, np.inf, np.inf],
    ]
    with pytest.raises(ValueError, match="3 to 256 bins"):
        compute_bin_edges(df, "values", 2, bins=300)


def test_rejects_mismatched_columns_and_non_binary_target(matrices):
    with pytest.raises(ValueError, match="column_mismatch"):
        Matrices(matrices.train, matrices.test.drop("debt")).dataset
    with pytest.raises(ValueError, match="0 or 1"):
        Matrices(
            matrices.train.withColumn("target", matrices.train.target + 1),
            matrices.test,
        ).dataset


def test_stored_trees_route_threshold_ties_and_nulls_correctly(spark):
    trees = [
        as_nodes(
            split(
                "days_employed",
                -5.0,
                False,
                make_leaf(1.0, 3),
                split("x", 0.0, True, make_leaf(2.0, 1), make_leaf(4.0, 1)),
            )
        ),
        as_nodes(
            split("days_employed", 0.0, True, make_leaf(0.1, 4), make_leaf(0.2, 1))
        ),
        as_nodes(make_leaf(-3.0, 5)),
    ]
    model = Model.from_trees(
        create_local_dataframe(spark, enumerate(trees), TREE_SCHEMA)
    )
    rows = [(-5, 1.0), (None, None), (365243, 0.0), (1, 0.5)]
    df = create_local_dataframe(spark, rows, "days_employed int, x double")
    assert [row.margin for row in model.score(df).collect()] == pytest.approx(
        [-1.9, -0.9, -0.9, 1.2]
    )
    stored_trees = [
        row["nodes"] for row in collect_records(forest_to_table(spark, model.forest))
    ]
    assert sum(
        expected_tree_value(nodes, {"days_employed": None, "x": 0.5})
        for nodes in stored_trees
    ) == pytest.approx(1.1)
    with pytest.raises(ValueError, match="lacks the columns"):
        model.score(df.drop("x"))
    with pytest.raises(ValueError, match="no trees"):
        Model.from_trees(create_local_dataframe(spark, [], TREE_SCHEMA))
