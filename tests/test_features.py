"""Test feature blocks against hand-computed values, and feature matrix assembly."""

import json
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit

from riskloom.features import blocks, queries
from riskloom.features.application import engineer_applications
from riskloom.features.history import (
    build_block_features,
    build_credit_features,
    normalise_status,
)
from riskloom.features.matrix import build_feature_matrix
from riskloom.operators.frames import create_local_dataframe

BLOCK_STATEMENTS = (
    "bureau",
    "previous_application",
    "pos_cash",
    "credit_card",
    "installment",
)


def test_application_features_require_only_their_source_columns(spark):
    schema = "sk_id_curr bigint, days_employed int, days_birth int, ext_source_2 double, code_gender string"
    train_df = create_local_dataframe(
        spark,
        [(1, 365243, -100, 0.5, None, 1), (2, -50, 0, None, "f", 0)],
        f"{schema}, target int",
    )
    test_df = create_local_dataframe(
        spark, [(1, -50, -100, 0.25, "UNKNOWN"), (3, None, -100, 0.1, "F")], schema
    )
    features = (
        engineer_applications(train_df, test_df)
        .orderBy(desc("split_name"), "sk_id_curr")
        .toArrow()
        .to_pydict()
    )
    assert features["days_employed"] == [None, -50, -50, None]
    assert {
        name: values for name, values in features.items() if name.startswith("app_")
    } == {
        "app_days_employed_placeholder_flag": [1, 0, 0, 0],
        "app_ext_source_2_missing_flag": [0, 1, 0, 0],
        "app_ext_source_mean": [0.5, None, 0.25, 0.1],
        "app_ext_source_std": [None] * 4,
        "app_employed_age_ratio": [None, None, 0.5, None],
        "app_code_gender_f_flag": [0, 0, 0, 1],
        "app_code_gender_freq": [0.5, 0.25, 0.5, 0.25],
    }


def test_rejects_missing_or_unexpected_target_and_duplicate_ids(spark):
    train_df = create_local_dataframe(
        spark, [(1, 0), (2, 1)], "sk_id_curr bigint, target int"
    )
    test_df = train_df.drop("target")
    for inputs, error_pattern in [
        ((test_df, test_df), "lacks"),
        ((train_df, train_df), "must not"),
        ((train_df, test_df.union(test_df)), "repeat"),
    ]:
        with pytest.raises(ValueError, match=error_pattern):
            engineer_applications(*inputs)


def test_missed_installment_is_not_flagged_late_or_underpaid(spark):
    rows = [
        (1, 100.0, 80.0, -10, -7),
        (1, 0.0, 5.0, -20, -22),
        (1, 100.0, None, -30, None),
    ]
    schema = "sk_id_curr bigint, amt_instalment double, amt_payment double, days_instalment int, days_entry_payment int"
    row = build_block_features(
        blocks.INSTALLMENTS,
        {"installments_payments": create_local_dataframe(spark, rows, schema)},
    ).first()
    assert (
        row.inst_record_count,
        row.inst_inst_days_late_median,
        row.inst_inst_days_early_max,
    ) == (3, 1.5, 2.0)
    assert (row.inst_inst_payment_ratio_mean, row.inst_inst_payment_ratio_std) == (
        0.8,
        None,
    )
    assert (
        row.inst_inst_underpayment_flag_mean
        == row.inst_inst_late_payment_flag_mean
        == pytest.approx(1 / 3)
    )


def test_unknown_and_null_statuses_count_as_delinquent(spark):
    rows = [(None, status) for status in ("0", "C", "X", "c", "0 ", None)]
    row = build_credit_features(
        create_local_dataframe(spark, rows, "sk_id_bureau bigint, status string")
    ).first()
    assert (
        row.sk_id_bureau,
        row.bureau_bb_bureau_bb_delinquent_flag_median,
        row.bureau_bb_status_nunique,
    ) == (None, 0.5, 5)


def test_normalise_status_returns_snake_case_tokens(spark):
    expected = {
        "Bad-debt": "bad_debt",
        " Bad  debt. ": "bad_debt",
        "Soldé": "sold",
        "--": "unknown",
        "": "unknown",
    }
    statuses_df = create_local_dataframe(spark, zip(expected), "status string")
    assert (
        dict(statuses_df.select("status", normalise_status(col("status"))).collect())
        == expected
    )


def test_fixed_status_counts_ignore_high_cardinality_unknown_statuses(spark):
    status_expr = "if(id < 3, 'ACTIVE ', if(id < 7, 'Approved', 'junk ' || id))"
    for block, statuses, status, expected_count in [
        (blocks.BUREAU, queries.BUREAU_STATUSES, "active", 3),
        (blocks.POS_CASH, queries.POS_CASH_STATUSES, "active", 3),
        (blocks.PREVIOUS_APPLICATIONS, queries.PREVIOUS_STATUSES, "approved", 4),
    ]:
        history_df = spark.range(20_007).selectExpr(
            "1L AS sk_id_curr", f"{status_expr} AS {block.status_column}"
        )
        row = build_block_features(block, {block.table: history_df}, statuses).first()
        assert (
            row[1] == 20_007
            and sum(row[2:]) == row[block.status_feature(status)] == expected_count
        )


def test_status_spelling_variants_are_counted_together(spark):
    rows = [(1, "Bad debt"), (1, "BAD-debt"), (1, "it's \\ odd"), (2, None), (2, "--")]
    df = create_local_dataframe(
        spark, rows, "sk_id_curr bigint, name_contract_status string"
    )
    features_df = build_block_features(
        blocks.POS_CASH, {"pos_cash_balance": df}
    ).orderBy("sk_id_curr")
    assert features_df.toArrow().to_pydict() == {
        "sk_id_curr": [1, 2],
        "pos_record_count": [3, 2],
        "pos_status_bad_debt_count": [2, 0],
        "pos_status_it_s_odd_count": [1, 0],
        "pos_status_unknown_count": [0, 2],
    }


def test_approximate_medians_are_within_rank_tolerance(spark, data_dir):
    payments = pd.read_parquet(f"{data_dir}/installments_payments.parquet").fillna(
        {"sk_id_curr": -1}
    )
    payments["payment_gap"] = payments.amt_payment - payments.amt_instalment
    payments["days_late"] = (
        payments.days_entry_payment - payments.days_instalment
    ).clip(lower=0)
    groups = payments.groupby("sk_id_curr")
    for row in queries.installment_medians_approx(spark, data_dir).collect():
        group = groups.get_group(row.sk_id_curr or -1)
        assert row.record_count == len(group)
        for column in ("amt_instalment", "amt_payment", "payment_gap", "days_late"):
            values = group[column].dropna().to_numpy()
            median = row[f"{column}_median"]
            assert (median is None) == (len(values) == 0)
            if median is not None:
                assert max(
                    (values < median).sum(), (values > median).sum()
                ) <= 0.51 * len(values)


@pytest.mark.parametrize(
    ("column", "complaint"), [("cc_record_count", "repeat"), ("Target_Rate", "leak")]
)
def test_rejects_duplicate_columns_and_target_leakage(spark, column, complaint):
    ids_df = create_local_dataframe(spark, [(1,)], "sk_id_curr bigint")
    tables = {
        block.table: ids_df
        for block in (*blocks.APPLICANT_BLOCKS, blocks.BUREAU_BALANCE)
    }
    test_df = ids_df.withColumn(column, lit(1))
    with pytest.raises(ValueError, match=complaint):
        build_feature_matrix(
            tables
            | {
                "application_train": test_df.withColumn("target", lit(1)),
                "application_test": test_df,
            }
        )
