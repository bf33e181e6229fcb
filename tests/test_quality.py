"""Test profiling, delivery validation, conversion and audits. The invalid inputs are synthetic."""

import json
from pathlib import Path

import pytest

from riskloom.operators.frames import create_local_dataframe
from riskloom.quality.keys import duplicate_keys
from riskloom.quality.matrix_contract import contract_checks, enforce_contract
from riskloom.sources.catalog import RAW_TABLES
from tests.conftest import settings


@pytest.fixture
def delivery(tmp_path):
    """Create a valid CSV delivery with two rows in every table."""
    folder = tmp_path / "delivery"
    folder.mkdir()
    for name, table in RAW_TABLES.items():
        lines = [
            table.columns,
            ["1"] * len(table.columns),
            ["2", *["NA"] * (len(table.columns) - 1)],
        ]
        (folder / f"{name}.csv").write_text(
            "".join(",".join(line) + "\n" for line in lines)
        )
    return folder


def test_repeated_null_keys_count_as_duplicates(spark):
    rows = [(None, None), (None, None), (1, None), (None, 1), (1, 1)]
    balance_df = create_local_dataframe(
        spark, rows, "sk_id_bureau bigint, months_balance int"
    )
    checks = {
        row.key_columns: row[3:]
        for row in duplicate_keys({"bureau_balance": balance_df}).collect()
    }
    assert checks == {
        "sk_id_bureau, months_balance": (1, 0.2, False),
        "sk_id_bureau": (3, 0.6, True),
    }


def test_matrix_contract_counts_every_violation(spark):
    train = create_local_dataframe(
        spark,
        [(1, 0, 1, 1), (1, None, 1, 1), (2, 0, 1, 1)],
        "sk_id_curr int, target int, a int, Target_Rate int",
    )
    test = create_local_dataframe(
        spark, [(1, 0, 1, 1)] * 3, "sk_id_curr int, target int, b int, a int"
    )
    assert {
        row.check_name: row.violations for row in contract_checks(train, test).collect()
    } == {
        "train_duplicate_ids": 1,
        "test_duplicate_ids": 2,
        "null_labels": 1,
        "single_class": 1,
        "label_in_test": 1,
        "column_mismatch": 2,
        "leaky_names": 1,
    }
    with pytest.raises(ValueError, match="single_class"):
        enforce_contract(train, test)
