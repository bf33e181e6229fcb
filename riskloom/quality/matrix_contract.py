"""Data contract that the train and test matrices must satisfy before model training."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from riskloom.conventions import APPLICANT_ID_COL, TARGET_COL
from riskloom.operators.actions import collect_summary
from riskloom.operators.frames import require_columns, union_all


def contract_checks(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return violation counts for seven checks covering IDs, labels, column mismatches and target leakage."""
    require_columns(train_df, [APPLICANT_ID_COL, TARGET_COL], "The training table")
    require_columns(test_df, [APPLICANT_ID_COL], "The test table")
    train_features = set(train_df.columns) - {TARGET_COL}
    test_features = set(test_df.columns) - {TARGET_COL}
    violation_exprs = {
        "train_duplicate_ids": "sum(copies - 1) FILTER (WHERE is_train)",
        "test_duplicate_ids": "sum(copies - 1) FILTER (WHERE NOT is_train)",
        "null_labels": "sum(copies - labels) FILTER (WHERE is_train)",
        "single_class": "min(lowest) <=> max(highest)",
        "label_in_test": int(TARGET_COL in test_df.columns),
        "column_mismatch": len(train_features ^ test_features),
        "leaky_names": len(leaky_names(train_df.columns)),
    }
    combined_df = union_all(
        [
            train_df.selectExpr("true AS is_train", APPLICANT_ID_COL, TARGET_COL),
            test_df.selectExpr("false AS is_train", APPLICANT_ID_COL),
        ]
    )
    id_stats_df = combined_df.groupBy("is_train", APPLICANT_ID_COL).agg(
        count("*").alias("copies"),
        count(TARGET_COL).alias("labels"),
        F.min(TARGET_COL).alias("lowest"),
        F.max(TARGET_COL).alias("highest"),
    )
    totals_df = id_stats_df.selectExpr(
        *(
            f"coalesce(bigint({expr}), 0) AS {name}"
            for name, expr in violation_exprs.items()
        )
    )
    checks_df = totals_df.unpivot([], list(violation_exprs), "check_name", "violations")
    return checks_df.withColumn("passed", col("violations") == 0)


def leaky_names(columns: Iterable[str]) -> list[str]:
    """Return columns whose names suggest they were derived from the target."""
    return [
        name for name in columns if name != TARGET_COL and TARGET_COL in name.lower()
    ]


def enforce_contract(train_df: DataFrame, test_df: DataFrame) -> None:
    """Run :func:`contract_checks` and raise a ``ValueError`` listing any failed checks."""
    checks = collect_summary(contract_checks(train_df, test_df), "checks")
    failed_checks = {
        check.check_name: check.violations for check in checks if not check.passed
    }
    if failed_checks:
        raise ValueError(f"The matrices are not fit for modelling: {failed_checks}")
