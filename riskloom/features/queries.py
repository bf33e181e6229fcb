"""Feature queries over a directory of Parquet tables. Outputs are written to a new scratch directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from riskloom.conventions import APPLICANT_ID_COL, SPLIT_COL, TARGET_COL
from riskloom.features import blocks
from riskloom.features.application import PREFIX, engineer_applications
from riskloom.features.history import (
    build_block_features,
    build_credit_features,
    pivot_status_counts,
)
from riskloom.features.matrix import (
    build_feature_matrix,
    summarise_join_coverage,
    manifest,
)
from riskloom.operators.actions import map_concurrently
from riskloom.operators.frames import create_local_dataframe, union_all
from riskloom.sources.catalog import read_table, read_tables
from riskloom.sources.outputs import Outputs
from riskloom.sources.scratch import materialize

# Statuses that always get a count column in the standalone feature tables, even if absent from the input.
BUREAU_STATUSES = ("active", "bad_debt", "closed", "sold", "unknown")
PREVIOUS_STATUSES = ("approved", "canceled", "refused", "unused_offer", "unknown")
POS_CASH_STATUSES = ("active", "completed", "demand", "signed", "unknown")
# Accuracy for percentile_approx: each applicant's median has a relative rank error of at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 500


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratios, flags and frequency encodings for every training and test application."""
    features = engineer_applications(
        *read_tables(
            spark, data_dir, ["application_train", "application_test"]
        ).values()
    )
    return features.selectExpr(
        SPLIT_COL,
        APPLICANT_ID_COL,
        TARGET_COL,
        *(name for name in features.columns if name.startswith(PREFIX)),
    )


def bureau_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the monthly status history of each bureau credit (a credit with another lender)."""
    return build_credit_features(
        read_table(spark, data_dir, blocks.BUREAU_BALANCE.table)
    )


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bureau credits per applicant: statuses, amounts and monthly history summaries."""
    tables = read_tables(
        spark, data_dir, [blocks.BUREAU.table, blocks.BUREAU_BALANCE.table]
    )
    return build_block_features(blocks.BUREAU, tables, BUREAU_STATUSES)


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate previous applications per applicant: outcomes, amounts and granted-to-requested ratios."""
    return _build_single_block_features(
        spark, data_dir, blocks.PREVIOUS_APPLICATIONS, PREVIOUS_STATUSES
    )


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly cash and point-of-sale loan snapshots per applicant: arrears, terms and statuses."""
    return _build_single_block_features(
        spark, data_dir, blocks.POS_CASH, POS_CASH_STATUSES
    )


def credit_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly credit card snapshots per applicant: utilisation, repayment and arrears."""
    return _build_single_block_features(spark, data_dir, blocks.CREDIT_CARD)


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate instalment payments per applicant: underpayments, overpayments and late payments."""
    return _build_single_block_features(spark, data_dir, blocks.INSTALLMENTS)


def installment_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate repayment medians per applicant using mergeable sketches, which stay small for any account size."""
    formulas = {
        measure.name.removeprefix("inst_"): measure.formula
        for measure in blocks.INSTALLMENTS.measures
    }
    medians = [
        expr(
            f"percentile_approx(double({formulas[name]}), 0.5, {MEDIAN_ACCURACY}) AS {name}_median"
        )
        for name in ("amt_instalment", "amt_payment", "payment_gap", "days_late")
    ]
    payments = read_table(spark, data_dir, blocks.INSTALLMENTS.table)
    return payments.groupBy(APPLICANT_ID_COL).agg(
        count("*").alias("record_count"), *medians
    )


def status_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per applicant and observed status. Write them in wide format and return them in long format."""
    outputs = Outputs.fresh(spark, "status-counts")
    empty_df = create_local_dataframe(
        spark,
        [],
        f"{APPLICANT_ID_COL} bigint, feature_name string, record_count bigint",
    )

    def write_and_unpivot_counts(block: blocks.FeatureBlock) -> DataFrame:
        wide_df = outputs.parquet(
            f"{block.module}.parquet",
            pivot_status_counts(block, read_table(spark, data_dir, block.table)),
        )
        return (
            wide_df.unpivot(APPLICANT_ID_COL, None, "feature_name", "record_count")
            if wide_df.columns[1:]
            else empty_df
        )

    return union_all(
        map_concurrently(
            spark,
            write_and_unpivot_counts,
            [block for block in blocks.APPLICANT_BLOCKS if block.status_column],
        )
    )


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matrix column's source module, data type and null fraction, and write the result as CSV."""
    manifest_df = materialize(
        manifest(build_feature_matrix(read_tables(spark, data_dir)))
    )
    Outputs.fresh(spark, "manifest").report(
        "feature_manifest.csv", manifest_df, "feature_name"
    )
    return manifest_df


def feature_join_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature count and applicant match rates for each block."""
    return summarise_join_coverage(read_tables(spark, data_dir))


def _build_single_block_features(
    spark: SparkSession,
    data_dir: str,
    block: blocks.FeatureBlock,
    statuses: Sequence[str] = (),
) -> DataFrame:
    return build_block_features(
        block, {block.table: read_table(spark, data_dir, block.table)}, statuses
    )
