"""Application form features. Features whose source columns are missing from the input are skipped."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, try_divide

from riskloom.conventions import (
    APPLICANT_ID_COL,
    MISSING_DATE_SENTINEL,
    DATE_SENTINEL_COLUMNS,
    SPLIT_COL,
    TARGET_COL,
)
from riskloom.functions.numeric import flag, nullify_date_sentinel, row_mean_and_std
from riskloom.operators.actions import collect_summary, map_concurrently
from riskloom.operators.frames import require_columns, spread, union_all
from riskloom.operators.lookup import Lookup

PREFIX = "app_"
EXTERNAL_SCORE_COLUMNS = ("ext_source_1", "ext_source_2", "ext_source_3")
# Ratio name -> (numerator column, denominator column).
RATIOS = {
    "credit_income": ("amt_credit", "amt_income_total"),
    "annuity_income": ("amt_annuity", "amt_income_total"),
    "credit_annuity": ("amt_credit", "amt_annuity"),
    "goods_credit": ("amt_goods_price", "amt_credit"),
    "children_family": ("cnt_children", "cnt_fam_members"),
    "employed_age": ("days_employed", "days_birth"),
    "obs30_obs60": ("obs_30_cnt_social_circle", "obs_60_cnt_social_circle"),
    "def30_def60": ("def_30_cnt_social_circle", "def_60_cnt_social_circle"),
}
# Flag name -> (source column, exact value that sets the flag).
TEXT_FLAGS = {
    "code_gender_f": ("code_gender", "F"),
    "own_car": ("flag_own_car", "Y"),
    "own_realty": ("flag_own_realty", "Y"),
    "contract_cash_loans": ("name_contract_type", "Cash loans"),
}
FREQUENCY_ENCODED_COLUMNS = {
    "code_gender": "code_gender",
    "contract_type": "name_contract_type",
    "own_car": "flag_own_car",
}


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the training and test rows, tagged with ``split_name``. Test rows have a null target."""
    require_columns(train, [APPLICANT_ID_COL, TARGET_COL], "The training table")
    require_columns(test, [APPLICANT_ID_COL], "The test table")
    if TARGET_COL in test.columns:
        raise ValueError(f"The test table must not have a {TARGET_COL} column")
    return union_all(
        [
            train.selectExpr(f"'train' AS {SPLIT_COL}", "*"),
            test.selectExpr(f"'test' AS {SPLIT_COL}", "*"),
        ]
    )


def separate_splits(combined_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`union_splits` back into training and test DataFrames."""
    train, test = (
        combined_df.filter(col(SPLIT_COL) == name).drop(SPLIT_COL)
        for name in ("train", "test")
    )
    return train, test.drop(TARGET_COL)


def nullify_date_sentinels(applications_df: DataFrame) -> DataFrame:
    """Replace the missing-date sentinel (about 1,000 years) with null, as the models expect."""
    date_cols = [
        name for name in DATE_SENTINEL_COLUMNS if name in applications_df.columns
    ]
    return applications_df.withColumns(
        {name: nullify_date_sentinel(name) for name in date_cols}
    )


def engineer_applications(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both splits and add the ``app_`` features. Raise if a split contains duplicate IDs.

    Frequency encodings are computed over the training and test rows combined and do not use the label.
    """
    return engineer_combined_applications(union_splits(train, test), spread)


def engineer_combined_applications(
    applications_df: DataFrame,
    partition_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add the :func:`engineer_applications` features to unioned splits, keeping ``partition_fn``'s partitioning."""
    row_count = _count_unique_applications(applications_df)
    sentinel_flags = {
        f"{PREFIX}{name}_placeholder_flag": flag(col(name) == MISSING_DATE_SENTINEL)
        for name in DATE_SENTINEL_COLUMNS
        if name in applications_df.columns
    }
    features_df = nullify_date_sentinels(
        partition_fn(applications_df).withColumns(sentinel_flags)
    )
    features_df = features_df.withColumns(
        _build_row_features(set(applications_df.columns))
    )

    def build_category_key(name: str) -> Column:
        return coalesce(FREQUENCY_ENCODED_COLUMNS[name], lit("UNKNOWN")).alias(
            "_category"
        )

    def build_frequency_lookup(name: str) -> Lookup:
        frequency = expr(f"count(*) / {row_count} AS {PREFIX}{name}_freq")
        return Lookup.of_few(
            applications_df.groupBy(build_category_key(name)).agg(frequency),
            ["_category"],
        )

    encoded_names = [
        name
        for name, source_col in FREQUENCY_ENCODED_COLUMNS.items()
        if source_col in applications_df.columns
    ]
    for name, lookup in zip(
        encoded_names,
        map_concurrently(
            applications_df.sparkSession, build_frequency_lookup, encoded_names
        ),
    ):
        features_df = lookup.join(
            features_df.select("*", build_category_key(name))
        ).drop("_category")
    return features_df


def _count_unique_applications(applications_df: DataFrame) -> int:
    id_counts_df = applications_df.groupBy(SPLIT_COL, APPLICANT_ID_COL).count()
    totals_df = id_counts_df.groupBy(SPLIT_COL).agg(
        F.sum("count").alias("rows"), count("*").alias("ids")
    )
    splits = collect_summary(totals_df, "splits")
    for split in splits:
        if split.rows > split.ids:
            raise ValueError(
                f"{split.rows - split.ids} {split[SPLIT_COL]} applications repeat an {APPLICANT_ID_COL}"
            )
    return sum(split.rows for split in splits)


def _build_row_features(available_cols: set[str]) -> dict[str, Column]:
    score_cols = [name for name in EXTERNAL_SCORE_COLUMNS if name in available_cols]
    features = {f"{name}_missing_flag": flag(isnull(name)) for name in score_cols}
    if score_cols:
        features["ext_source_mean"], features["ext_source_std"] = row_mean_and_std(
            score_cols
        )
    for name, operands in RATIOS.items():
        if available_cols.issuperset(operands):
            features[f"{name}_ratio"] = try_divide(*operands)
    for name, (source_col, match_value) in TEXT_FLAGS.items():
        if source_col in available_cols:
            features[f"{name}_flag"] = flag(col(source_col) == match_value)
    return {PREFIX + name: value for name, value in features.items()}
