"""Stratified folds that are exactly balanced and independent of file layout."""

from pyspark.sql import DataFrame

from riskloom.conventions import (
    APPLICANT_ID_COL,
    DEFAULT_FOLDS,
    DEFAULT_SEED,
    TARGET_COL,
)
from riskloom.operators.running import row_numbers
from riskloom.operators.sampling import shuffled_order


def assign_folds(
    labelled_df: DataFrame, num_folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the rows of each class to folds round-robin, in seeded random order.

    Returns the id, target, 1-based ``fold`` and ``deal_position`` (the row's 0-based rank within its class).
    """
    if num_folds < 2:
        raise ValueError(f"There must be at least two folds, not {num_folds}")
    ranked_df = row_numbers(
        labelled_df.select(APPLICANT_ID_COL, TARGET_COL),
        [TARGET_COL],
        shuffled_order(APPLICANT_ID_COL, seed),
    )
    return ranked_df.selectExpr(
        APPLICANT_ID_COL,
        TARGET_COL,
        f"int((row_number - 1) % {num_folds}) + 1 AS fold",
        "row_number - 1 AS deal_position",
    )


def inner_fold(held_out_fold: int | None, num_folds: int, num_inner_folds: int) -> str:
    """Return SQL for a row's 0-based stratified inner fold after excluding ``held_out_fold``, if any.

    The remaining rows are reassigned round-robin in the same order. No second ranking is needed, because the
    number of preceding held-out rows can be derived from ``deal_position``.
    """
    offset_expr = (
        "0"
        if held_out_fold is None
        else f"(deal_position + {num_folds - held_out_fold}) DIV {num_folds}"
    )
    return f"(deal_position - {offset_expr}) % {num_inner_folds}"
