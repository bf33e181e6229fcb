"""Reshape predictions into the two evaluation inputs: long-format scores and label counts per distinct score.

A prediction table has ``sk_id_curr``, ``target``, ``fold`` and one ``oof_pred_<candidate_name>`` column per
candidate. Candidate names have the format ``<model_family>_<source>_<calibration_method>``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.conventions import APPLICANT_ID_COL, TARGET_COL
from riskloom.functions.sql_text import quoted, text_literal
from riskloom.operators.frames import require_columns
from riskloom.operators.running import running_totals

CANDIDATE_COL = "candidate_name"
SCORE_PREFIX = "oof_pred_"


def get_candidate_names(predictions_df: DataFrame) -> list[str]:
    return [
        name.removeprefix(SCORE_PREFIX)
        for name in predictions_df.columns
        if name.startswith(SCORE_PREFIX)
    ]


def unpivot_scores(
    predictions_df: DataFrame, candidates: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot to one row per applicant and candidate, keeping only scores in [0, 1]. Defaults to all candidates."""
    candidates = (
        get_candidate_names(predictions_df) if candidates is None else candidates
    )
    if not candidates:
        raise ValueError("There is no candidate to evaluate")
    require_columns(
        predictions_df,
        [SCORE_PREFIX + name for name in candidates],
        "The prediction table",
    )
    score_structs = ", ".join(
        f"struct({text_literal(name)} AS {CANDIDATE_COL}, double({quoted(SCORE_PREFIX + name)}) AS score)"
        for name in candidates
    )
    passthrough_cols = [
        name
        for name in (APPLICANT_ID_COL, TARGET_COL, "fold")
        if name in predictions_df.columns
    ]
    return predictions_df.selectExpr(
        *passthrough_cols, f"inline(array({score_structs}))"
    ).filter("score BETWEEN 0 AND 1")


def count_labels_by_score(
    scores_df: DataFrame, group_cols: Sequence[str] = (CANDIDATE_COL,)
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct score, collapsing ties into one row."""
    return scores_df.groupBy(*group_cols, "score").agg(
        expr(f"count_if({TARGET_COL} = 1) AS positives"),
        expr(f"count_if(NOT {TARGET_COL} <=> 1) AS negatives"),
    )


def with_cumulative_counts(
    counts_df: DataFrame,
    group_cols: Sequence[str] = (CANDIDATE_COL,),
    with_next: bool = False,
) -> DataFrame:
    """Add cumulative positive and negative counts at or above each score, plus the group totals."""
    return running_totals(
        counts_df, group_cols, ["-score"], ["positives", "negatives"], with_next
    )
