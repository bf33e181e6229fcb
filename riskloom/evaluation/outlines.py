"""Downsample curves of any length for plotting, using M4 aggregation (Jugel et al., 2014).

An exact curve has one point per distinct score. Within a pixel column, a line through the first, last, minimum and
maximum points spans the same y range as a line through all points. Each of these four is either at a column boundary
or a local extremum, which can be detected from the counts on its own row. Only such points are aggregated, and each
task emits at most four per pixel column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    expr,
    inline,
    max_by,
    min_by,
    struct,
)

from riskloom.evaluation.scores import CANDIDATE_COL

PIXEL_COLUMNS = 400
# Curve name -> (x numerator, x denominator, y), as SQL templates over the true and false positive counts.
CURVES = {
    "roc": ("{fp}", "negatives_total", "try_divide({tp}, positives_total)"),
    "precision_recall": ("{tp}", "positives_total", "try_divide({tp}, {tp} + {fp})"),
    "gain": (
        "({tp} + {fp})",
        "(positives_total + negatives_total)",
        "try_divide({tp}, positives_total)",
    ),
}
_CURRENT_COUNTS = {"tp": "positives_running", "fp": "negatives_running"}
_PREVIOUS_COUNTS = {
    "tp": "(positives_running - positives)",
    "fp": "(negatives_running - negatives)",
}
_NEXT_COUNTS = {
    "tp": "(positives_running + positives_next)",
    "fp": "(negatives_running + negatives_next)",
}


def downsample_curves(points_df: DataFrame, width_px: int = PIXEL_COLUMNS) -> DataFrame:
    """Downsample ranked score points to ``curve``, ``pixel``, ``called``, ``threshold``, ``x`` and ``y`` per candidate.

    ``called`` is the number of rows at or above the threshold and is the sort key within a curve. Curves normalised by
    the count of an empty class are omitted.
    """
    if width_px < 1:
        raise ValueError(f"There must be at least one pixel column, not {width_px}")
    point_structs = ", ".join(_curve_point_sql(curve, width_px) for curve in CURVES)
    filtered_df = (
        points_df.withColumn("called", expr("positives_running + negatives_running"))
        .selectExpr("*", f"inline(array({point_structs}))")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .filter(
            "called = positives + negatives OR positives_next IS NULL OR stands_out"
        )
        .withColumn("point", expr("struct(called, score AS threshold, x, y)"))
    )
    y_sort_key = struct("y", "called")
    m4_points = array(
        F.min("point"),
        F.max("point"),
        min_by("point", y_sort_key),
        max_by("point", y_sort_key),
    )
    downsampled_df = filtered_df.groupBy(CANDIDATE_COL, "curve", "pixel").agg(
        array_distinct(m4_points).alias("points")
    )
    return downsampled_df.select(CANDIDATE_COL, "curve", "pixel", inline("points"))


def _curve_point_sql(curve: str, width_px: int) -> str:
    """Build a SQL struct of a point's coordinates, with ``stands_out`` flagging pixel boundaries and local extrema."""
    count, total, y = CURVES[curve]
    pixel = f"if({total} > 0, int(least({count} * {width_px} DIV {total}, {width_px - 1})), NULL)"
    is_boundary = (
        f"{pixel.format(**_PREVIOUS_COUNTS)} != {pixel.format(**_NEXT_COUNTS)}"
    )
    is_extremum = f"({y.format(**_PREVIOUS_COUNTS)} <= {y}) != ({y} <= {y.format(**_NEXT_COUNTS)})"
    coords = f"{pixel} AS pixel, try_divide({count}, {total}) AS x, {y} AS y"
    return f"struct('{curve}' AS curve, {coords}, ({is_boundary} OR {is_extremum}) AS stands_out)".format(
        **_CURRENT_COUNTS
    )
