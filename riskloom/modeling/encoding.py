"""Encode model inputs: string features as integer codes and numeric features as 32-bit floats."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from riskloom.conventions import APPLICANT_ID_COL, SPLIT_COL, TARGET_COL
from riskloom.features.application import nullify_date_sentinels
from riskloom.functions.sql_text import column_array, quoted, text_literal
from riskloom.operators.actions import map_concurrently
from riskloom.operators.frames import require_columns, create_local_dataframe
from riskloom.operators.lookup import Lookup
from riskloom.operators.running import row_numbers
from riskloom.sources.scratch import materialize

INPUTS_COLUMN = "model_inputs"
MISSING_CATEGORY = "__MISSING__"
CODE_SCHEMA = "column_name string, category string, code int"


def feature_names(df: DataFrame) -> list[str]:
    """Return all column names except the split, id and label columns."""
    return [
        name
        for name in df.columns
        if name not in (SPLIT_COL, APPLICANT_ID_COL, TARGET_COL)
    ]


def split_by_type(
    df: DataFrame, features: Sequence[str] | None = None
) -> tuple[list[str], list[str]]:
    """Split ``features`` (all features by default) into string and numeric column names."""
    features, dtypes = feature_names(df) if features is None else features, dict(
        df.dtypes
    )
    require_columns(df, features, "The matrix")
    string_cols = [name for name in features if dtypes[name] == "string"]
    return string_cols, [name for name in features if dtypes[name] != "string"]


def category_of(column: str) -> str:
    """Return SQL that replaces nulls in a string column with ``MISSING_CATEGORY``."""
    return f"coalesce({quoted(column)}, '{MISSING_CATEGORY}')"


def category_array(columns: Sequence[str]) -> str:
    return f"cast(array({', '.join(map(category_of, columns))}) AS array<string>)"


def explode_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot string columns into one (``column_index``, ``category``) row per input row and column."""
    return df.selectExpr(
        f"posexplode({category_array(columns)}) AS (column_index, category)"
    )


@dataclass(frozen=True)
class CategoryCodes:
    """Ordinal encoding of each string column's distinct values, in code point order.

    The cardinality of a column such as employer grows with the data. Unlike with ``StringIndexer``, the codes
    therefore stay in a DataFrame that is built by distributed ranking and applied with a join.
    """

    columns: tuple[str, ...]
    table: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "CategoryCodes":
        columns = tuple(
            name for name, dtype in df.dtypes if dtype == "string" and name in features
        )
        if not columns:
            return cls(
                columns, create_local_dataframe(df.sparkSession, [], CODE_SCHEMA)
            )
        struct_exprs = [
            f"struct({text_literal(name)} AS column_name, {category_of(name)} AS category)"
            for name in columns
        ]
        categories_df = df.selectExpr(
            f"inline(array({', '.join(struct_exprs)}))"
        ).distinct()
        ranked_df = row_numbers(categories_df, ["column_name"], ["category"])
        return cls(
            columns,
            materialize(
                ranked_df.selectExpr(
                    *categories_df.columns, "int(row_number - 1) AS code"
                )
            ),
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each string column with its category codes. Unseen categories become null."""
        encoded_df = df
        for name, lookup in zip(self.columns, self._lookups):
            joined_df = lookup.join(
                encoded_df.withColumn("_category", expr(category_of(name)))
            )
            encoded_df = joined_df.withColumn(name, col("_code")).drop(
                "_category", "_code"
            )
        return encoded_df

    @cached_property
    def _lookups(self) -> list[Lookup]:
        def build_lookup(name: str) -> Lookup:
            codes_df = self.table.filter(f"column_name = {text_literal(name)}")
            return Lookup.of_few(
                codes_df.selectExpr("category AS _category", "code AS _code"),
                ["_category"],
            )

        return map_concurrently(self.table.sparkSession, build_lookup, self.columns)


def encode_features(df: DataFrame, codes: CategoryCodes) -> DataFrame:
    """Encode string features as category codes and cast all other features to float, preserving their nulls."""
    numeric_cols = set(feature_names(df)) - set(codes.columns)
    return codes.encode(df).selectExpr(
        *(
            (
                f"float({quoted(name)}) AS {quoted(name)}"
                if name in numeric_cols
                else quoted(name)
            )
            for name in df.columns
        )
    )


def assemble_input_arrays(
    df: DataFrame,
    features: Sequence[str],
    codes: CategoryCodes | None,
    *passthrough_cols: str,
) -> DataFrame:
    """Return ``passthrough_cols`` and the ``model_inputs`` feature array. String features must be listed first.

    Numeric features are packed before the codes are joined, so the joins carry a few columns instead of hundreds.
    """
    string_cols = codes.columns if codes else ()
    with_passthrough_df = df.withColumn(
        "_kept", expr(f"struct({', '.join(map(quoted, passthrough_cols))})")
    )
    numeric_array_expr = (
        f"{column_array(features[len(string_cols) :])} AS {INPUTS_COLUMN}"
    )
    packed_df = nullify_date_sentinels(with_passthrough_df).selectExpr(
        "_kept", *map(quoted, string_cols), numeric_array_expr
    )
    if not string_cols:
        return packed_df.selectExpr("_kept.*", INPUTS_COLUMN)
    return codes.encode(packed_df).selectExpr(
        "_kept.*",
        f"concat({column_array(string_cols)}, {INPUTS_COLUMN}) AS {INPUTS_COLUMN}",
    )
