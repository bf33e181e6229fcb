"""Duplicate key checks. The duplicate count is the row count minus distinct keys, treating nulls as equal."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from riskloom.functions.numeric import safe_divide
from riskloom.operators.frames import create_local_dataframe, union_all
from riskloom.sources.catalog import raw_table


def duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicates for every key rule of the given raw tables, using one scan per table and one shared shuffle."""
    spark = next(iter(tables.values())).sparkSession
    max_key_length = max(
        len(key) for name in tables for key in raw_table(name).key_rules
    )
    key_aliases = [f"part_{index}" for index in range(max_key_length)]

    def key_struct_sql(rule_id: int, key: tuple[str, ...]) -> str:
        padded_key = key + ("NULL",) * (max_key_length - len(key))
        return f"struct({rule_id} AS rule, {', '.join(map('bigint({}) AS {}'.format, padded_key, key_aliases))})"

    rules, key_dfs = [], []
    for name, df in tables.items():
        table_rules = list(enumerate(raw_table(name).key_rules.items(), len(rules)))
        rules += [
            (rule_id, name, ", ".join(key), expect_unique)
            for rule_id, (key, expect_unique) in table_rules
        ]
        key_dfs.append(
            df.selectExpr(
                f"inline(array({', '.join(key_struct_sql(rule_id, key) for rule_id, (key, _) in table_rules)}))"
            )
        )

    key_counts_df = union_all(key_dfs).groupBy("rule", *key_aliases).count()
    totals_df = key_counts_df.groupBy("rule").agg(
        expr("sum(count) AS row_count"), expr("sum(count - 1) AS duplicate_count")
    )
    rules_df = create_local_dataframe(
        spark,
        rules,
        "rule int, table_name string, key_columns string, expect_unique boolean",
    )
    return (
        rules_df.join(totals_df, "rule", "left")
        .fillna(0)
        .withColumn(
            "duplicate_rate", F.round(safe_divide("duplicate_count", "row_count", 0), 8)
        )
        .withColumn("passed", expr("NOT expect_unique OR duplicate_count = 0"))
        .drop("rule", "row_count")
    )
