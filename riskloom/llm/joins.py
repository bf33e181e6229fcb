"""Join helpers for skewed keys and for wide rows, such as those containing full document text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from riskloom.llm.columns import unique_column_name
from riskloom.llm.row_bitmaps import RowBitmaps, ensure_file_backed, row_address
from riskloom.operators.lookup import Lookup

SKEWED_KEYS_PER_TASK = 4
MIN_SKEWED_KEY_ROWS = 100


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def detect_skewed_keys(df: DataFrame, key: str) -> Column | None:
    """Return a predicate matching the most frequent keys, or None if no key is skewed.

    Selects at most four keys per task, which is enough that no other key exceeds a quarter of the average task's rows.
    """
    return _build_skew_condition(
        df.groupBy(xxhash64(key).alias("key_hash")).count(), key
    )


def join_skewed(
    left: DataFrame, right: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``left`` to ``right`` on ``key`` (inner or left join), salting skewed keys across all tasks.

    Keys are counted first, so ``left`` is read twice. The salt is derived from the ``salt_by`` column.
    """
    return _join_salted(left, right, key, salt_by, how, detect_skewed_keys(left, key))


def join_skewed_with_counts(
    df: DataFrame, groups: DataFrame, key: str, salt_by: str, row_count: Column
) -> DataFrame:
    """Run an inner :func:`join_skewed`, using the ``row_count`` of materialised ``groups`` to skip counting keys."""
    counts = groups.select(xxhash64(key).alias("key_hash"), row_count.alias("count"))
    return _join_salted(
        df, groups, key, salt_by, "inner", _build_skew_condition(counts, key)
    )


def join_wide(df: DataFrame, key: Column, lookup: Lookup, how: str) -> DataFrame:
    """Null-safe join wide rows to a narrow lookup table on a single key that is (nearly) unique on both sides.

    Supports inner, left_semi and left_anti joins. The lookup is broadcast if its measured size allows, which avoids
    shuffling ``df``. Otherwise, a semi join on the keys alone runs first, and only matching rows are shuffled. The
    lookup's key column is dropped from the result.
    """
    key_name = unique_column_name(df, "_key")
    lookup_df = lookup.table.withColumnRenamed(lookup.keys[0], key_name)
    lookup_df = lookup_df.hint("broadcast" if lookup.fits_broadcast else "shuffle_hash")
    condition = key.eqNullSafe(col(key_name))
    if lookup.fits_broadcast:
        return df.join(lookup_df, condition, how).drop(key_name)
    df, address_col = ensure_file_backed(df), unique_column_name(df, "_place")
    bitmaps = RowBitmaps.of(
        df,
        df.withColumn(address_col, row_address(df))
        .join(lookup_df, condition, "semi")
        .select(address_col),
    )
    joined = bitmaps.marked().join(lookup_df, condition, how).drop(key_name)
    return bitmaps.unmarked().union(joined) if how == "left_anti" else joined


def _build_skew_condition(counts: DataFrame, key: str) -> Column | None:
    num_partitions = get_shuffle_partitions(counts)
    skewed_keys = counts.filter(
        col("count") > max(num_partitions, MIN_SKEWED_KEY_ROWS)
    ).orderBy(desc("count"))
    hashes = [
        f"{row.key_hash}L"
        for row in skewed_keys.limit(SKEWED_KEYS_PER_TASK * num_partitions).collect()
    ]
    return expr(f"xxhash64({key}) IN ({', '.join(hashes)})") if hashes else None


def _join_salted(
    left: DataFrame,
    right: DataFrame,
    key: str,
    salt_by: str,
    how: str,
    is_skewed: Column | None,
) -> DataFrame:
    if is_skewed is None:
        return left.join(right, key, how)
    num_salts = when(is_skewed, get_shuffle_partitions(left)).otherwise(1)
    salt_col = unique_column_name(left, "_salt")
    salted = left.withColumn(salt_col, pmod(F.hash(salt_by), num_salts))
    replicated = right.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, salt_col], how).drop(salt_col)
