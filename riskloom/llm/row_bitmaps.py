"""Filter rows without shuffling them by broadcasting bitmaps to the scan of their source files.

A row's *address* is an integer combining a hash of its Parquet file path with its row index. Addresses are packed into
64-bit bitmap words, and files are read in batches (``waves``) whose words fit in one broadcast. Each batch's scan prunes
the files of the other batches, so the table is read only once. The files must not change while the bitmaps are in use.
"""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    shiftleft,
    shiftright,
    xxhash64,
)

from riskloom.llm.columns import unique_column_name
from riskloom.operators.lookup import BROADCAST_SETTING, DEFAULT_BROADCAST_BYTES
from riskloom.sources.scratch import new_scratch_path, store

# Size of one bitmap word in a broadcast hash table, including its key.
WORD_BYTES = 32
_POSITION_BITS = 32
_FIRST_FILE, _LAST_FILE = -(2**31), 2**31 - 1
# Logical plan operators whose output rows map to the same source file rows on every execution.
_ROW_WISE_OPERATORS = {"Project", "Filter", "Repartition", "RepartitionByExpression"}


def ensure_file_backed(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged if it reads directly from Parquet files, otherwise a materialised copy."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in _ROW_WISE_OPERATORS:
        plan = plan.child()
    if plan.nodeName() == "LogicalRelation" and _has_row_index(df):
        return df
    return store(_rename_columns_by_position(df), "placed-rows").toDF(*df.columns)


def row_address(df: DataFrame) -> Column:
    """Return the address of each row of a DataFrame from :func:`ensure_file_backed`.

    Two files have a one in four billion chance of a hash collision, in which case their rows share addresses.
    """
    row_index = df.metadataColumn("_metadata")["row_index"] % 2**_POSITION_BITS
    return shiftleft(_file_hash(df), _POSITION_BITS) + row_index


@dataclass(frozen=True)
class RowBitmaps:
    """Bitmaps marking a subset of ``rows``. Address collisions cause false positives, so callers must verify matches."""

    rows: DataFrame
    words: DataFrame
    waves: list[tuple[int, int]]

    @classmethod
    def of(cls, df: DataFrame, addresses: DataFrame) -> "RowBitmaps":
        """Build bitmaps from ``addresses``, a single-column DataFrame of the row addresses to mark.

        Only a single-file batch can exceed the broadcast limit, and it needs at most half a byte per row.
        """
        bits = addresses.toDF("place").selectExpr(
            "shiftright(place, 6) AS word", "shiftleft(1L, int(place & 63)) AS bit"
        )
        words = store(
            bits.groupBy("word").agg(bit_or("bit").alias("bits")), "row-bitmaps"
        )
        max_words = (
            int(
                df.sparkSession.conf.get(
                    BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
                )
            )
            // WORD_BYTES
        )
        starts, batch_words = [_FIRST_FILE], 0
        for file_hash, word_count in sorted(
            words.groupBy(_file_hash_from_word()).count().collect()
        ):
            if batch_words and batch_words + word_count > max_words:
                starts.append(file_hash)
                batch_words = 0
            batch_words += word_count
        return cls(
            df,
            words,
            list(zip(starts, [*(start - 1 for start in starts[1:]), _LAST_FILE])),
        )

    def marked(self) -> DataFrame:
        return self._with_bit(1)

    def unmarked(self) -> DataFrame:
        return self._with_bit(0)

    def _with_bit(self, bit: int) -> DataFrame:
        """Filter rows by ``bit``. Multiple batches are written sequentially, so each job needs only one bitmap broadcast."""
        if len(self.waves) == 1:
            return self._wave(*self.waves[0], bit)
        spark = self.rows.sparkSession
        output_dir = new_scratch_path(spark, "picked-rows")
        for batch_index, hash_range in enumerate(self.waves):
            _rename_columns_by_position(self._wave(*hash_range, bit)).write.parquet(
                f"{output_dir}/{batch_index}"
            )
        filtered_df = spark.read.schema(
            _rename_columns_by_position(self.rows).schema
        ).parquet(output_dir, recursiveFileLookup=True)
        return filtered_df.toDF(*self.rows.columns)

    def _wave(self, min_hash: int, max_hash: int, bit: int) -> DataFrame:
        address_col, word_col, bits_col = (
            unique_column_name(self.rows, name) for name in ("_place", "_word", "_bits")
        )
        bitmap_df = self.words.filter(
            _file_hash_from_word().between(min_hash, max_hash)
        ).toDF(word_col, bits_col)
        batch_df = self.rows.filter(
            _file_hash(self.rows).between(min_hash, max_hash)
        ).withColumn(address_col, row_address(self.rows))
        joined_df = batch_df.join(
            broadcast(bitmap_df), shiftright(address_col, 6) == col(word_col), "left"
        )
        return joined_df.filter(
            f"getbit(coalesce({bits_col}, 0L), int({address_col} & 63)) = {bit}"
        ).drop(address_col, word_col, bits_col)


def _has_row_index(df: DataFrame) -> bool:
    try:
        return (
            "row_index"
            in df.select(df.metadataColumn("_metadata")).schema[0].dataType.names
        )
    except AnalysisException:
        return False


def _file_hash(df: DataFrame) -> Column:
    return shiftright(
        xxhash64(df.metadataColumn("_metadata")["file_path"]), _POSITION_BITS
    )


def _file_hash_from_word() -> Column:
    return shiftright("word", _POSITION_BITS - 6)


def _rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename columns by position, since the original names may not be valid in Parquet."""
    return df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
