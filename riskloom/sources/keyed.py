"""Parquet tables that support point lookups by key without a full scan.

Rows are sharded and sorted by key hash, so partition pruning limits a lookup to the shards of its keys. Within a shard,
a Bloom filter lets Parquet skip row groups, and a lookup of a few keys reads only one or two small pages per key.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64
from pyspark.sql.types import StructType

from riskloom.operators.actions import collect_summary
from riskloom.operators.frames import shuffle_partitions
from riskloom.operators.lookup import Lookup
from riskloom.sources import files
from riskloom.sources.outputs import Outputs

LAYOUT, ROWS = "keys.json", "rows.parquet"
PAGE_ROWS = 1_000
# Parquet skips pages per equality predicate, but only uses the min and max of an IN list.
MAX_EQUALITY_PREDICATES = 64
_SHARD, _PLACE = "key_shard", "key_place"


@dataclass(frozen=True)
class KeyedTable:
    """A stored table with a string or integer ``key``, which need not be unique. ``about`` holds custom metadata."""

    spark: SparkSession
    folder: str
    key: str
    shards: int
    schema: StructType
    about: Mapping

    @classmethod
    def write(
        cls,
        rows: DataFrame,
        key: str,
        outputs: Outputs,
        shards: int | None = None,
        about: Mapping | None = None,
    ) -> "KeyedTable":
        """Write the table, by default with one shard per shuffle partition. Skewed shards are split across tasks."""
        shards = shuffle_partitions(outputs.spark) if shards is None else shards
        if shards < 1:
            raise ValueError(f"There must be at least one shard, not {shards}")
        outputs.claim([LAYOUT, ROWS])
        if outputs.overwrite:
            # Invalidate the old layout first: lookups using a stale shard count would silently miss new rows.
            outputs.document(LAYOUT, None)
        data_skipping_options = {
            f"parquet.bloom.filter.enabled#{key}": True,
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.page.row.count.limit": PAGE_ROWS,
        }
        sharded_df = rows.select("*", *_sort_key_and_shard(col(key), shards)).hint(
            "rebalance", _SHARD
        )
        writer = outputs.writer(
            sharded_df.sortWithinPartitions(_SHARD, _PLACE)
        ).options(**data_skipping_options)
        writer.partitionBy(_SHARD).parquet(outputs.target(ROWS))
        layout = {
            "key": key,
            "shards": shards,
            "schema": rows.schema.jsonValue(),
            "about": about or {},
        }
        outputs.document(LAYOUT, layout)
        return cls.open(outputs.spark, outputs.folder)

    @classmethod
    def open(cls, spark: SparkSession, directory: str) -> "KeyedTable":
        if (layout := files.read_marker(spark, f"{directory}/{LAYOUT}")) is None:
            raise FileNotFoundError(f"{directory} holds no complete keyed table")
        schema = StructType.fromJson(layout["schema"])
        return cls(
            spark, directory, layout["key"], layout["shards"], schema, layout["about"]
        )

    def fetch(self, keys: Lookup) -> DataFrame:
        """Return the rows matching ``keys``, whose single key column must have the same name as this table's key."""
        keys_df = keys.table.select(
            *_sort_key_and_shard(
                col(self.key).cast(self.schema[self.key].dataType), self.shards
            )
        )
        shard_ids = [
            -1,
            *(
                row[0]
                for row in collect_summary(
                    keys_df.select(_SHARD).distinct(), "shards", self.shards
                )
            ),
        ]
        storage_schema = (
            StructType(list(self.schema)).add(_PLACE, "long").add(_SHARD, "integer")
        )
        df = self.spark.read.schema(storage_schema).parquet(f"{self.folder}/{ROWS}")
        df = df.filter(f"{_SHARD} IN ({', '.join(map(str, shard_ids))})")
        if 0 < keys.row_count <= MAX_EQUALITY_PREDICATES:
            df = df.filter(
                " OR ".join(f"{_PLACE} = {row[_PLACE]}L" for row in keys_df.collect())
            )
        return keys.pick(df.drop(_PLACE, _SHARD))


def _sort_key_and_shard(key: Column, shards: int) -> tuple[Column, Column]:
    """Return the hash-based sort key and shard ID columns for a key."""
    sort_key = pmod(xxhash64(key), lit(shards << 32))
    return sort_key.alias(_PLACE), shiftright(sort_key, 32).cast("int").alias(_SHARD)
