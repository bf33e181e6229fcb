"""Balanced sharding using longest-processing-time (LPT) scheduling (Graham, 1969).

Groups of co-located rows are assigned, largest first, to the least-loaded shard in a min-heap. Groups of equal size are
interchangeable, so the scheduler handles them in bulk: it reads one row per distinct size and emits runs of positions
in the sorted order. The distinct sizes sum to at most the total size, so there are fewer than ``sqrt(2 * total)`` of
them, and they are streamed. All per-row and per-group work is distributed.
"""

import heapq
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    desc,
    greatest,
    length,
    lit,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from riskloom.llm.columns import text_or_empty, unique_column_name
from riskloom.llm.joins import join_skewed
from riskloom.operators.running import row_numbers
from riskloom.sources.scratch import Workspace, store

MAX_RUN_LENGTH = 10_000
RUNS_PER_BATCH = 10_000


def assign_shards(
    df: DataFrame, shards: int, size: Column, group_key: Column
) -> DataFrame:
    """Return each input row's ``shard``, its ``slot`` in that shard (contiguous from 0), and the ``row`` as a struct.

    Rows with the same ``group_key``, including null, share a shard and have consecutive slots; duplicate rows each get
    a slot. A null or negative ``size`` counts as 0. Size ties are broken by group key, and load ties by the lowest
    shard id. Shard loads differ by at most the size of the largest group.
    """
    if shards < 1:
        raise ValueError(f"There must be at least one shard, not {shards}")
    keyed_df = df.select(
        struct(group_key.alias("value")).alias("together"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        struct("*").alias("row"),
    )
    with Workspace(df.sparkSession, "sharding") as workspace:
        keyed_df = workspace.store(
            keyed_df.withColumn("row_hash", xxhash64(col("row").cast("string")))
        )
        groups = workspace.store(
            keyed_df.groupBy("together").agg(F.sum("size").alias("size"))
        )
        size_counts = (
            groups.groupBy("size")
            .count()
            .repartition(1)
            .sortWithinPartitions(desc("size"))
        )
        runs = size_counts.mapInArrow(
            partial(_schedule_shard_runs, shards=shards),
            "first long, last long, shard long",
        )
        positions = runs.repartition("first").selectExpr(
            "explode(sequence(first, last)) AS row_number", "shard"
        )
        assignments = row_numbers(groups, [], ["-size", "together"]).join(
            positions, "row_number"
        )
        sharded_df = join_skewed(
            keyed_df, assignments.select("together", "shard"), "together", "row_hash"
        )
        slots = row_numbers(
            workspace.store(sharded_df), ["shard"], ["together", "row_hash"]
        )
        return store(
            slots.selectExpr("int(shard) AS shard", "row_number - 1 AS slot", "row"),
            "shards",
        )


def shard_manifest(docs: DataFrame, shards: int) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``text_sha256``, ``shard`` and ``slot``.

    Identical texts share a shard. A document's size is its UTF-8 byte length plus one for a separator. Null texts are
    treated as empty. Texts are never shuffled.
    """
    text_bytes = text_or_empty("text").cast("binary")
    doc_metadata = docs.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        _text_digest().alias("text_sha256"),
    )
    sharded_df = assign_shards(doc_metadata, shards, col("size"), col("text_sha256"))
    return sharded_df.select("row.*", "shard", "slot")


def write_shards(docs: DataFrame, path: str, shards: int) -> DataFrame:
    """Write the documents as Parquet, partitioned into ``shard=<n>`` directories, and return their manifest.

    Multiple tasks write to each directory. If a ``shard`` column already exists, the directories are ``shard_=<n>``.
    """
    manifest = shard_manifest(docs, shards)
    digest_col = unique_column_name(docs, "digest")
    shard_col = unique_column_name(docs, "shard")
    assignments = manifest.select(
        col("text_sha256").alias(digest_col), col("shard").alias(shard_col)
    ).distinct()
    sharded_df = join_skewed(
        docs.withColumn(digest_col, _text_digest()), assignments, digest_col, "doc_id"
    )
    sharded_df.drop(digest_col).write.partitionBy(shard_col).parquet(path)
    return manifest


def assign_to_least_loaded(
    heap: list[tuple[int, int]], size: int, count: int
) -> dict[int, int]:
    """Assign ``count`` equal-sized groups to the least-loaded shards and return the number assigned to each.

    Updates the ``heap`` of (load, shard) in place, with the same result as assigning groups one at a time. Shards within
    one ``size`` of the minimum load are filled round-robin, in bulk, until the next shard in the heap is within range.
    """
    if size == 0:
        return {heap[0][1]: count}
    assigned_counts: dict[int, int] = {}
    while count:
        active_shards = [heapq.heappop(heap)]
        min_load, min_shard = active_shards[0]
        while (
            heap
            and len(active_shards) < count
            and heap[0] < (min_load + size, min_shard)
        ):
            active_shards.append(heapq.heappop(heap))
        rounds = count // len(active_shards)
        if heap:
            rounds = min(rounds, max((heap[0][0] - min_load) // size - 1, 1))
        for load, shard in active_shards:
            heapq.heappush(heap, (load + rounds * size, shard))
            assigned_counts[shard] = assigned_counts.get(shard, 0) + rounds
        count -= rounds * len(active_shards)
    return assigned_counts


def _schedule_shard_runs(
    batches: Iterable[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Convert group counts per size, sorted by descending size, into runs of positions with their assigned shards."""
    heap = [(0, shard) for shard in range(shards)]
    position = 1
    runs = []
    for batch in batches:
        for size, count in zip(batch["size"].to_pylist(), batch["count"].to_pylist()):
            for shard, assigned_count in assign_to_least_loaded(
                heap, size, count
            ).items():
                end = position + assigned_count
                for run_start in range(position, end, MAX_RUN_LENGTH):
                    runs.append(
                        {
                            "first": run_start,
                            "last": min(run_start + MAX_RUN_LENGTH, end) - 1,
                            "shard": shard,
                        }
                    )
                position = end
            if len(runs) >= RUNS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(runs)
                runs = []
    if runs:
        yield pa.RecordBatch.from_pylist(runs)


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty("text"), 256))
