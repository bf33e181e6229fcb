"""Exact deduplication using Golomb-coded fingerprint exchange (Sanders, Schlag and Müller, 2013).

1. Each partition sorts short fingerprints of its texts and sends each fingerprint range, compressed to a few bytes per
   document, to the task that owns that range.
2. The owner replies to each message with a bitmap of the fingerprints it received more than once.
3. The set bits are mapped back to the source files to select candidate duplicates. Only candidate texts are shuffled,
   regardless of input size. They are compared byte by byte, so a hash collision adds traffic but never loses data.

Texts are duplicates if they are identical after removing all ASCII whitespace; null is treated as empty. The row with
the most code points is kept, with ties broken by the smallest ``doc_id`` (nulls last). Texts are never truncated,
extra columns may have any name, and empty input produces an empty result. Input that is not read directly from Parquet
files is written to scratch storage first.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from riskloom.llm import golomb
from riskloom.llm.arrays import rebatch, counts_to_offsets, to_lists
from riskloom.llm.columns import ASCII_WHITESPACE, text_or_empty
from riskloom.llm.joins import join_skewed, get_shuffle_partitions
from riskloom.llm.row_bitmaps import RowBitmaps, ensure_file_backed, row_address
from riskloom.sources.scratch import Workspace, store

ROWS_PER_SENDER = 500_000
ROWS_PER_OWNER = 2_000_000
DEFAULT_PRECISION = 10

_MESSAGE_SCHEMA = "owner long, payload binary, row_keys array<long>, slots array<int>"


def find_exact_duplicates(
    docs: DataFrame, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    The digest is computed with whitespace removed. Rows with the same id and text are counted separately and produce
    identical output. About one in ``2 ** precision`` unique texts becomes a false-positive candidate; ``precision``
    does not affect the result.
    """
    docs = ensure_file_backed(docs.select("doc_id", "text"))
    digests = store(_compute_digests(docs), "text-digests")
    candidates = RowBitmaps.of(
        docs, _find_candidate_row_keys(digests, precision)
    ).marked()
    verified = candidates.groupBy(_text_without_whitespace().alias("bytes")).agg(
        F.min(_dedup_sort_key()).alias("best"), count("*").alias("group_size")
    )
    groups = verified.filter("group_size > 1").select(
        _sha256(col("bytes")).alias("sha256"), "best", "group_size"
    )
    best_sort_key = coalesce("best", "preference")
    return join_skewed(digests, groups, "sha256", "row_key", "left").select(
        "preference.doc_id",
        best_sort_key["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (best_sort_key == col("preference")).alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Deduplicate documents, keeping exactly one row per text even when entire rows are identical."""
    docs = ensure_file_backed(docs)
    with Workspace(docs.sparkSession, "exact-dedup") as workspace:
        bitmaps = RowBitmaps.of(
            docs,
            _find_candidate_row_keys(
                workspace.store(_compute_digests(docs).drop("preference")), precision
            ),
        )
    candidates = bitmaps.marked()
    keyed = candidates.select(
        _text_without_whitespace().alias("bytes"),
        _dedup_sort_key().alias("preference"),
        struct("*").alias("row"),
    )
    deduplicated = keyed.groupBy("bytes").agg(min_by("row", "preference").alias("row"))
    return bitmaps.unmarked().union(deduplicated.select("row.*"))


def _text_without_whitespace() -> Column:
    return regexp_replace(text_or_empty("text"), f"[{ASCII_WHITESPACE}]+", "").cast(
        "binary"
    )


def _sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


def _dedup_sort_key() -> Column:
    """Return a sort key that ranks the row to keep first: longest text, then smallest ``doc_id`` (nulls last)."""
    return struct(
        (-length(text_or_empty("text"))).alias("brevity"),
        isnull("doc_id").alias("unnamed"),
        "doc_id",
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    return docs.select(
        row_address(docs).alias("row_key"),
        _dedup_sort_key().alias("preference"),
        _sha256(_text_without_whitespace()).alias("sha256"),
    )


def _find_candidate_row_keys(digests: DataFrame, precision: int) -> DataFrame:
    """Return the keys of rows whose fingerprint occurs more than once."""
    num_rows = max(digests.count(), 1)
    num_owners = max(get_shuffle_partitions(digests), num_rows // ROWS_PER_OWNER)
    owned_range = min(num_rows << precision, 2**62) // num_owners + 1
    fingerprints = digests.select(
        "row_key",
        pmod(xxhash64("sha256"), lit(num_owners * owned_range)).alias("value"),
    )
    with Workspace(digests.sparkSession, "fingerprint-exchange") as workspace:
        encoded = fingerprints.mapInArrow(
            partial(_encode_fingerprint_messages, owned_range=owned_range),
            _MESSAGE_SCHEMA,
        )
        messages = workspace.store(
            encoded.withColumn("message", monotonically_increasing_id())
        )
        messages_by_owner = messages.select("owner", "message", "payload").groupBy(
            "owner"
        )
        replies = messages_by_owner.applyInArrow(
            _build_duplicate_bitmaps, "message long, bitmap array<long>"
        )
        flagged_keys_expr = "filter(row_keys, (key, i) -> getbit(bitmap[shiftright(slots[i], 6)], slots[i] & 63) = 1)"
        candidates = messages.join(replies, "message").select(
            explode(expr(flagged_keys_expr)).alias("row_key")
        )
        return store(candidates, "suspects")


def _encode_fingerprint_messages(
    batches: Iterable[pa.RecordBatch], owned_range: int
) -> Iterator[pa.RecordBatch]:
    """Encode one message per owner for each batch. Row keys and their payload slots are not sent to the owner."""
    for batch in rebatch(batches, ROWS_PER_SENDER):
        batch = batch.sort_by("value")
        values = batch["value"].to_numpy()
        distinct, counts = np.unique(values, return_counts=True)
        # Two occurrences are enough to detect a duplicate; the cap prevents skew from large duplicate groups.
        capped_values = np.repeat(distinct, np.minimum(counts, 2))
        owners, row_counts = np.unique(values // owned_range, return_counts=True)
        starts = np.searchsorted(capped_values, owners * owned_range)
        slots = np.searchsorted(capped_values, values) - np.repeat(starts, row_counts)
        yield pa.record_batch(
            {
                "owner": owners,
                "payload": [
                    golomb.encode(part % owned_range)
                    for part in np.split(capped_values, starts[1:])
                ],
                "row_keys": to_lists(
                    batch["row_key"].to_numpy(), counts_to_offsets(row_counts)
                ),
                "slots": to_lists(
                    slots.astype(np.int32), counts_to_offsets(row_counts)
                ),
            }
        )


def _build_duplicate_bitmaps(inbox: pa.Table) -> pa.Table:
    """Build a bitmap of 64-bit words for each message that contains a duplicate fingerprint."""
    fingerprints = [golomb.decode(payload) for payload in inbox["payload"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(fingerprints), return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(
        counts[inverse] > 1, np.cumsum([len(values) for values in fingerprints])[:-1]
    )
    bitmaps = [
        np.packbits(np.pad(mask, (0, -len(mask) % 64)), bitorder="little").view("<i8")
        for mask in duplicate_masks
    ]
    replies = pa.table(
        {"message": inbox["message"], "bitmap": pa.array(bitmaps, pa.list_(pa.int64()))}
    )
    return replies.filter(pa.array([bool(mask.any()) for mask in duplicate_masks]))
