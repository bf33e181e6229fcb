"""Pack documents into fixed-length training sequences by concatenating and chunking their tokens.

The first pass tokenizes each partition, computes partition-local token offsets and materialises the result. A prefix
sum over the partition totals then gives each document its offset in the global token stream, which the second pass
splits at multiples of the sequence length. Neither pass shuffles tokens, and only the last sequence needs padding.

Every row is packed in input order, regardless of its id: duplicate rows are not removed, and a null or empty text
yields only the end token. Token ids are stored as byte strings of little-endian unsigned 32-bit integers.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from riskloom.llm.arrays import from_binary, counts_to_offsets, concat_ranges, to_binary
from riskloom.llm.columns import select_id_and_text
from riskloom.llm.tokenizing import TOKEN_ID_DTYPE, TokenEncoder
from riskloom.llm.words import limit_arrow_batch_size, split_batches
from riskloom.sources.scratch import store

DEFAULT_LENGTH = 2048
TOKENIZE_BYTES = 2 * 2**20
SPLIT_BATCH_ROWS = 500

_SEGMENT_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_segments(
    docs: DataFrame, encoder: TokenEncoder, end_id: int, length: int = DEFAULT_LENGTH
) -> DataFrame:
    """Return one row per segment, the part of a document that falls within one sequence.

    ``start`` and ``length`` locate the segment among its document's ``doc_tokens`` tokens, which end with ``end_id``.
    ``sequence_id`` and ``offset`` locate it in the output, and ``ids`` holds its token ids.
    """
    if length < 1:
        raise ValueError(f"Sequences must hold at least one token, not {length}")
    limit_arrow_batch_size(docs.sparkSession)
    sc = docs.sparkSession.sparkContext
    # Each worker deserialises a broadcast once, so an encoder stored in it keeps its word cache across tasks.
    tokenize = partial(_tokenize, encoder=encoder, kept=sc.broadcast({}), end_id=end_id)
    tokenized = select_id_and_text(docs).mapInArrow(
        tokenize, "doc_id long, local_end long, ids binary"
    )
    stored = store(tokenized.withColumn("part", spark_partition_id()), "token-ids")
    totals = (
        stored.groupBy("part")
        .agg(F.max("local_end").alias("tokens"))
        .toArrow()
        .sort_by("part")
    )
    part_starts = (
        totals["part"].to_numpy(),
        counts_to_offsets(totals["tokens"].to_numpy()),
    )
    return stored.mapInArrow(
        partial(_split_into_segments, part_starts=part_starts, length=length),
        _SEGMENT_SCHEMA,
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, length: int = DEFAULT_LENGTH
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, unpadded ``n_tokens`` and segment ``boundaries``."""
    grouped = segments.groupBy("sequence_id").agg(
        sort_array(
            collect_list(struct("offset", "doc_id", "start", "length", "ids"))
        ).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = np.array(pad_id, TOKEN_ID_DTYPE).tobytes()
    return grouped.select(
        "sequence_id",
        rpad(token_ids, lit(length * len(padding)), lit(padding)).alias("ids"),
        "n_tokens",
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenize(
    batches: Iterable[pa.RecordBatch],
    encoder: TokenEncoder,
    kept: Broadcast,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    encoder = kept.value.setdefault("encoder", encoder)
    token_count = 0
    for batch in split_batches(batches, TOKENIZE_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "local_end": token_count + offsets[1:],
                "ids": to_binary(ids, offsets),
            }
        )
        token_count += len(ids)


def _split_into_segments(
    batches: Iterable[pa.RecordBatch],
    part_starts: tuple[np.ndarray, np.ndarray],
    length: int,
) -> Iterator[pa.RecordBatch]:
    part_ids, part_offsets = part_starts
    for docs in (
        batch[i : i + SPLIT_BATCH_ROWS]
        for batch in batches
        for i in range(0, len(batch), SPLIT_BATCH_ROWS)
    ):
        ids, offsets = from_binary(docs["ids"], TOKEN_ID_DTYPE)
        doc_ends = (
            part_offsets[np.searchsorted(part_ids, docs["part"].to_numpy())]
            + docs["local_end"].to_numpy()
        )
        doc_starts = doc_ends - np.diff(offsets)
        segment_counts = (doc_ends - 1) // length - doc_starts // length + 1
        doc_indices = np.repeat(np.arange(len(docs)), segment_counts)
        sequence_ids = concat_ranges(doc_starts // length, segment_counts)
        segment_starts = np.maximum(doc_starts[doc_indices], sequence_ids * length)
        segment_lengths = (
            np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * length)
            - segment_starts
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "start": segment_starts - doc_starts[doc_indices],
                "length": segment_lengths,
                "doc_tokens": (doc_ends - doc_starts)[doc_indices],
                "sequence_id": sequence_ids,
                "offset": segment_starts % length,
                "ids": to_binary(ids, counts_to_offsets(segment_lengths)),
            }
        )
