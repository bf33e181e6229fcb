"""Split Arrow batches of texts into words and hashed n-grams using vectorized operations."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from riskloom.llm.arrays import GOLDEN_GAMMA, counts_to_offsets, concat_ranges, mix64

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
MAX_SLICE_BYTES = 2**20
# Per-row overhead added to the text size, so that slices of empty texts are bounded too.
ROW_BYTES = 2**10


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless the session already sets a size.

    Each task holds several off-heap copies of a batch, which takes hundreds of megabytes at Spark's default size.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def slices_by_size(
    texts: pa.Array, target_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Return consecutive row slices of about ``target_bytes`` each to bound memory use. Texts are never split."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + ROW_BYTES, dtype=np.int64)
        // target_bytes
    )
    starts = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, starts, starts[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by the size of its ``text`` column, using :func:`slices_by_size`."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slices_by_size(batch["text"], target_bytes)
        )


def _split_at_unicode_space(texts: pa.Array) -> pa.Array:
    # Trim first: after a trailing space Arrow reads past the text, and keeps the space if it finds invalid UTF-8 there.
    return pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(texts))


def split_words(
    texts: pa.Array, split_fn=_split_at_unicode_space
) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return the flattened words with each text's offsets into them."""
    word_lists = split_fn(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty),
        counts_to_offsets(non_empty)[
            counts_to_offsets(word_lists.value_lengths().to_numpy())
        ],
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text that is stable across processes."""
    return pd.util.hash_array(
        texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False), categorize=False
    )


def ngram_hashes(
    token_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every n-gram of ``width`` tokens in each row. A shorter row produces a single hash of all its tokens."""
    counts = np.diff(offsets)
    starts = offsets[:-1] + width * np.arange(len(counts))
    padded = np.zeros(len(token_hashes) + width * (len(counts) + 1), np.uint64)
    padded[concat_ranges(starts, counts)] = token_hashes
    rolling_hashes = np.full(len(padded) - width, width, np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + padded[shift : shift + len(rolling_hashes)]
        )
    ngram_counts = np.maximum(counts - width + 1, 1)
    return mix64(
        rolling_hashes[concat_ranges(starts, ngram_counts)]
    ), counts_to_offsets(ngram_counts)
