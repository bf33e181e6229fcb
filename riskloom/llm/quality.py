"""A document quality classifier: a naive Bayes SVM (NBSVM) over hashed binary n-gram features.

Features come from lower-cased words and from word shapes such as ``Aa,`` or ``A!!``. A word that repeats the previous
word gets a distinct shape. Shapes generalise to languages and vocabularies missing from the labelled data.
Scores depend only on the text, so identical texts score the same. Every row is scored, including null and empty texts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from riskloom.conventions import DEFAULT_SEED
from riskloom.llm.arrays import to_binary
from riskloom.llm.columns import select_id_and_text, text_or_empty, uniform_hash
from riskloom.llm.nbsvm import NbSvm
from riskloom.llm.sampling import bounded_sample
from riskloom.llm.words import (
    limit_arrow_batch_size,
    hash_texts,
    ngram_hashes,
    slices_by_size,
    split_batches,
    split_words,
)
from riskloom.sources.scratch import Workspace

FEATURE_BITS = 20
WORD_NGRAM_SIZES = (1, 2)
SHAPE_NGRAM_SIZES = (1, 2, 3)
# Replacements for runs of letters and digits in a word shape; all other characters are unchanged.
SHAPE_RULES = ((r"[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0"))


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training the classifier on a uniform sample of the labelled documents.

    The sample is capped at ``max_rows`` documents and ``max_indicators`` features in total, which bounds training
    memory at eight bytes per feature. ``cost`` is the SVM's C parameter, trading hinge loss against regularisation.
    """

    max_rows: int = 20_000
    max_indicators: int = 12_000_000
    cost: float = 1.0
    seed: int = DEFAULT_SEED


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> NbSvm:
    """Train the classifier from ``labels`` with columns ``doc_id`` and ``quality`` (1 good, 0 poor).

    Other label values, unknown or null ids, and ids with conflicting labels are ignored. Duplicate rows count once, and
    only one text is used when an id has several.
    """
    limit_arrow_batch_size(docs.sparkSession)
    valid_labels = labels.select(
        "doc_id", col("quality").cast("int").alias("quality")
    ).filter("quality IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
    )
    feature_rows = []
    targets = []
    feature_budget = config.max_indicators
    with Workspace(docs.sparkSession, "quality-sample") as workspace:
        matched_labels = workspace.store(
            consistent_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        sampled_labels = bounded_sample(
            matched_labels, "doc_id", config.max_rows, config.seed
        )
        examples = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
        features_df = examples.mapInArrow(
            _featurize_batches, "doc_id long, quality double, features binary"
        )
        sample = workspace.store(
            features_df.groupBy("doc_id", "quality").agg(
                F.max("features").alias("features")
            )
        )
        for row in sample.orderBy(
            uniform_hash(config.seed, "doc_id"), "doc_id"
        ).toLocalIterator():
            features = np.frombuffer(row.features, np.int32)
            feature_budget -= len(features)
            if feature_budget < 0:
                break
            feature_rows.append(features)
            targets.append(row.quality == 1)
    return NbSvm.fit(
        feature_rows, np.array(targets, bool), 2**FEATURE_BITS, config.cost, config.seed
    )


def quality_score(model: NbSvm) -> Column:
    """Return the probability, from 0 to 1, that a row's ``text`` is of good quality."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunk_scores = [
            model.probabilities(*ngram_features(texts[row_slice]))
            for row_slice in slices_by_size(texts)
        ]
        return pa.array(np.concatenate([np.zeros(0), *chunk_scores]))

    return score(text_or_empty("text"))


def drop_low_quality(docs: DataFrame, model: NbSvm, min_score: float) -> DataFrame:
    """Return the documents that score at least ``min_score``."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(quality_score(model) >= min_score)


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as a flat array and offsets. Every text has at least one feature."""
    words, offsets = split_words(texts)
    words = words.dictionary_encode()
    word_ids = words.indices.to_numpy()
    shapes = words.dictionary
    for pattern, symbol in SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    word_tokens = hash_texts(pc.utf8_lower(words.dictionary))[word_ids]
    shape_tokens = ~hash_texts(shapes)[word_ids]
    repeat_positions = np.setdiff1d(
        np.flatnonzero(word_ids[1:] == word_ids[:-1]) + 1, offsets
    )
    shape_tokens[repeat_positions] += 1

    row_prefixes = np.arange(len(offsets)) << FEATURE_BITS
    keys = []
    for tokens, ngram_sizes in (
        (word_tokens, WORD_NGRAM_SIZES),
        (shape_tokens, SHAPE_NGRAM_SIZES),
    ):
        for ngram_size in ngram_sizes:
            hashes, starts = ngram_hashes(tokens, offsets, ngram_size)
            keys.append(
                np.repeat(row_prefixes[:-1], np.diff(starts))
                | (hashes >> (64 - FEATURE_BITS)).view(np.int64)
            )
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return (keys & (2**FEATURE_BITS - 1)).astype(np.int32), np.searchsorted(
        keys, row_prefixes
    )


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield batch.select(["doc_id", "quality"]).append_column(
            "features", to_binary(*ngram_features(batch["text"]))
        )
