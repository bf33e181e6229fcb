"""Mix sources to target weights by upsampling or downsampling their documents.

Word counts are summed per source and the budget is allocated by weight. A source's sampling rate is its target divided
by its size. Each document is emitted ``floor(rate)`` times, plus once if its hash is below the rate's fractional part.

Null is treated as a regular source. Sources with no positive weight or no words are not sampled. Sampling depends only
on the seed, id and word count, so it is deterministic and treats duplicate rows identically.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    expr,
    floor,
    least,
    lit,
    posexplode_outer,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from riskloom.conventions import DEFAULT_SEED
from riskloom.llm.columns import ASCII_WHITESPACE, text_or_empty, uniform_hash
from riskloom.llm.joins import get_shuffle_partitions
from riskloom.operators.lookup import Lookup
from riskloom.operators.running import row_numbers
from riskloom.sources.scratch import materialize, store


@dataclass(frozen=True)
class Mixture:
    """Configuration for mixing sources.

    ``weights`` has ``source`` and ``weight`` columns; multiple weights for the same source are summed. ``budget`` is
    the output size as a multiple of the corpus size. Each source is repeated at most ``max_repeats`` times, and any
    shortfall is redistributed to the other sources by weight.
    """

    weights: DataFrame
    budget: float = 1.0
    max_repeats: float = 4.0
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not (self.budget >= 0 and 0 < self.max_repeats < float("inf")):
            raise ValueError(
                "The budget must not be negative, and max_repeats must be positive and finite"
            )


def assign_cyclic_weights(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    numbered = row_numbers(
        docs.select(_source_column()).distinct(), [], ["source IS NULL", "source"]
    )
    weight_index = ((col("row_number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source",
        lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies`` per input row."""
    sizes = store(_count_document_words(docs), "document-sizes")
    with_rates = _compute_sampling_rates(sizes, mixture).join(sizes, "inner")
    return with_rates.select(
        *sizes.columns, "source_size", "target", _copy_count(mixture).alias("copies")
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Replicate each row by its :func:`plan_mix` copy count and shuffle the result deterministically.

    Each copy is ordered by its own hash, so copies of a document are adjacent only by chance. All input columns are
    preserved regardless of name, and empty input produces an empty result.
    """
    with_rates = _compute_sampling_rates(_count_document_words(docs), mixture).join(
        _count_document_words(docs, struct("*").alias("row")), "inner"
    )
    copies = posexplode_outer(array_repeat(lit(True), _copy_count(mixture).cast("int")))
    # Use an outer explode so the optimizer does not infer a filter that recomputes the word count.
    sampled = with_rates.select("row", copies.alias("copy", "taken")).filter("taken")
    keyed = sampled.select(
        "row",
        xxhash64(lit(mixture.seed), "row.doc_id", "row.text", "copy").alias("place"),
    )
    return (
        keyed.repartition(get_shuffle_partitions(docs), "place")
        .sortWithinPartitions("place")
        .select("row.*")
    )


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _count_document_words(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    word_count = regexp_count(text_or_empty("text"), lit(f"[^{ASCII_WHITESPACE}]+"))
    return docs.select(
        "doc_id",
        _source_column(),
        word_count.cast("long").alias("size"),
        *extra_columns,
    )


def _copy_count(mixture: Mixture) -> Column:
    has_extra_copy = uniform_hash(mixture.seed, "doc_id", "size") < col("rate") - floor(
        "rate"
    )
    return floor("rate") + has_extra_copy.cast("long")


def _compute_sampling_rates(sizes: DataFrame, mixture: Mixture) -> Lookup:
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = col("weight").cast("double")
    weights = mixture.weights.filter((weight > 0) & (weight < float("inf"))).select(
        _source_column(), weight.alias("weight")
    )
    # A union followed by an aggregation acts as a null-safe join on source.
    grouped = totals.unionByName(weights, allowMissingColumns=True).groupBy("source")
    summed = grouped.agg(
        F.sum("source_size").alias("source_size"),
        expr("coalesce(sum(weight), 0D) AS weight"),
    )
    sources = materialize(summed.filter("source_size IS NOT NULL"))
    max_words = col("source_size") * float(mixture.max_repeats)
    target = least(
        max_words, weight * _solve_words_per_weight(sources, max_words, mixture.budget)
    )
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return Lookup.of(
        sources.select(
            "source", "source_size", target.alias("target"), rate.alias("rate")
        ),
        ["source"],
    )


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, budget: float
) -> float:
    """Solve for words per unit weight by water-filling, until the budget is exhausted or every source is capped."""
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= max_words
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, max_words).otherwise(0.0)
        )
        updated = sources.select(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if updated is None or updated <= words_per_weight:
            return words_per_weight
        words_per_weight = updated
