"""Group misspellings and spelling variants under their most likely canonical form.

Two words are *neighbours* if their edit distance is 1: one inserted, deleted or replaced code point. The edit falls in
one half of the longer word, so both words share the other half. Words are therefore grouped into *blocks* by length and
shared half, and each task searches its blocks with a bidirectional FM-index (:mod:`fm_index`). The vocabulary is never
collected or broadcast. Oversized blocks are split recursively in the same way, which prevents skew from common prefixes
or suffixes without missing any pair. Tasks return per-word aggregates rather than pairs.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, length, split, when

from riskloom.llm.arrays import rebatch_by_key
from riskloom.llm.columns import select_id_and_text
from riskloom.llm.fm_index import WordIndex
from riskloom.llm.joins import join_skewed
from riskloom.llm.words import limit_arrow_batch_size
from riskloom.operators.frames import union_all
from riskloom.operators.lookup import Lookup
from riskloom.sources.scratch import Workspace, store

# Body of a regex character class: the ASCII letters and the upper quarter of Latin-1.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"


@dataclass(frozen=True)
class VariantConfig:
    """Thresholds for grouping spelling variants.

    Words need at least ``min_length`` code points and ``min_count`` occurrences. A preferred form must be at least
    ``dominance`` times as frequent as its variant. ``cell_words`` limits the block size and only affects performance.
    """

    min_length: int = 5
    min_count: int = 3
    dominance: float = 2
    cell_words: int = 1000

    def __post_init__(self) -> None:
        if (
            min(self.min_length, self.min_count, self.cell_words) < 1
            or self.dominance <= 1
        ):
            raise ValueError(
                "Lengths, counts and cell sizes must be at least 1, and the dominance above 1"
            )


def word_occurrences(docs: DataFrame, letters: str = LATIN_LETTERS) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of ``letters`` in each full text, lowercasing only A to Z.

    Null and empty texts produce no rows, duplicate rows are not deduplicated, and other columns are ignored.
    """
    runs = explode(split("text", f"[^{letters}]+")).alias("run")
    # lower() is much faster than translate() and gives the same result for ASCII-only words.
    ascii_lower_expr = f"translate(run, '{ascii_uppercase}', '{ascii_lowercase}')"
    lowered = f"if(octet_length(run) = length(run), lower(run), {ascii_lower_expr})"
    return (
        select_id_and_text(docs)
        .select("doc_id", runs)
        .filter("run != ''")
        .selectExpr("doc_id", f"{lowered} AS word")
    )


def group_spelling_variants(
    occurrences: DataFrame, config: VariantConfig = VariantConfig()
) -> DataFrame:
    """Return one row per distinct ``word`` that meets the length and frequency thresholds, with its count ``n``.

    ``n_near`` is its number of neighbours. ``form`` and ``form_n`` are the most frequent neighbour and its count, or
    null if it is below the dominance threshold; ties are broken by code point order. ``root`` is the last word in the
    chain of forms and identifies the group. Null words are skipped, words are never truncated for comparison, other
    columns are ignored, and empty input gives an empty result.
    """
    word_counts = (
        occurrences.filter(length("word") >= config.min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    limit_arrow_batch_size(occurrences.sparkSession)
    with Workspace(occurrences.sparkSession, "spelling") as workspace:
        vocabulary = workspace.store(word_counts.filter(col("n") >= config.min_count))
        blocks = (
            _build_candidate_blocks(vocabulary, config.cell_words, workspace)
            .repartition("cell")
            .sortWithinPartitions("cell")
        )
        matches = blocks.mapInArrow(
            _search, "word string, n long, n_near long, best_n long, best string"
        )
        best = expr(
            "min(struct(-best_n AS rarity, best AS word)) FILTER (WHERE best IS NOT NULL) AS best"
        )
        merged = (
            union_all([matches, vocabulary])
            .groupBy("word", "n")
            .agg(F.sum("n_near").alias("n_near"), best)
        )
        is_dominant = -col("best.rarity") >= col("n") * config.dominance
        form_columns = {
            "form": when(is_dominant, col("best.word")),
            "form_n": when(is_dominant, -col("best.rarity")),
        }
        words = workspace.store(
            merged.withColumns(form_columns).drop("best").fillna(0, "n_near")
        )
        with_roots = words.join(_resolve_roots(words, workspace), "word", "left")
        columns = (
            "word",
            "form",
            "coalesce(root, word) AS root",
            "n",
            "n_near",
            "form_n",
        )
        return store(with_roots.selectExpr(*columns), "spelling-variants")


def _build_candidate_blocks(
    vocabulary: DataFrame, max_block_size: int, workspace: Workspace
) -> DataFrame:
    """Assign each word to every block where it could match a neighbour, as either the longer or the shorter word.

    The blocking key ``cell`` groups words that match outside positions [``low``, ``high``) of a word of ``span`` code
    points. A block one position wide cannot be split, and does not need to be: it has at most one word per letter.
    """
    spans = vocabulary.selectExpr(
        "word", "n", "explode(array(length(word), length(word) + 1)) AS span"
    )
    final_blocks = []
    blocks = _split_blocks(spans.selectExpr("*", "0 AS low", "span AS high"))
    while True:
        sizes = blocks.filter("high - low > 1").groupBy("cell").count()
        oversized = Lookup.of_few(
            sizes.filter(col("count") > max_block_size).select("cell"), ["cell"]
        )
        if not oversized.row_count:
            return union_all([*final_blocks, blocks])
        final_blocks.append(oversized.join(blocks, "left_anti"))
        blocks = _split_blocks(workspace.store(oversized.join(blocks, "left_semi")))


def _split_blocks(blocks: DataFrame) -> DataFrame:
    midpoint = "int((low + high) DIV 2)"
    halves = f"inline(array(struct(low, {midpoint} AS high), struct({midpoint} AS low, high)))"
    block_key = (
        "xxhash64(span, low, high, left(word, low), right(word, span - high)) AS cell"
    )
    return (
        blocks.selectExpr("word", "n", "span", halves)
        .filter("low < high")
        .selectExpr("*", block_key)
    )


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's neighbour count and best neighbour within each batch of complete blocks."""
    for table, groups in rebatch_by_key(batches, "cell"):
        sizes = np.array([group.stop - group.start for group in groups])
        rows = table.filter(np.repeat(sizes > 1, sizes))
        if not len(rows):
            continue
        # Rank by descending count, then by word, so that the best neighbour has the lowest index.
        ranked = rows.group_by(["word", "n"], use_threads=False).aggregate([])
        ranked = (
            ranked.sort_by([("n", "descending"), ("word", "ascending")])
            .combine_chunks()
            .to_batches()[0]
        )
        query_rows = rows.filter(pc.equal(pc.utf8_length(rows["word"]), rows["span"]))
        queries = (
            pc.index_in(query_rows["word"], ranked["word"]),
            query_rows["low"],
            query_rows["high"],
        )
        pairs = WordIndex(ranked["word"].to_pylist()).neighbours(
            *(column.to_numpy() for column in queries)
        )

        counts = np.bincount(pairs.ravel(), minlength=len(ranked))
        best_ranks = np.full(len(ranked), len(ranked))
        np.minimum.at(best_ranks, pairs.ravel(), pairs[::-1].ravel())
        matched = ranked.filter(counts > 0)
        best_neighbours = ranked.take(best_ranks[counts > 0])
        columns = (
            matched["word"],
            matched["n"],
            counts[counts > 0],
            best_neighbours["n"],
            best_neighbours["word"],
        )
        yield pa.record_batch(list(columns), ["word", "n", "n_near", "best_n", "best"])


def _resolve_roots(words: DataFrame, workspace: Workspace) -> DataFrame:
    """Find the ``root`` of every word that has a form by pointer jumping, which doubles the distance each iteration."""
    pointers = words.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    while not (active := pointers.filter("moved")).isEmpty():
        next_hops = pointers.selectExpr("word AS root", "root AS beyond")
        joined = join_skewed(active, next_hops, "root", "word", "left")
        updated = joined.selectExpr(
            "word", "coalesce(beyond, root) AS root", "beyond IS NOT NULL AS moved"
        )
        pointers = workspace.store(union_all([pointers.filter("NOT moved"), updated]))
    return pointers.drop("moved")
