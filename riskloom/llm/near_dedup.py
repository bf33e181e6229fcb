"""Near-duplicate detection with DartMinHash signatures and locality-sensitive hashing (LSH).

Two documents share an edge when the count-weighted Jaccard similarity of their word shingles reaches the threshold.
Clusters are the connected components. Signatures only generate candidates; every edge is verified on the full texts.

1. Documents with identical shingles are deduplicated. The rest are bucketed by signature band, and those that share
   any bucket are assigned to *blocks* of bounded size that co-locate similar documents.
2. Each block compares its own documents, and is *probed* by the first document of every bucket represented in it.
   This takes linear work and resolves a group of near copies of any size. Hot blocks are salted to spread their
   probes across tasks.
3. Buckets that still span several clusters are split into tiles that compare signatures across clusters. Close
   signatures trigger further probes. Buckets are never truncated, and pairs within a bucket's largest cluster are
   skipped.
4. Widely shared boilerplate produces hot buckets of dissimilar documents. Their members are re-bucketed by their
   rarest shingles, which loses no edges (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). Length and
   positional filters (Xiao et al., 2008) then prune documents that cannot match any other in the bucket.

A text shorter than a shingle counts as one shingle, so all null, empty and blank texts form one cluster. Rows that
share an id are treated as one document, which can match on any of its texts. Rows with a null id never match and are
kept. Texts are never truncated, extra columns may have any names, and empty input produces an empty result.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    first,
    length,
    lit,
    max_by,
    row_number,
    struct,
    xxhash64,
)

from riskloom.llm import near_dedup_tasks as tasks
from riskloom.llm.columns import select_id_and_text, text_or_empty
from riskloom.llm.components import find_connected_components, with_component
from riskloom.llm.joins import (
    join_skewed_with_counts,
    join_skewed,
    join_wide,
    get_shuffle_partitions,
)
from riskloom.llm.words import limit_arrow_batch_size
from riskloom.operators.lookup import Lookup
from riskloom.sources.scratch import Workspace, store

# Per-document overhead added to the shingle count, so that blocks of very short texts stay bounded too.
DOCUMENT_WEIGHT = 200
SCREEN_DEVIATIONS = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings. The default bands miss about three in a million pairs at the threshold.

    The last four fields only tune performance: shingles per block, rows per tile side, the number of documents outside
    a bucket's largest cluster at which the bucket counts as hot, and probes per task for a block.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_weight: int = 200_000
    tile_rows: int = 1_000
    crowd_rows: int = 500
    party_rows: int = 250

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "The threshold must be in (0, 1], and shingles and bands must not be empty"
            )

    @property
    def signature_length(self) -> int:
        return self.bands * self.band_rows

    @property
    def min_agreement(self) -> int:
        """Minimum matching signature positions. About one in a million pairs at the threshold falls below this."""
        expected = self.signature_length * self.threshold
        return math.floor(
            expected - SCREEN_DEVIATIONS * math.sqrt(expected * (1 - self.threshold))
        )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (its cluster's smallest id) and ``kept`` (the two are equal) per input row."""
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_id_and_text(docs)
    with Workspace(docs.sparkSession, "near-dedup") as workspace:
        roots = _NearDuplicateSearch(config, workspace).classes(
            texts.filter("doc_id IS NOT NULL")
        )
        clustered = with_component(texts.select("doc_id"), "doc_id", roots)
        return store(
            clustered.selectExpr(
                "doc_id", "component AS class_id", "doc_id <=> component AS kept"
            ),
            "classes",
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, breaking ties by longest text."""
    clustered = find_near_duplicates(docs, config).filter("doc_id IS NOT NULL")
    duplicate_ids = Lookup.of(
        clustered.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1"),
        ["doc_id"],
    )
    unique_docs = join_wide(docs, col("doc_id"), duplicate_ids, "left_anti")
    tied_ids = Lookup.of(duplicate_ids.table.filter("kept"), ["doc_id"])
    if not tied_ids.row_count:
        return unique_docs
    text = text_or_empty("text")
    tied_rows = join_wide(docs, col("doc_id"), tied_ids, "left_semi").select(
        "doc_id", struct(length(text), text).alias("merit"), struct("*").alias("row")
    )
    return unique_docs.union(
        tied_rows.groupBy("doc_id")
        .agg(max_by("row", "merit").alias("row"))
        .select("row.*")
    )


@dataclass(frozen=True)
class _NearDuplicateSearch:
    similarity: SimilarityConfig
    work: Workspace

    def classes(self, texts: DataFrame) -> DataFrame:
        """Map each non-root document to its root, the smallest id in its cluster."""
        sketches, duplicate_edges = self._fold_copies(self._sketch(texts))
        members = self._shared_buckets(
            sketches.select("doc_id", explode("buckets").alias("bucket"))
        )
        assigned = join_wide(
            texts, col("doc_id"), self._place_in_blocks(members, sketches), "inner"
        )
        block_docs = self.work.store(assigned.distinct())
        assignments = block_docs.drop("text")

        first_probes = (
            members.join(assignments, "doc_id")
            .select(col("first_id").alias("doc_id"), "block")
            .distinct()
        )
        edges = self._compare(
            block_docs, self.work.store(first_probes), block_docs, among_residents=True
        )
        roots = find_connected_components(edges, self.work)

        # Each bucket's first document has been compared with all the others, so buckets of two are already resolved.
        unresolved = self._unsettled(members.filter("size > 2"), roots)
        is_hot = col("outsiders") >= self.similarity.crowd_rows
        if not unresolved.filter(is_hot).isEmpty():
            rebucketed = self._rare_shingle_buckets(
                block_docs.join(unresolved.filter(is_hot), "doc_id", "left_semi")
            )
            unresolved = unresolved.filter(~is_hot).unionByName(
                self._unsettled(rebucketed, roots)
            )
        candidates = unresolved.join(assignments, "doc_id").join(
            sketches.select("doc_id", "signature"), "doc_id"
        )
        probes = self.work.store(self._screen(candidates).distinct())
        index_docs = block_docs.join(probes.select("block").distinct(), "block")
        extra_edges = self._compare(
            index_docs, probes, block_docs, among_residents=False
        )
        return find_connected_components(
            roots.union(extra_edges).union(duplicate_edges), self.work
        )

    def _sketch(self, texts: DataFrame) -> DataFrame:
        sketch = partial(
            tasks.sketch,
            shingle_words=self.similarity.shingle_words,
            bands=self.similarity.bands,
            length=self.similarity.signature_length,
        )
        schema = "doc_id long, digest binary, weight long, signature binary, buckets array<long>"
        return self.work.store(texts.mapInArrow(sketch, schema))

    def _fold_copies(self, sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Deduplicate sketches by digest, keeping the smallest id. Also return edges from each duplicate to that id."""
        aggs = (first(name).alias(name) for name in ("weight", "signature", "buckets"))
        deduped = sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *aggs
        )
        canonical = self.work.store(deduped)
        duplicated = canonical.filter("copies > 1").select(
            "digest", "copies", col("doc_id").alias("original")
        )
        edges = join_skewed_with_counts(
            sketches.select("digest", "doc_id"),
            duplicated,
            "digest",
            "doc_id",
            col("copies"),
        )
        return canonical, edges.select("doc_id", "original")

    def _shared_buckets(self, members: DataFrame) -> DataFrame:
        """Drop singleton buckets and add the bucket's ``size`` and ``first_id`` to each remaining member."""
        buckets = members.groupBy("bucket").agg(
            count("*").alias("size"), F.min("doc_id").alias("first_id")
        )
        shared = self.work.store(buckets.filter("size > 1"))
        return self.work.store(
            join_skewed_with_counts(members, shared, "bucket", "doc_id", col("size"))
        )

    def _place_in_blocks(self, members: DataFrame, sketches: DataFrame) -> Lookup:
        """Assign each document to a block by the ``first_id`` of its largest bucket, salting oversized groups."""
        anchors = members.groupBy("doc_id").agg(
            F.max(struct("size", "first_id"))["first_id"].alias("anchor")
        )
        weighted = self.work.store(
            anchors.join(sketches.select("doc_id", "weight"), "doc_id")
        )
        n_blocks = ceil(
            F.sum(col("weight") + DOCUMENT_WEIGHT) / self.similarity.block_weight
        )
        sized = join_skewed(
            weighted,
            weighted.groupBy("anchor").agg(n_blocks.alias("shares")),
            "anchor",
            "doc_id",
        )
        assignments = sized.selectExpr(
            "doc_id", "xxhash64(anchor, pmod(xxhash64(doc_id), shares)) AS block"
        )
        return Lookup.of(assignments, ["doc_id"])

    def _visitors(self, probes: DataFrame, block_docs: DataFrame) -> DataFrame:
        """Join each probe to its document's text, dropping probes of the document's own block."""
        probe_docs = join_skewed(
            probes, block_docs.withColumnRenamed("block", "home"), "doc_id", "block"
        )
        return probe_docs.filter("block <> home").drop("home")

    def _compare(
        self,
        index_docs: DataFrame,
        probes: DataFrame,
        block_docs: DataFrame,
        among_residents: bool,
    ) -> DataFrame:
        """Return edges from matching probes, and optionally the indexed documents, against their block's index."""
        n_salts = ceil(count("*") / self.similarity.party_rows).alias("parties")
        hot_blocks = Lookup.of_few(
            probes.groupBy("block").agg(n_salts).filter("parties > 1"), ["block"]
        )
        probe_docs = self._visitors(probes, block_docs)
        combined = index_docs.withColumn("visits", lit(False)).unionByName(
            probe_docs.withColumn("visits", lit(True))
        )
        if hot_blocks.row_count:
            salts_expr = "if(visits, array(pmod(xxhash64(doc_id, block), parties)), sequence(0, parties - 1))"
            salted = hot_blocks.join(combined).withColumn(
                "party", explode_outer(expr(salts_expr))
            )
            combined = salted.withColumn("block", xxhash64("block", "party")).drop(
                "party", "parties"
            )
        compare = partial(
            tasks.compare_in_blocks,
            shingle_words=self.similarity.shingle_words,
            threshold=self.similarity.threshold,
            among_residents=among_residents,
        )
        by_block = combined.repartition(
            get_shuffle_partitions(index_docs), "block"
        ).sortWithinPartitions("block", "visits")
        return by_block.mapInArrow(compare, "doc_id long, partner long")

    def _unsettled(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        """Return members of multi-cluster buckets, with the ``largest`` cluster and the counts in and outside it."""
        clustered = self.work.store(
            with_component(members.select("bucket", "doc_id"), "doc_id", roots)
        )
        cluster_sizes = clustered.groupBy("bucket", "component").count()
        buckets = cluster_sizes.groupBy("bucket").agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            F.max("count").alias("insiders"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        unresolved = self.work.store(buckets.filter("outsiders > 0"))
        return self.work.store(
            join_skewed_with_counts(
                clustered, unresolved, "bucket", "doc_id", expr("insiders + outsiders")
            )
        )

    def _rare_shingle_buckets(self, docs: DataFrame) -> DataFrame:
        """Apply a prefix filter: bucket documents by enough of their rarest shingles that similar pairs share a bucket.

        The overlap of two documents is at most the ``rank``, in either one, of their rarest shared shingle. This gives
        each document an upper bound, ``room``, on the weight of a match.
        """
        hash_shingles = partial(
            tasks.list_columns, shingle_words=self.similarity.shingle_words
        )
        hashed = docs.mapInArrow(hash_shingles, "doc_id long, columns array<long>")
        texts = self.work.store(
            hashed.selectExpr(
                "*", "size(columns) AS weight", "xxhash64(columns) AS content"
            )
        )
        shingles = texts.withColumn("bucket", explode("columns")).drop("columns")
        # Shingles unique to one document are the rarest, so they count towards its weight but need no rank.
        by_frequency = Window.partitionBy("doc_id", "content").orderBy(
            desc("size"), "bucket"
        )
        ranked = self._shared_buckets(shingles).withColumn(
            "rank", row_number().over(by_frequency)
        )
        rank = col("rank")
        weight = col("weight")
        threshold = self.similarity.threshold - tasks.ROUNDING_TOLERANCE
        max_weight = (rank * (1 + 1 / threshold) - weight).alias("room")
        prefixes = self.work.store(
            ranked.filter(rank >= weight * threshold).select(
                "bucket", "doc_id", "weight", max_weight
            )
        )
        agg_exprs = (
            "min(weight) AS least_weight",
            "max(room) AS most_room",
            "count(*) AS size",
        )
        bounds = prefixes.groupBy("bucket").agg(*map(expr, agg_exprs))
        candidate_buckets = self.work.store(
            bounds.filter("size > 1 AND least_weight <= most_room")
        )
        members = join_skewed_with_counts(
            prefixes, candidate_buckets, "bucket", "doc_id", col("size")
        )
        return members.filter("least_weight <= room AND weight <= most_room")

    def _screen(self, members: DataFrame) -> DataFrame:
        """Return the block probes found by comparing signatures in tiles.

        Each bucket is split into shards, and a tile is a pair of shards. Documents outside the largest cluster fill
        the first shards, which are paired with every shard of the bucket.
        """
        n_minor = f"ceil(outsiders / {self.similarity.tile_rows})"
        n_major = f"ceil(insiders / {self.similarity.tile_rows})"
        shard = f"if(component = largest, {n_minor} + pmod(xxhash64(doc_id), {n_major}), pmod(xxhash64(doc_id), {n_minor}))"
        paired_shard = f"explode(sequence(0, {n_minor} + if(component = largest, 0, {n_major}) - 1))"
        tiled = members.selectExpr(
            "*", f"{shard} AS own", f"{paired_shard} AS met"
        ).selectExpr(
            "xxhash64(bucket, least(own, met), greatest(own, met)) AS tile",
            "own <= met AS seeks",
            *("doc_id", "block", "component", "signature"),
        )
        screen = partial(
            tasks.screen_tiles, min_agreement=self.similarity.min_agreement
        )
        by_tile = tiled.repartition(
            get_shuffle_partitions(members), "tile"
        ).sortWithinPartitions("tile")
        return by_tile.mapInArrow(screen, "doc_id long, block long")
