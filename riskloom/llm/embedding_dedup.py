"""Near-duplicate embedding detection using product quantisation with exact cosine reranking.

1. Fit a quantiser on a bounded sample, using held-out rows to calibrate the number of inverted lists to probe.
2. Before any shuffle, group vectors within a quarter of the threshold angle of a leader into a *bundle*. All members
   match each other, so links in a large group of near-duplicates are counted without enumerating pairs.
3. Concatenate the lists and split them into equal-sized shards, so large lists span shards and small lists share one.
   Each tile contains one shard and a bounded subset of the bundles that probe it. Table lookups on the PQ codes
   generate candidates, which are verified with double-precision cosine similarity.
4. Use the triangle inequality to accept or reject whole bundle pairs. If it is inconclusive, compare their members.

Pairs below the threshold are never linked. A pair above it is missed only if neither probes the other's list.
Null, empty and zero vectors, vectors with a null or non-finite component, and rows with a null id are never linked.
Shorter vectors are zero-padded. Rows that share an id are deduplicated to the maximum valid vector.
The index uses the typical vector dimension; much longer vectors are truncated for indexing but compared in full.
Extra columns are ignored, and empty input produces an empty result.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    ceil,
    col,
    explode,
    expr,
    floor,
    from_json,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from riskloom.conventions import DEFAULT_SEED
from riskloom.llm import embedding_dedup_tasks as tasks
from riskloom.llm.arrays import counts_to_offsets
from riskloom.llm.components import find_connected_components, with_component
from riskloom.llm.joins import (
    join_skewed_with_counts,
    join_skewed,
    join_wide,
    get_shuffle_partitions,
)
from riskloom.llm.product_quantizer import SUBSPACE_WIDTH, ProductQuantizer
from riskloom.llm.sampling import bounded_sample
from riskloom.operators.lookup import Lookup
from riskloom.sources.scratch import Workspace, store


@dataclass(frozen=True)
class VectorSearch:
    """Configuration for the embedding similarity search.

    ``recall`` is the target for pairs exactly at ``threshold``; more similar pairs have higher recall. A recall of 1
    probes every list, which finds all pairs but takes quadratic time.

    The quantiser is fitted on at most ``sample_rows`` vectors, some of which are held out to calibrate the probe count.
    The number of lists is the square root of the row count, capped at one per eight training rows, so increase the
    sample size for billions of vectors. ``shard_values`` limits the total vector components per shard; a tile holds
    four times as many query components.
    """

    threshold: float = 0.9
    recall: float = 0.99
    sample_rows: int = 32_768
    shard_values: int = 2**19
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall <= 1):
            raise ValueError("The threshold must be in (0, 1) and the recall in (0, 1]")


def find_embedding_duplicates(
    embeddings: DataFrame, search: VectorSearch = VectorSearch()
) -> DataFrame:
    """Cluster near-duplicates in a DataFrame with ``vec_id`` and ``embedding`` columns.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row. ``n_links`` is the number of
    other vectors linked directly, and ``component_id`` is the smallest id in the connected component.
    """
    ids = embeddings.select(col("vec_id").cast("long").alias("vec_id"))
    with Workspace(embeddings.sparkSession, "embedding-dedup") as workspace:
        vectors = workspace.store(_select_valid_vectors(embeddings))
        typical_length_expr = (
            "least(percentile_approx(size(vector), 0.99), ceil(2 * avg(size(vector))))"
        )
        count, length = vectors.selectExpr("count(*)", typical_length_expr).first()
        if count:
            clustered = _cluster_vectors(
                vectors,
                _fit_quantizer(vectors, count, length, search),
                search,
                workspace,
            )
        else:
            clustered = vectors.selectExpr(
                "vec_id", "0L AS links", "vec_id AS component"
            )
        result = ids.join(clustered, "vec_id", "left").selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
        )
        return store(
            result.withColumn("kept", expr("vec_id <=> component_id")),
            "embedding-components",
        )


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    is_float32 = (
        embeddings.schema["embedding"].dataType.simpleString() == "array<float>"
    )
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    # Spark sorts NaN above infinity, and array_max and array_min ignore null elements.
    max_abs = greatest(array_max(vector), -array_min(vector))
    is_valid = (
        (max_abs > 0)
        & (max_abs < float("inf"))
        & (F.size(array_compact(vector)) == F.size(vector))
    )
    vec_id = col("vec_id").cast("long").alias("vec_id")
    rows_with_id = embeddings.filter("vec_id IS NOT NULL")
    vectors = rows_with_id.filter(is_valid).select(vec_id, vector.alias("vector"))
    duplicate_ids = Lookup.of_few(
        rows_with_id.groupBy(vec_id).count().filter("count > 1").drop("count"),
        ["vec_id"],
    )
    if not duplicate_ids.row_count:
        return vectors
    unique, duplicates = (
        join_wide(vectors, col("vec_id"), duplicate_ids, how)
        for how in ("left_anti", "left_semi")
    )
    return unique.union(duplicates.groupBy("vec_id").agg(F.max("vector")))


def _fit_quantizer(
    vectors: DataFrame, count: int, length: int, search: VectorSearch
) -> ProductQuantizer:
    sample = bounded_sample(
        vectors, "vec_id", search.sample_rows, search.seed
    ).toArrow()
    normalized = tasks.UnitVectors(
        sample["vector"], math.ceil(length / SUBSPACE_WIDTH) * SUBSPACE_WIDTH
    ).heads
    return ProductQuantizer.fit(
        normalized, math.isqrt(count), search.threshold, search.recall, search.seed
    )


def _cluster_vectors(
    vectors: DataFrame,
    quantizer: ProductQuantizer,
    search: VectorSearch,
    workspace: Workspace,
) -> DataFrame:
    """Return the link count (``links``) and connected ``component`` of each valid vector."""
    vector_type = vectors.schema["vector"].dataType.simpleString()
    bundles = workspace.store(
        vectors.mapInArrow(
            partial(
                tasks.index_bundles, quantizer=quantizer, threshold=search.threshold
            ),
            f"bundle long, vector {vector_type}, weight long, radius double, home int, probes array<int>,"
            f"codes binary, error double, member_ids array<long>, member_vectors array<{vector_type}>",
        )
    )
    tiles = _build_tiles(
        bundles.drop("member_ids", "member_vectors"), quantizer, search, workspace
    )
    matches = workspace.store(
        tiles.groupBy("shard", "share").applyInArrow(
            lambda tile: tasks.search_tile(tile, quantizer, search.threshold),
            "bundle long, partner long, links long",
        )
    )
    bundle_links = matches.filter("links IS NOT NULL")
    member_links = workspace.store(
        _compare_members(
            matches.filter("links IS NULL"), bundles, quantizer, search.threshold
        )
    )
    roots = find_connected_components(
        bundle_links.select("bundle", "partner").union(
            member_links.select("bundle", "partner")
        ),
        workspace,
    )

    shared_counts = bundle_links.groupBy("bundle").agg(
        F.sum("links").alias("shared_links")
    )
    members = with_component(
        bundles.join(shared_counts, "bundle", "left"), "bundle", roots
    ).withColumn("vec_id", explode("member_ids"))
    with_counts = members.join(
        member_links.groupBy("vec_id").agg(F.sum("links").alias("own_links")),
        "vec_id",
        "left",
    )
    links_expr = (
        "weight - 1 + coalesce(shared_links, 0) + coalesce(own_links, 0) AS links"
    )
    return with_counts.selectExpr("vec_id", links_expr, "component")


def _build_tiles(
    bundles: DataFrame,
    quantizer: ProductQuantizer,
    search: VectorSearch,
    workspace: Workspace,
) -> DataFrame:
    """Replicate each encoded bundle to all tiles of its shard, and send it as a query to one tile per probed shard."""
    num_lists, width = quantizer.centres.shape
    list_sizes = np.zeros(num_lists, np.int64)
    for list_id, size in bundles.groupBy("home").count().collect():
        list_sizes[list_id] = size
    offsets = counts_to_offsets(list_sizes)
    shard_rows = max(search.shard_values // width, 1)

    def route_bundles(*columns: str) -> DataFrame:
        schema = bundles.select(
            *columns, lit(0).cast("long").alias("shard"), "probes"
        ).schema
        route = partial(tasks.route_queries, starts=offsets, shard_rows=shard_rows)
        return bundles.select(*columns, "probes").mapInArrow(route, schema)

    starts = from_json(lit(str(offsets.tolist())), "array<long>")
    home_list = col("home")
    position = starts[home_list] + pmod(
        xxhash64("bundle"), starts[home_list + 1] - starts[home_list]
    )
    indexed = bundles.withColumn("shard", floor(position / shard_rows))
    query_counts = (
        route_bundles("bundle")
        .groupBy("shard")
        .count()
        .withColumn("shares", ceil(col("count") / (4 * shard_rows)))
    )
    tile_counts = workspace.store(
        query_counts.join(indexed.select("shard").distinct(), "shard")
    )
    combined = indexed.unionByName(
        route_bundles("bundle", "vector", "weight", "radius", "home"),
        allowMissingColumns=True,
    )
    joined = join_skewed_with_counts(
        combined, tile_counts, "shard", "bundle", col("count")
    ).drop("count")
    tile_index = expr(
        "explode(if(codes IS NULL, array(pmod(hash(bundle), shares)), sequence(0, shares - 1)))"
    )
    return (
        joined.withColumn("share", tile_index)
        .drop("shares")
        .repartition(get_shuffle_partitions(bundles), "shard", "share")
    )


def _compare_members(
    pairs: DataFrame, bundles: DataFrame, quantizer: ProductQuantizer, threshold: float
) -> DataFrame:
    members = bundles.select("bundle", "member_ids", "member_vectors")
    with_left = join_skewed(
        pairs.drop("links"),
        members.toDF("bundle", "ids", "vectors"),
        "bundle",
        "partner",
    )
    with_both = join_skewed(
        with_left,
        members.toDF("partner", "partner_ids", "partner_vectors"),
        "partner",
        "bundle",
    )
    compare = partial(
        tasks.compare_members, width=quantizer.centres.shape[1], threshold=threshold
    )
    return with_both.mapInArrow(
        compare, "bundle long, partner long, vec_id long, links long"
    )
