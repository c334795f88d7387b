"""Cluster near-duplicate texts by the weighted Jaccard similarity of their word shingles.

1. Exact duplicates are reduced to one text, whose BagMinHash signature is split into LSH bands.
2. Texts that share a band are each compared with one of them, the bucket's pivot. This resolves
   nearly all of a near-duplicate group in linear time.
3. If a bucket still spans several clusters, texts outside its largest cluster are compared with all
   others, in tiles. In large buckets, a first pass against a single block merges most of them.

Bucket sizes are not capped, so the result is the same as verifying every candidate pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    first,
    inline,
    lit,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from hailgrid.llm.arrays import (
    matrix_to_list_array,
    mix64,
    lengths_to_offsets,
    pack_rows,
    batch_texts,
    list_array_to_matrix,
    unpack_rows,
)
from hailgrid.llm.bag_minhash import build_shingle_bags, compute_signatures
from hailgrid.llm.frames import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    map_tiles,
    temp_column_names,
)
from hailgrid.llm.linking import (
    MAX_EDGES_PER_TASK,
    find_connected_components,
    build_spanning_forest,
)
from hailgrid.llm.words import BATCH_BYTES
from hailgrid.operators.skew import join_skewed
from hailgrid.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Fixed per-text cost added to its shingle count. This bounds the number of pairs in a tile.
_TEXT_OVERHEAD = 4000
# Skip verification if signature agreement is over this many standard deviations below threshold.
_SCREEN_DEVIATIONS = 5
_SMALL_BUCKET_BLOCKS = 3
_TILE_KEYS = ["bucket", "row", "column"]
_EDGE_SCHEMA = "node long, other long"


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity and LSH settings. Default miss rates: 5e-5 at the threshold, 4e-7 at 0.85."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5


@dataclass(frozen=True)
class DedupLimits:
    """Limits that control how the work is partitioned without affecting the result."""

    tile_shingles: int = 1_000_000
    task_links: int = MAX_EDGES_PER_TASK
    broadcast_rows: int = MAX_BROADCAST_ROWS


def find_near_duplicate_clusters(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    limits: DedupLimits = DedupLimits(),
    *,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return `(<doc_id>, class_id, class_size, kept)` for every row; other columns are ignored.

    Texts match if the Jaccard similarity of their shingle multisets is at least the threshold, and
    clusters are the connected components of those matches. `class_id` is the cluster's lowest
    document id, which is flagged as `kept`. Case and whitespace are ignored. A text shorter than a
    shingle only matches texts with the same words, and all null and blank texts form one cluster.
    Duplicate rows are all returned and counted. `class_id` is null only if every id in the cluster
    is null. Texts may be of any length, and empty input yields empty output.
    """
    clustered = _cluster_texts(docs, similarity, limits, text, doc_id)
    doc_digests = materialize(docs.select(doc_id, _digest(text)).toDF("id", "digest"))
    cluster_id = coalesce("class_id", "id")
    return join_skewed(
        doc_digests, materialize(clustered), ["digest"], "n_copies", "left"
    ).select(
        col("id").alias(doc_id),
        cluster_id.alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        cluster_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    limits: DedupLimits = DedupLimits(),
    *,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep one unchanged row with the lowest id per cluster (see `find_near_duplicate_clusters`)."""
    digest, keep, n_copies = temp_column_names(docs, "digest", "stays", "load")
    clustered, n_clustered = materialize_with_count(
        _cluster_texts(docs, similarity, limits, text, doc_id)
        .select("digest", "stays", "n_copies")
        .toDF(digest, keep, n_copies)
    )
    hashed_docs = docs.withColumn(digest, _digest(text))
    if n_clustered <= limits.broadcast_rows:
        flagged = hashed_docs.join(broadcast(clustered), digest, "left")
    else:
        flagged = join_skewed(hashed_docs, clustered, [digest], n_copies, "left")
    min_id_row = min_by(struct("*"), struct(col(doc_id).isNull(), doc_id))
    canonical = (
        flagged.filter(col(keep))
        .groupBy(digest)
        .agg(min_id_row.alias("row"))
        .select("row.*")
    )
    return (
        flagged.filter(col(keep).isNull()).union(canonical).drop(digest, keep, n_copies)
    )


def _digest(text: str) -> Column:
    return unhex(md5(coalesce(text, lit(""))))


def _cluster_texts(
    docs: DataFrame,
    similarity: SimilaritySettings,
    limits: DedupLimits,
    text: str,
    doc_id: str,
) -> DataFrame:
    """Return `(digest, n_copies, class_id, class_size, stays)` for texts in multi-row clusters."""
    hashed_docs = docs.select(_digest(text), doc_id, text).toDF("digest", "id", "text")
    texts = _compute_text_signatures(hashed_docs, similarity)
    labelled = materialize(
        texts.join(
            _find_text_components(hashed_docs, texts, similarity, limits),
            "node",
            "left",
        )
        .filter("component IS NOT NULL OR n_copies > 1")
        .select(
            "digest", "id", "n_copies", coalesce("component", "node").alias("component")
        )
    )
    clusters = labelled.groupBy("component").agg(
        F.min("id").alias("class_id"),
        F.sum("n_copies").alias("class_size"),
        count("*").alias("n_texts"),
        min_by("digest", struct(col("id").isNull(), "id", "digest")).alias("first"),
    )
    return join_skewed(labelled, clusters, ["component"], "n_texts").selectExpr(
        "digest", "n_copies", "class_id", "class_size", "digest = first AS stays"
    )


def _compute_text_signatures(
    hashed_docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Materialize `(node, digest, id, n_copies, size, buckets, sketch)` for each distinct text.

    Exact duplicates get signatures too, which is cheaper than shuffling texts to deduplicate first.
    """

    def build_signatures(texts: list[str]) -> pa.StructArray:
        bags = build_shingle_bags(texts, similarity.shingle_words)
        signatures = compute_signatures(bags, similarity.bands * similarity.band_rows)
        # Discard the low bits, since logarithms can differ in the last bit between processors.
        hashes = mix64(signatures.view(np.uint64) >> 20)
        buckets = np.tile(np.arange(similarity.bands, dtype=np.uint64), (len(texts), 1))
        for band_row in np.hsplit(hashes, similarity.band_rows):
            buckets = mix64(buckets ^ band_row)
        sketches = pack_rows(hashes.astype(np.uint8))
        columns = bags.sizes(), matrix_to_list_array(buckets.view(np.int64)), sketches
        return pa.StructArray.from_arrays(columns, ["size", "buckets", "sketch"])

    @arrow_udf("size long, buckets array<long>, sketch binary")
    def signature_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(build_signatures, batch_texts(batch, BATCH_BYTES))

    distinct_texts = (
        hashed_docs.select("digest", "id", signature_udf("text").alias("signed"))
        .groupBy("digest")
        .agg(F.min("id"), count("*"), first("signed"))
        .toDF("digest", "id", "n_copies", "signed")
    )
    node = monotonically_increasing_id().alias("node")
    return materialize(
        distinct_texts.select(node, "digest", "id", "n_copies", "signed.*")
    )


def _find_text_components(
    hashed_docs: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    limits: DedupLimits,
) -> DataFrame:
    """Return `(node, component)` for texts with at least one near duplicate."""
    band_entries = texts.select(
        "node",
        (col("size") + _TEXT_OVERHEAD).alias("cost"),
        posexplode("buckets").alias("band", "bucket"),
    )
    shared_buckets = materialize(
        band_entries.groupBy("bucket")
        .agg(count("*").alias("n_members"), F.min("node").alias("pivot"))
        .filter("n_members > 1")
    )
    members = materialize(
        join_skewed(band_entries, shared_buckets, ["bucket"], "n_members")
    )
    bags = _build_candidate_bags(
        hashed_docs, texts.join(members, "node", "left_semi"), similarity, limits
    )
    non_pivots = members.filter("node != pivot")

    def verify_tiles(assignments: DataFrame) -> DataFrame:
        tiles = assignments.join(bags, "node")
        return map_tiles(
            tiles,
            _TILE_KEYS,
            lambda tile: _verify_candidate_pairs(tile, similarity),
            _EDGE_SCHEMA,
        )

    components = find_connected_components(
        verify_tiles(_assign_pivot_tiles(non_pivots, limits)), limits.task_links
    )
    for first_block_only in (True, False):
        members, unresolved_buckets, n_blocks = _find_multi_component_buckets(
            non_pivots, components, limits
        )
        if not n_blocks:
            break
        exhaustive = not first_block_only or n_blocks <= _SMALL_BUCKET_BLOCKS
        edges = verify_tiles(
            _assign_cross_component_tiles(members, unresolved_buckets, exhaustive)
        )
        components = find_connected_components(
            edges.union(components.select("node", "component")), limits.task_links
        )
        if exhaustive:
            break
    return components


def _build_candidate_bags(
    hashed_docs: DataFrame,
    candidates: DataFrame,
    similarity: SimilaritySettings,
    limits: DedupLimits,
) -> DataFrame:
    """Materialize `(node, buckets, sketch, bag)` for each candidate.

    Shingle bags are larger than their texts, so they are only built for candidates.
    """

    @arrow_udf("binary")
    def bag_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in batch_texts(batch, BATCH_BYTES):
                yield pack_rows(
                    build_shingle_bags(texts, similarity.shingle_words).as_sets()
                )

    candidates, n_candidates = materialize_with_count(candidates)
    # Adding the id to the join key selects one copy of each text and partitions the rest evenly.
    candidate_keys = candidates.select("digest", xxhash64("id").alias("copy"), "node")
    candidate_keys = broadcast_if_small(
        candidate_keys, n_candidates, limits.broadcast_rows
    )
    matched = hashed_docs.withColumn("copy", xxhash64("id")).join(
        candidate_keys, ["digest", "copy"]
    )
    texts = (
        matched.groupBy("node")
        .agg(first("text").alias("text"))
        .join(candidates, "node")
    )
    return materialize(
        texts.select("node", "buckets", "sketch", bag_udf("text").alias("bag"))
    )


def _block_count(cost: Column, limits: DedupLimits) -> Column:
    return ceil(cost / limits.tile_shingles)


def _node_block_id(n_blocks: str) -> Column:
    return pmod(xxhash64("node"), n_blocks)


def _assign_pivot_tiles(non_pivots: DataFrame, limits: DedupLimits) -> DataFrame:
    """Assign tiles so that each pivot is compared once with every text in any of its buckets.

    An assignment is `(bucket, row, column, band, node, probe, target, component)`. Within a tile,
    every probe is compared with every target from a different component.
    """
    pairs = materialize(non_pivots.select("pivot", "node", "cost").distinct())
    pivots = pairs.groupBy("pivot").agg(
        _block_count(F.sum("cost"), limits).alias("n_columns")
    )
    probes = pivots.selectExpr(
        "pivot", "explode(sequence(0, n_columns - 1)) AS column", "pivot AS node"
    )
    targets = join_skewed(pairs, pivots, ["pivot"], "n_columns").select(
        "pivot", _node_block_id("n_columns"), "node"
    )
    return probes.union(targets).selectExpr(
        "pivot AS bucket",
        "0L AS row",
        "column",
        "0 AS band",
        "node",
        "node = pivot AS probe",
        "node != pivot AS target",
        "node AS component",
    )


def _find_multi_component_buckets(
    non_pivots: DataFrame, components: DataFrame, limits: DedupLimits
) -> tuple[DataFrame, DataFrame, int | None]:
    """Return members with their components, multi-component buckets, and their max block count."""
    members = materialize(
        non_pivots.filter("n_members > 2")
        .join(components, "node", "left")
        .selectExpr(
            "bucket", "band", "node", "cost", "coalesce(component, node) AS component"
        )
    )
    unresolved_buckets, metrics = materialize_with_metrics(
        members.groupBy("bucket", "component")
        .agg(F.sum("cost").alias("cost"))
        .groupBy("bucket")
        .agg(
            max_by("component", "cost").alias("largest"),
            F.sum("cost").alias("load"),
            _block_count(F.sum("cost") - F.max("cost"), limits).alias("n_rows"),
            _block_count(F.sum("cost"), limits).alias("n_columns"),
        )
        .filter("n_rows > 0"),
        n_blocks=F.max("n_columns"),
    )
    return members, unresolved_buckets, metrics["n_blocks"]


def _assign_cross_component_tiles(
    members: DataFrame, unresolved_buckets: DataFrame, exhaustive: bool
) -> DataFrame:
    """Assign tiles for the texts outside each bucket's largest component.

    These are compared with all of the bucket's blocks if `exhaustive`, otherwise only the first.
    """
    node_row = _node_block_id("n_rows")
    node_column = _node_block_id("n_columns")
    outside_largest = col("component") != col("largest")

    def make_tile(row: Column, column: Column) -> Column:
        return struct(row.alias("row"), column.alias("column"))

    target_tiles = transform(
        expr("sequence(0, n_rows - 1)"), lambda row: make_tile(row, node_column)
    )
    columns = expr("sequence(0, n_columns - 1)" if exhaustive else "array(0L)")
    probe_tiles = transform(columns, lambda column: make_tile(node_row, column))
    is_target = lit(exhaustive) | (node_column == 0)
    tiles = (
        when(outside_largest & is_target, array_union(target_tiles, probe_tiles))
        .when(outside_largest, probe_tiles)
        .when(is_target, target_tiles)
    )
    return (
        join_skewed(members, unresolved_buckets, ["bucket"], "load")
        .select("*", inline(tiles))
        .select(
            *_TILE_KEYS,
            "band",
            "node",
            (outside_largest & (col("row") == node_row)).alias("probe"),
            (col("column") == node_column).alias("target"),
            "component",
        )
    )


def _verify_candidate_pairs(
    tile: pa.Table, similarity: SimilaritySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest connecting each probe to the targets that meet the threshold.

    A pair is skipped if it is already connected or also shares a bucket in an earlier band.
    """
    nodes = tile["node"].to_numpy()
    labels = tile["component"].to_numpy().copy()
    earlier_buckets = list_array_to_matrix(tile["buckets"])[
        :, : tile["band"][0].as_py()
    ]
    sketches = unpack_rows(tile["sketch"], np.uint8)
    bags = [np.frombuffer(bag, np.uint64) for bag in tile["bag"].to_pylist()]
    threshold = similarity.threshold
    sketch_size = sketches.shape[1]
    stddev = math.sqrt(sketch_size * threshold * (1 - threshold))
    min_agreement = sketch_size * threshold - _SCREEN_DEVIATIONS * stddev

    targets = np.flatnonzero(tile["target"])
    edges = [np.empty((2, 0), np.int64)]
    for probe in np.flatnonzero(tile["probe"]):
        candidates = targets[labels[targets] != labels[probe]]
        candidates = candidates[
            (sketches[candidates] == sketches[probe]).sum(axis=1) >= min_agreement
        ]
        candidates = candidates[
            (earlier_buckets[candidates] != earlier_buckets[probe]).all(axis=1)
        ]
        if len(candidates):
            matches = candidates[
                _jaccard_similarities(bags[probe], [bags[i] for i in candidates])
                >= threshold
            ]
            edges.append(np.stack([np.full_like(matches, probe), matches]))
            labels[np.isin(labels, labels[matches])] = labels[probe]
    return build_spanning_forest(*nodes[np.hstack(edges)])


def _jaccard_similarities(bag: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Return the Jaccard similarity between the sorted set `bag` and each set in `others`."""
    sizes = np.array([len(other) for other in others])
    elements = np.concatenate(others)
    in_both = bag.take(bag.searchsorted(elements), mode="clip") == elements
    intersection_sizes = np.add.reduceat(
        in_both, lengths_to_offsets(sizes)[:-1], dtype=np.int64
    )
    return intersection_sizes / (len(bag) + sizes - intersection_sizes)
