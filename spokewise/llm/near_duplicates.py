"""Group near-duplicate documents with b-bit MinHash, without listing the pairs within a group.

1. Documents with the same shingle set become one node, so exact copies cost nothing further.
2. Nodes that share a band key are candidates. In each bucket the node with the most candidates,
   typically the original of many near copies, is the pivot. Its buckets together form its circle.
3. Each member is compared with its pivot: first by bit counts over the packed signatures, then, if
   the estimate allows a link, on the full sets. That is linear and joins nearly every group.
4. Members of a circle that are still in different groups are compared in the same two steps, in
   tiles of bounded size that are spread over the cluster and emit only a spanning forest. A large
   circle, such as the pages of one template, first sheds the members that provably match no other.

No bucket is capped. Every link is exact, and a pair right at the threshold fails to share a band
less than once in 100,000. Only the tiles are quadratic, in the members neither joined nor shed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.llm.batches import (
    MEGABYTE,
    get_parent_indices,
    iter_slices,
    make_text_udf,
)
from spokewise.llm.components import find_connected_components
from spokewise.llm.frames import wrap_in_struct, checkpoint_to_storage
from spokewise.llm.minhash import (
    SKETCH_SCHEMA,
    SimilaritySettings,
    alike_in_pairs,
    compute_match_matrix,
    estimate_jaccard_matrix,
    estimate_jaccard,
    build_shingle_sets,
    sketch,
)
from spokewise.storage.scratch import materialize

BLOCK_BYTES = 2 * MEGABYTE

# A text weighs at least this much in a block, which bounds the block's number of texts as well.
_MIN_BYTES = 16 * 1024

# Beyond this many blocks, counting a circle's shingles costs less than tiling all of it.
_SKEW_THRESHOLD_BLOCKS = 4


def group_near_duplicates(
    docs: DataFrame,
    likeness: SimilaritySettings = SimilaritySettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """`doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id that a chain of alike texts leads to, and `kept` says that it
    is the row's own. A text without words is a group by itself. Rows are grouped by their texts
    alone, also where ids repeat; a row without an id is kept only in a group that has no id at all.
    """
    return _assign_duplicate_groups(docs, likeness, block_bytes).drop("key")


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """The rows of `docs` that are `kept`; of several with the same id and text, one."""
    kept = (
        _assign_duplicate_groups(docs, likeness, BLOCK_BYTES)
        .filter("kept")
        .select("key")
    )
    rows = wrap_in_struct(docs).withColumn(
        "key", _row_key(F.col("row.doc_id"), F.col("row.text"))
    )
    return (
        rows.dropDuplicates(["key"])
        .join(checkpoint_to_storage(kept.distinct()), "key")
        .select("row.*")
    )


def _row_key(doc_id: Column, text: Column) -> Column:
    return F.struct(
        doc_id.cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash")
    )


def _assign_duplicate_groups(
    docs: DataFrame, likeness: SimilaritySettings, block_bytes: int
) -> DataFrame:
    texts = docs.select(_row_key(F.col("doc_id"), F.col("text")).alias("key"), "text")
    sketch_of = make_text_udf(
        lambda: partial(sketch, likeness=likeness), SKETCH_SCHEMA, MEGABYTE // 2
    )
    sketches = materialize(
        texts.select("key", sketch_of("text").alias("of")).select("key", "of.*")
    )
    sets = sketches.filter("n_shingles > 0").groupBy("digest")
    sets = sets.agg(
        F.min("key.doc_id").alias("first_id"),
        F.min(F.struct("key", "n_shingles", "signature", "bands")).alias("one"),
    )
    node = F.monotonically_increasing_id().alias("node")
    nodes = checkpoint_to_storage(sets.select(node, "digest", "first_id", "one.*"))

    wanted = _build_candidate_groups(nodes).join(
        nodes.select("node", "key", "n_shingles", "signature"), "node"
    )
    circles = checkpoint_to_storage(
        wanted.join(texts, "key").dropDuplicates(["pivot", "node"]).drop("key")
    )
    members = circles.filter(F.col("node") != F.col("pivot"))
    by_pivots = find_connected_components(_find_pivot_edges(circles, members, likeness))
    labelled = materialize(
        _update_labels(members.withColumn("label", F.col("node")), by_pivots)
    )
    by_tiles = find_connected_components(
        find_edges_by_tile(labelled, likeness, block_bytes)
    )

    labels = nodes.select("digest", "first_id", F.col("node").alias("label"))
    labels = materialize(_update_labels(_update_labels(labels, by_pivots), by_tiles))
    leaders = materialize(
        labels.groupBy("label").agg(F.min("first_id").alias("leader"))
    )
    component_id = F.coalesce("leader", "key.doc_id")
    return sketches.join(labels.join(leaders, "label"), "digest", "left").select(
        "key",
        "key.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("key.doc_id")).alias("kept"),
    )


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """`pivot` and `node` for every node that shares a bucket, the pivots themselves included."""
    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = checkpoint_to_storage(
        entries.groupBy("bucket").count().filter("count > 1")
    )
    candidates = F.sum("count").over(Window.partitionBy("node")).alias("candidates")
    sharers = checkpoint_to_storage(
        entries.join(shared, "bucket").select("bucket", "node", candidates)
    )
    pivot = F.max_by("node", F.struct("candidates", "node")).alias("pivot")
    pivots = materialize(sharers.groupBy("bucket").agg(pivot))
    return sharers.join(pivots, "bucket").select("pivot", "node").distinct()


def _update_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    moved = rows.join(labels.toDF("label", "new_label"), "label", "left")
    return moved.withColumn("label", F.coalesce("new_label", "label")).drop("new_label")


def _find_pivot_edges(
    circles: DataFrame, members: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    its = F.struct("signature", "text").alias("its")
    pairs = members.join(circles.filter("node = pivot").select("pivot", its), "pivot")
    estimate = estimate_jaccard(F.col("signature"), F.col("its.signature"))
    compare = partial(alike_in_pairs, likeness=likeness)
    alike = make_text_udf(lambda: compare, "boolean")(
        "text", F.col("its.text").alias("other")
    )
    links = pairs.filter(estimate >= likeness.least_estimate).filter(alike)
    return links.select("node", F.col("pivot").alias("other"))


def prune_unmatchable_members(
    members: DataFrame, pivots: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Leave out of the circles of `pivots` the members with too many shingles of their own.

    A shingle that no other member has is in the union of any two but not in their intersection, so
    counting those bounds a member's similarity to all the others at once.
    """

    def count_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                shingles, offsets = build_shingle_sets(batch["text"][rows], likeness)
                holders = pa.table(
                    batch[rows]
                    .select(["pivot", "node"])
                    .take(get_parent_indices(offsets))
                )
                listed = holders.append_column("shingle", [shingles.view(np.int64)])
                groups = listed.group_by(["pivot", "shingle"], use_threads=False)
                yield from groups.aggregate(
                    [("node", "min"), ("node", "count")]
                ).to_batches()

    member = ["pivot", "node"]
    crowd = members.join(pivots, "pivot", "left_semi")
    schema = "pivot long, shingle long, node_min long, node_count long"
    holders = crowd.select(*member, "text").mapInArrow(count_holders, schema)
    holders = holders.groupBy("pivot", "shingle").agg(
        F.min("node_min").alias("node"), F.sum("node_count").alias("holders")
    )
    unshared = holders.filter("holders = 1")
    counts = crowd.join(unshared.groupBy(*member).count(), member, "left").fillna(
        0, "count"
    )
    counts = checkpoint_to_storage(
        counts.select(*member, "n_shingles", F.col("count").alias("own"))
    )
    fewest = materialize(counts.groupBy("pivot").agg(F.min("own").alias("fewest")))
    size = F.col("n_shingles")
    shared = F.col("n_shingles") - F.col("own")
    could_match = likeness.holds(shared, size, shared + F.col("fewest"))
    loners = counts.join(fewest, "pivot").filter(~could_match)
    return members.join(materialize(loners.select(*member)), member, "left_anti")


def _split_candidate_groups(members: DataFrame, block_bytes: int) -> DataFrame:
    """The circles with several labels: the `largest`, and the blocks inside and outside of it."""
    weight = F.sum(F.greatest(F.octet_length("text"), F.lit(_MIN_BYTES))).alias(
        "weight"
    )
    circles = members.groupBy("pivot", "label").agg(weight).groupBy("pivot")
    circles = circles.agg(
        F.max_by("label", "weight").alias("largest"),
        F.ceil(F.max("weight") / block_bytes).alias("inner_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_bytes).alias("outer_blocks"),
    )
    return materialize(circles.filter("outer_blocks > 0"))


def find_edges_by_tile(
    members: DataFrame, likeness: SimilaritySettings, block_bytes: int
) -> DataFrame:
    """Links between the labels of each circle. Its largest label is never tiled against itself."""
    circles = _split_candidate_groups(members, block_bytes)
    crowded = circles.filter(F.col("outer_blocks") > _SKEW_THRESHOLD_BLOCKS)
    if not crowded.isEmpty():
        members = prune_unmatchable_members(members, crowded, likeness)
        circles = _split_candidate_groups(members, block_bytes)
    divided = members.join(circles, "pivot")
    inner = F.col("inner_blocks")
    outer = F.col("outer_blocks")
    draw = F.xxhash64("node")
    is_inner = F.col("label") == F.col("largest")
    block = F.when(is_inner, outer + F.pmod(draw, inner)).otherwise(F.pmod(draw, outer))
    partners = F.sequence(
        F.lit(0), F.when(is_inner, outer).otherwise(outer + inner) - 1
    )
    dealt = divided.select(
        "*", block.alias("block"), F.explode(partners).alias("partner")
    )
    tile = F.least("block", "partner").alias("low"), F.greatest(
        "block", "partner"
    ).alias("high")
    tiles = dealt.select("pivot", *tile, "block", "label", "signature", "text")

    def spanning_links(rows: pa.Table) -> pa.Table:
        return _find_spanning_edges(rows, likeness)

    # Rows that the join has dealt by pivot would otherwise stay so, with all of a circle's tiles.
    by_tile = tiles.repartition("pivot", "low", "high").groupBy("pivot", "low", "high")
    return by_tile.applyInArrow(spanning_links, "node long, other long")


def _find_spanning_edges(tile: pa.Table, likeness: SimilaritySettings) -> pa.Table:
    labels = tile["label"].to_numpy()
    blocks = tile["block"].to_numpy()
    pairs = (labels[:, None] != labels) & (
        blocks[:, None] + blocks == blocks.min() + blocks.max()
    )
    estimates = estimate_jaccard_matrix(tile["signature"].combine_chunks())
    pairs &= estimates >= likeness.least_estimate
    involved = np.flatnonzero(pairs.any(axis=0))
    roots = labels = labels[involved]
    if len(involved):
        alike = compute_match_matrix(
            tile["text"].take(involved).combine_chunks(), likeness
        )
        linked = pairs[np.ix_(involved, involved)] & alike | (labels[:, None] == labels)
        while (
            (lower := np.where(linked, roots, roots[:, None]).min(axis=1)) < roots
        ).any():
            roots = lower
    node, other = np.unique([labels[labels != roots], roots[labels != roots]], axis=1)
    return pa.table({"node": node, "other": other})
