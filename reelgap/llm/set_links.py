"""Exactly cluster candidate shingle sets by Jaccard similarity, using prefix filtering to avoid comparing all pairs.

Each set's shingles are ranked from most to least frequent. The rarest shingle that two sets share has, in both, a rank
of at least their overlap. For sets with similarity ``t``, it therefore lies past the fraction ``t`` of the larger set,
in its *prefix*, and past the fraction ``2t / (1 + t)`` of the smaller set, in its *short prefix* (Xiao et al., 2008).
Sets only need to be compared within *groups* that share a prefix shingle. Pages built from one template are grouped by
their variable content, and a set with too many unique shingles is never compared.

Only the connected components are needed, so sets already known to be connected are not compared either:

1. Each group is split into bounded blocks, and sets are compared within each block. This is linear work. It fully
   resolves small groups, and connects most of a large group unless its links are very sparse.
2. Sets still outside the main component of a large group are compared with the rest of that group.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelgap.operators.clusters import find_connected_components
from reelgap.operators.skew import HotKeys, skew_aware_join
from reelgap.sources.scratch import materialize

BLOCK_SHINGLES = 250_000
BLOCK_DOCUMENTS = 400
COLUMNS_PER_STEP = 8192


def find_spanning_links(sets: DataFrame, similarity_pct: int) -> DataFrame:
    """Return ``doc_id, other`` links that, with the labels, connect any two sets that meet the similarity threshold.

    ``sets`` has ``doc_id``, its distinct ``shingles`` and a ``label``: the id of a document it is already known to be
    linked to, or else its own id. Duplicate rows are dropped, and an id may have several sets.
    """
    sets = sets.select(
        xxhash64("doc_id", "shingles").alias("set_id"), "doc_id", "label", "shingles"
    )
    sets = materialize(sets.distinct(), "undecided-sets")
    labels = sets.select("set_id", "label")
    members = materialize(
        _find_unresolved_groups(_build_prefix_groups(sets, similarity_pct), labels),
        "group-members",
    )

    # Sample the main component: keep just one of its blocks for each block of the other sets.
    n_blocks = greatest("n_main_blocks", "n_other_blocks")
    block = _block_number(
        when(col("in_main"), n_blocks).otherwise(col("n_other_blocks"))
    )
    assignments = members.filter(block < col("n_other_blocks")).select(
        xxhash64("group", block).alias("tile"), "set_id"
    )
    links = materialize(
        _link_assigned_sets(assignments, sets, similarity_pct), "block-links"
    )

    large_group_members = members.filter(n_blocks > 1).select(
        "group", "set_id", "load", "short"
    )
    if large_group_members.isEmpty():
        return links
    components = label_connected_components(links.union(sets.select("doc_id", "label")))
    labels = (
        sets.drop("label")
        .join(components, "doc_id", "left")
        .select("set_id", coalesce("label", "doc_id"))
    )
    assignments = _assign_tiles(
        materialize(
            _find_unresolved_groups(
                large_group_members, labels.toDF("set_id", "label")
            ),
            "crowd-members",
        )
    )
    return links.unionByName(_link_assigned_sets(assignments, sets, similarity_pct))


def label_connected_components(links: DataFrame) -> DataFrame:
    """Return ``doc_id, label``: the smallest id reachable via ``doc_id, other`` links. Component roots are omitted."""
    edges = links.select(
        greatest("doc_id", "other").alias("high"), least("doc_id", "other").alias("low")
    )
    return find_connected_components(edges.filter(col("high") > col("low"))).toDF(
        "doc_id", "label"
    )


def _build_prefix_groups(sets: DataFrame, similarity_pct: int) -> DataFrame:
    """Return ``group, set_id``, the set's weight in a block (``load``) and a short-prefix match flag (``short``)."""
    size = col("size")
    rank = col("rank").cast("long")
    sets_with_size = sets.withColumn("size", F.size("shingles").cast("long"))
    set_shingles = sets_with_size.select(
        "set_id", "size", explode("shingles").alias("shingle")
    )
    shared_shingles = materialize(
        set_shingles.groupBy("shingle").count().filter(col("count") > 1),
        "shared-shingles",
    )
    frequency_window = Window.partitionBy("set_id").orderBy(desc("count"), "shingle")
    with_counts = HotKeys(shared_shingles, "shingle", "count").join(
        set_shingles, shared_shingles
    )
    ranked = with_counts.withColumn("rank", row_number().over(frequency_window))
    prefixes = ranked.filter(100 * rank >= similarity_pct * size).select(
        "shingle",
        "set_id",
        greatest(size, lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS)).alias("load"),
        ((100 + similarity_pct) * rank >= 2 * similarity_pct * size).alias("short"),
    )
    prefixes = materialize(prefixes, "prefixes")

    # Key groups by the min-max hash of their members so that similar groups merge. Merging never loses a pair.
    min_set_id = F.min("set_id")
    max_set_id = F.max("set_id")
    groups = prefixes.groupBy("shingle").agg(
        xxhash64(min_set_id, max_set_id).alias("group"),
        ((min_set_id < max_set_id) & F.max("short")).alias("has_pair"),
    )
    groups = materialize(groups.filter(col("has_pair")), "groups")
    members = skew_aware_join(prefixes, groups, "shingle").groupBy(
        "group", "set_id", "load"
    )
    return members.agg(F.max("short").alias("short"))


def _find_unresolved_groups(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of groups that span several labels.

    ``in_main`` flags the component with the highest load. Block counts are added for that component and for the rest.
    """
    labelled = materialize(members.join(labels, "set_id"), "labelled-members")
    components = labelled.groupBy("group", "label").agg(F.sum("load").alias("load"))
    groups = components.groupBy("group").agg(
        F.max(struct("load", "label"))["label"].alias("main"),
        _n_blocks(F.max("load")).alias("n_main_blocks"),
        _n_blocks(F.sum("load") - F.max("load")).alias("n_other_blocks"),
    )
    groups = materialize(groups.filter(col("n_other_blocks") > 0), "open-groups")
    unresolved = skew_aware_join(labelled, groups, "group")
    return unresolved.withColumn("in_main", col("label") == col("main")).drop(
        "label", "main"
    )


def _n_blocks(load: Column) -> Column:
    return ceil(load / BLOCK_SHINGLES)


def _block_number(n_blocks: Column) -> Column:
    return pmod(xxhash64("group", "set_id"), n_blocks)


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign sets to one ``tile`` for each pair of blocks in a group that could still contain a missing link."""
    category_keys = ["group", "in_main", "short"]
    block_counts = materialize(
        members.groupBy(*category_keys).agg(_n_blocks(F.sum("load")).alias("n_blocks")),
        "block-counts",
    )
    # A group has at most four member categories, so this join has no hot key.
    other_block_counts = block_counts.toDF(
        "group", "other_in_main", "other_short", "n_other_blocks"
    )
    needs_comparison = (col("short") | col("other_short")) & ~(
        col("in_main") & col("other_in_main")
    )
    category_pairs = materialize(
        block_counts.join(other_block_counts, "group").filter(needs_comparison),
        "block-meetings",
    )

    other_block_number = explode(sequence(lit(0), col("n_other_blocks") - 1))
    replicated = skew_aware_join(
        members.select(*category_keys, "set_id"), category_pairs, category_keys
    ).withColumn("other_number", other_block_number)
    block_id = xxhash64(*category_keys, _block_number(col("n_blocks")))
    other_block_id = xxhash64("group", "other_in_main", "other_short", "other_number")
    return replicated.select(
        xxhash64(
            least(block_id, other_block_id), greatest(block_id, other_block_id)
        ).alias("tile"),
        "set_id",
    )


def _link_assigned_sets(
    assignments: DataFrame, sets: DataFrame, similarity_pct: int
) -> DataFrame:
    tiled_sets = (
        materialize(assignments, "seats")
        .join(sets, "set_id")
        .select("tile", "doc_id", "shingles")
    )
    return link_within_tiles(tiled_sets, similarity_pct).distinct()


def link_within_tiles(tiled_sets: DataFrame, similarity_pct: int) -> DataFrame:
    """Compare all pairs of ``shingles`` in each ``tile`` and link each ``doc_id`` to its component's smallest id."""

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        roots = _label_similar_sets(tile["shingles"].combine_chunks(), similarity_pct)
        is_non_root = roots != np.arange(len(ids))
        return pa.table({"doc_id": ids[is_non_root], "other": ids[roots[is_non_root]]})

    return tiled_sets.groupBy("tile").applyInArrow(link_tile, "doc_id long, other long")


def _label_similar_sets(sets: pa.ListArray, similarity_pct: int) -> np.ndarray:
    """Label each set with the lowest index in its connected component. The number of sets must be bounded."""
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    _, shingle_ids, doc_freq = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_ids] > 1
    row = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    column = (np.cumsum(doc_freq > 1) - 1)[shingle_ids[is_shared]]

    n_columns = np.count_nonzero(doc_freq > 1)
    overlap = np.zeros((len(sets), len(sets)))
    for start in range(0, n_columns, COLUMNS_PER_STEP):
        in_batch = (column >= start) & (column < start + COLUMNS_PER_STEP)
        incidence = np.zeros(
            (len(sets), min(COLUMNS_PER_STEP, n_columns - start)), np.float32
        )
        incidence[row[in_batch], column[in_batch] - start] = 1
        overlap += incidence @ incidence.T
    is_similar = 100 * overlap >= similarity_pct * (sizes[:, None] + sizes - overlap)

    roots = np.arange(len(sets))
    while True:
        min_roots = np.minimum(
            roots, np.where(is_similar, roots, len(sets)).min(axis=1)
        )
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]
