"""Cluster near-duplicate documents with an LSH forest, verifying matches on full shingle sets.

1. Identical shingle sets are deduplicated, so exact duplicates add no further cost.
2. Spark sorts each tree by label. Neighbours whose signatures may meet the threshold form candidate
   clusters, called *families*. Range partitions stay balanced however many sets share a label.
3. Edges within each family are verified exactly. Sets are shuffled rather than pairs: a small
   family goes to one task, and a large one is split into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from ranlens.llm.arrays import (
    matrix_to_binary_array,
    find_group_offsets,
    segments_to_list_array,
    binary_array_to_matrix,
    mix64,
    sum_segments,
)
from ranlens.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    merge_components,
)
from ranlens.llm.corpus import broadcast_if_small, get_document_texts, exclude_documents
from ranlens.llm.minhash import LshForest, build_shingle_sets, find_similarity_edges
from ranlens.llm.tasks import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    map_texts,
    compute_num_tasks,
)
from ranlens.operators.lookup import join_lookup
from ranlens.workspace import keeping_only_result, materialize, materialize_measuring

# Total weight of the sets compared in one block. A set's weight is its shingle count plus a
# constant, which bounds both memory use and the number of sets.
BLOCK_WEIGHT = 500_000
_WEIGHT_EXPR = "n_shingles + 500"

_LABELS_PER_TASK = 50_000, 500_000

# With at least this many unmatched blocks, counting a family's shingles costs less than comparing.
_PREFILTER_THRESHOLD = 4


@keeping_only_result
def near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: LshForest = LshForest(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` and ``kept`` flag.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.
    Each component is identified by its smallest id, and that document is kept. There are no false
    positives, and the default forest misses about one in a million links at 0.8.

    A null text or one without words has no shingles and matches nothing. For null and duplicate
    ids, very long texts, extra columns and empty tables, see :mod:`ranlens.llm.corpus`.
    """
    texts = get_document_texts(documents)
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    signatures = materialize(_compute_signatures(texts, shingle_words, forest))
    grouped = signatures.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "labels", "summary"
    )
    sets, metrics = materialize_measuring(
        grouped.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies")),
        size=count("*"),
    )
    families = find_connected_components(
        _find_candidate_pairs(sets, metrics["size"], forest, min_similarity), "doc_id"
    )
    members = _get_member_shingles(families, sets, texts, shingle_words)
    components = _find_exact_components(members, min_similarity, block_weight)

    clusters = sets.join(components, "doc_id", "left").filter(
        "copies > 1 OR component_id IS NOT NULL"
    )
    clusters = clusters.selectExpr(
        "digest", "coalesce(component_id, doc_id) AS component_id"
    )
    clustered = join_lookup(
        signatures.drop("labels", "summary"), clusters, ["digest"], stored=True
    )
    result = clustered.withColumn("component_id", coalesce("component_id", "doc_id"))
    return result.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one document per :func:`near_duplicates` cluster, preserving all columns."""
    return exclude_documents(
        documents, near_duplicates(documents, **options).filter("NOT kept")
    )


def _compute_signatures(
    texts: DataFrame, shingle_words: int, forest: LshForest
) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
        labels, summary = forest.sign(shingles, offsets)
        digest = np.column_stack(
            [sum_segments(shingles, offsets), sum_segments(mix64(shingles), offsets)]
        )
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": matrix_to_binary_array(digest),
            "labels": matrix_to_binary_array(labels),
            "summary": matrix_to_binary_array(summary),
        }

    schema = (
        "doc_id long, n_shingles long, digest binary, labels binary, summary binary"
    )
    return map_texts(texts, hash_batch, schema)


def _find_candidate_pairs(
    sets: DataFrame, num_sets: int, forest: LshForest, threshold: Fraction
) -> DataFrame:
    """Return edges that connect all potentially similar neighbours in the forest.

    A range partition boundary separates a few neighbours, but only in one tree.
    """

    def find_partition_edges(batches: Batches) -> Iterator[Columns]:
        if not (buffer := list(batches)):
            return
        rows = pa.concat_batches(buffer)
        ids = rows["doc_id"].to_numpy()
        summaries = binary_array_to_matrix(rows["summary"], np.uint64)
        roots = np.arange(len(ids))
        for a, b in forest.neighbours(binary_array_to_matrix(rows["label"], np.uint16)):
            a, b = a[roots[a] != roots[b]], b[roots[a] != roots[b]]
            is_candidate = forest.may_reach(threshold, summaries[a], summaries[b])
            roots = merge_components(roots, a[is_candidate], b[is_candidate])
        yield {"a": ids[ids != ids[roots]], "b": ids[roots][ids != ids[roots]]}

    width = forest.label_bytes
    tree_labels = sets.selectExpr(
        "*", f"explode(sequence(0, {forest.trees - 1})) AS tree"
    ).selectExpr(
        f"substring(labels, 1 + tree * {width}, {width}) AS label", "doc_id", "summary"
    )
    num_tasks = compute_num_tasks(
        sets.sparkSession, num_sets * forest.trees, *_LABELS_PER_TASK
    )
    partitioned = tree_labels.repartitionByRange(num_tasks, "label", "doc_id")
    return map_partitions(
        partitioned.sortWithinPartitions("label", "doc_id"),
        find_partition_edges,
        EDGE_SCHEMA,
    )


def _get_member_shingles(
    families: DataFrame, sets: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the full shingle set of each family member, with the family's total weight."""

    def add_shingles(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
        columns = dict(zip(batch.schema.names, batch.columns))
        return {
            **columns,
            "shingles": segments_to_list_array(shingles.view(np.int64), offsets),
        }

    endpoints_expr = "explode(array(doc_id, component_id)) AS doc_id"
    members = families.selectExpr(endpoints_expr, "component_id AS family").distinct()
    members = materialize(members.join(sets.select("doc_id", "n_shingles"), "doc_id"))
    weights = members.groupBy("family").agg(
        expr(f"sum({_WEIGHT_EXPR}) AS family_weight")
    )
    members = broadcast_if_small(join_lookup(members, weights, ["family"], stored=True))
    schema = "doc_id long, family long, family_weight long, n_shingles long, shingles array<long>"
    return map_texts(texts.join(members, "doc_id"), add_shingles, schema)


def _find_exact_components(
    members: DataFrame, threshold: Fraction, block_weight: int
) -> DataFrame:
    """Find the connected components of the verified edges within each family.

    Each member of a large family is hashed to two blocks, which connects most of a near-duplicate
    group at linear cost. Members outside the largest component are then compared with every block.
    """
    num_blocks = _count_blocks("family_weight", block_weight)
    members, metrics = materialize_measuring(
        members.withColumn("blocks", num_blocks),
        weight=expr(f"sum({_WEIGHT_EXPR})"),
        most=F.max("blocks"),
    )
    num_tasks = compute_num_tasks(
        members.sparkSession, metrics["weight"] or 0, 100_000, block_weight
    )
    group_keys = [
        pmod(F.hash("family") + _assign_block("blocks", salt), lit(num_tasks))
        for salt in (1, 2)
    ]
    assignments = members.withColumn(
        "place", explode(array_distinct(array(group_keys)))
    )
    edges = _verify_edges(assignments, num_tasks, threshold)
    if (metrics["most"] or 0) <= 1:
        return find_connected_components(edges, "doc_id")

    components = materialize(find_connected_components(edges, "doc_id"))
    large_families = members.filter("blocks > 1")
    unmatched, block_metrics = _find_unmatched_members(
        large_families, components, block_weight
    )
    if block_metrics["most"] >= _PREFILTER_THRESHOLD:
        large_families = materialize(
            _filter_linkable_members(large_families, threshold)
        )
        unmatched, block_metrics = _find_unmatched_members(
            large_families, components, block_weight
        )
    extra_edges = _verify_edges(
        _assign_block_pairs(unmatched, large_families),
        block_metrics["meetings"] or 1,
        threshold,
    )
    return find_connected_components(
        components.toDF("a", "b").union(extra_edges), "doc_id"
    )


def _filter_linkable_members(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep members that share enough shingles with the rest of their family to possibly match.

    This prunes pages that share only boilerplate without comparing them.
    """
    doc_shingles = members.select(
        "family", "doc_id", explode("shingles").alias("shingle")
    )
    unshared_counts = (
        doc_shingles.groupBy("family", "shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("unshared"))
    )
    shared_count = col("n_shingles") - zeroifnull("unshared")
    is_linkable = (
        shared_count * threshold.denominator >= col("n_shingles") * threshold.numerator
    )
    return (
        members.join(unshared_counts, "doc_id", "left")
        .filter(is_linkable)
        .drop("unshared")
    )


def _find_unmatched_members(
    members: DataFrame, components: DataFrame, block_weight: int
) -> tuple[DataFrame, dict]:
    """Return the members outside their family's largest component by weight, and block metrics.

    The ``stray_blocks`` column is the number of blocks those members fill in their family. The
    metrics are its maximum (``most``) and the total block pairs to compare (``meetings``).
    """
    membership = (
        members.drop("shingles").join(components, "doc_id", "left")
    ).selectExpr(
        "doc_id",
        "family",
        "coalesce(component_id, doc_id) AS part",
        f"{_WEIGHT_EXPR} AS weight",
    )
    weights = membership.groupBy("family", "part").agg(F.sum("weight").alias("weight"))
    family_stats = weights.groupBy("family").agg(
        F.max(struct("weight", "part"))["part"].alias("bulk"),
        _count_blocks(F.sum("weight") - F.max("weight"), block_weight).alias(
            "stray_blocks"
        ),
        _count_blocks(F.sum("weight"), block_weight).alias("all_blocks"),
    )
    family_stats, metrics = materialize_measuring(
        family_stats,
        most=expr("zeroifnull(max(stray_blocks))"),
        meetings=expr("sum(stray_blocks * all_blocks)"),
    )
    unmatched = join_lookup(membership, family_stats, ["family"]).filter("part != bulk")
    return (
        members.join(
            broadcast_if_small(unmatched.select("doc_id", "stray_blocks")), "doc_id"
        ),
        metrics,
    )


def _assign_block_pairs(unmatched: DataFrame, members: DataFrame) -> DataFrame:
    """Replicate rows into one group (``place``) per pair of unmatched block and family block."""
    block_counts = unmatched.select("family", "stray_blocks").distinct()
    member_replicas = join_lookup(
        members, block_counts, ["family"], stored=True
    ).filter("stray_blocks > 0")
    member_replicas = member_replicas.withColumn(
        "guest", explode(expr("sequence(0, stray_blocks - 1)"))
    )
    unmatched_replicas = unmatched.withColumn(
        "host", explode(expr("sequence(0, blocks - 1)"))
    )
    replicas = member_replicas.withColumn(
        "host", _assign_block("blocks", 1)
    ).unionByName(
        unmatched_replicas.withColumn("guest", _assign_block("stray_blocks", 2))
    )
    return replicas.withColumn("place", xxhash64("family", "host", "guest"))


def _verify_edges(
    assignments: DataFrame, num_tasks: int, threshold: Fraction
) -> DataFrame:
    def verify_group(group: pa.RecordBatch) -> Iterator[Columns]:
        group = group.sort_by("family")
        ids = group["doc_id"].to_numpy()
        shingles = group["shingles"]
        sets = np.split(shingles.values.to_numpy(), shingles.offsets.to_numpy()[1:-1])
        offsets = find_group_offsets(group["family"].to_numpy())
        edges = [
            (ids[start + a], ids[start + b])
            for start, stop in zip(offsets[:-1], offsets[1:])
            for a, b in find_similarity_edges(sets[start:stop], threshold)
        ]
        yield {"a": [a for a, _ in edges], "b": [b for _, b in edges]}

    projected = assignments.select("place", "family", "doc_id", "shingles")
    return map_groups(projected, "place", num_tasks, verify_group, EDGE_SCHEMA)


def _count_blocks(weight: Column | str, block_weight: int) -> Column:
    return ceil(try_divide(weight, lit(block_weight)))


def _assign_block(num_blocks_col: str, salt: int) -> Column:
    return pmod(xxhash64("doc_id", lit(salt)), num_blocks_col)
