"""Near-duplicate detection: generate candidates with min-max hashing and verify them on full shingle sets.

Documents with identical shingle sets form one node, and nodes that share a signature band share an
LSH bucket. A skewed bucket may hold a third of the corpus, so its pairs are never enumerated:

1. Every member is compared with the bucket's pivot, its most central node. This takes linear time and
   connects most of each duplicate group.
2. Buckets that still span several components are merged into clusters where they overlap. An exact
   prefix-filter join finds each cluster's remaining edges, verifying only pairs that share a rare difference.

Candidates are never dropped or capped. The only errors are false negatives for pairs that share no band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.llm.components import connected_components
from riskloom.llm.documents import KEY, filter_kept_documents, join_document_attributes
from riskloom.llm.groups import with_group_facts, with_group_aggregates
from riskloom.llm.minmax import SKETCH_SCHEMA, JaccardSimilarity
from riskloom.llm.prefix_join import find_edges_in_clusters
from riskloom.llm.tasks import apply_arrow_kernel, with_struct_fields
from riskloom.llm.tiles import find_edges_in_tiles
from riskloom.operators.frames import aggregate, project, with_columns
from riskloom.operators.joins import salted_left_join
from riskloom.session import stage


def find_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Group documents into connected components of near-duplicate texts.

    Words are split on ASCII whitespace and compared after ASCII lowercasing. Returns one row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id),
    ``kept`` (whether the row has that id), ``wins_tie`` and ``text_hash``.

    Null or blank texts match nothing, and long texts are never truncated. The similarity threshold
    is inclusive. Null ids sort last. Duplicate rows get the same result; if different texts share
    the group's smallest id, ``wins_tie`` marks one of them. Other columns are ignored, and empty
    input returns no rows.
    """
    sketch = apply_arrow_kernel(docs.sparkSession, similarity.sketch, SKETCH_SCHEMA)
    sketches = stage(
        with_struct_fields(project(docs, ["text"], **KEY), sketch).drop("text")
    )
    nodes = _nodes(sketches)
    members = _find_bucket_members(nodes)
    shingle_sets = _compute_shingle_sets(
        docs,
        nodes.join(members.select("node").distinct(), "node", "left_semi"),
        similarity,
    )

    pivot_edges = find_edges_in_tiles(
        _build_pivot_comparisons(members), ["pivot"], shingle_sets, similarity.confirm
    )
    components = stage(connected_components(pivot_edges))
    unresolved = stage(_find_unresolved_members(members, components))
    if not unresolved.isEmpty():
        cluster_edges = find_edges_in_clusters(
            _assign_clusters(unresolved), shingle_sets, similarity.min_percent
        )
        components = connected_components(
            components.toDF("a", "b").union(cluster_edges)
        )

    connected_nodes = stage(nodes.select("node", "first").join(components, "node"))
    canonical_docs = with_group_aggregates(
        connected_nodes, ["root"], ["node"], keeper="min(first)"
    ).select("node", "keeper")
    canonical_by_fingerprint = stage(
        project(
            nodes.join(canonical_docs, "node", "left"),
            ["fingerprint"],
            keeper="coalesce(keeper, first)",
        )
    )
    return project(
        salted_left_join(
            sketches.drop("buckets"),
            canonical_by_fingerprint,
            ["fingerprint"],
            spread=list(KEY),
        ),
        ["doc_id", "n_shingles"],
        component_id="if(n_shingles = 0, doc_id, keeper.doc_id)",
        kept="n_shingles = 0 OR doc_id <=> keeper.doc_id",
        wins_tie="n_shingles = 0 OR text_hash = keeper.text_hash",
        text_hash="text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` group, with all its columns unchanged."""
    return filter_kept_documents(
        docs,
        with_columns(find_near_duplicates(docs, similarity), kept="kept AND wins_tie"),
    )


def _nodes(sketches: DataFrame) -> DataFrame:
    """Assign a node id to each distinct non-empty shingle set and record its ``first`` document."""
    distinct_sets = aggregate(
        sketches.where("n_shingles > 0"),
        ["fingerprint", "n_shingles"],
        first="min(struct(isnull(doc_id) AS lacks_id, doc_id, text_hash))",
        buckets="any_value(buckets)",
    )
    return stage(with_columns(distinct_sets, node="monotonically_increasing_id()"))


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return each shared bucket's members, ``size`` and ``pivot`` (the member with the most collisions overall)."""
    node_buckets = project(nodes, ["node", "n_shingles"], bucket="explode(buckets)")
    members = with_group_aggregates(
        node_buckets, ["bucket"], ["node"], "size > 1", size="count(*)"
    )
    with_collisions = stage(
        with_columns(members, meetings="sum(size - 1) OVER (PARTITION BY node)")
    )
    return stage(
        with_group_aggregates(
            with_collisions,
            ["bucket"],
            ["node"],
            pivot="max_by(node, struct(meetings, -node))",
        )
    )


def _compute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Recompute the candidates' shingle sets from their text, to avoid storing a set for every document."""
    candidates = stage(nodes.select("node", "first.doc_id", "first.text_hash"))
    texts = (
        join_document_attributes(docs.select("doc_id", "text"), candidates)
        .where("isnotnull(node)")
        .select("node", "row.text")
    )
    shingles = apply_arrow_kernel(
        docs.sparkSession, similarity.shingle_lists, "array<long>"
    )
    return stage(texts.select("node", shingles.alias("shingles")))


def _build_pivot_comparisons(members: DataFrame) -> DataFrame:
    """Build one comparison group per pivot, containing the members of all its buckets."""
    return project(
        members, ["pivot", "node", "n_shingles"], probes="node = pivot"
    ).distinct()


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with their component ``label`` and the bucket's ``lowest`` label.

    Buckets of size two are skipped because the pivot has already been compared with the other member.
    """
    labelled = stage(
        with_columns(
            members.where("size > 2").join(components, "node", "left"),
            label="nvl(root, node)",
        )
    )
    label_bounds = {"lowest": "min(label)", "highest": "max(label)"}
    unresolved = with_group_aggregates(
        labelled, ["bucket"], ["node"], "lowest < highest", **label_bounds
    )
    return unresolved.select("node", "label", "lowest").distinct()


def _assign_clusters(unresolved: DataFrame) -> DataFrame:
    """Assign each node to one ``cluster`` covering all its unresolved buckets, so no pair is compared twice."""
    label_clusters = connected_components(
        project(unresolved, [], a="label", b="lowest")
    ).toDF("label", "cluster")
    return stage(
        with_group_facts(
            unresolved.drop("lowest").distinct(), label_clusters, ["label"], ["node"]
        )
    )
