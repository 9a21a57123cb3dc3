"""Exact set-similarity join within clusters of highly similar sets.

Variants of one text share nearly all their shingles, so neither hashing nor a standard prefix filter
prunes their pairs. Instead, each set is represented by *tokens* (the ``marks`` column): its symmetric
difference with the majority shingles of its cluster. Two sets differ exactly where their tokens do.
For a threshold of t percent, define a set's *excess* as (100 + t) * tokens - (100 - t) * shingles.
Two sets then meet the threshold if and only if

    2 * (100 + t) * shared tokens >= excess(a) + excess(b).

Tokens are sorted by ascending frequency. A pair is verified only if it shares a token from which both sets
have enough tokens remaining: the prefix and positional filters of Xiao et al. (2008). Both are lossless.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.groups import with_group_facts, with_group_aggregates
from riskloom.llm.ragged import RaggedArray, sizes_to_offsets
from riskloom.llm.tiles import find_edges_in_tiles, node_tile_fraction
from riskloom.operators.frames import aggregate, project, with_columns
from riskloom.session import stage


def find_edges_in_clusters(
    nodes: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return edges ``a, b`` between similar nodes, with the same connectivity as all similar pairs in each cluster.

    ``nodes`` is a staged table of ``node``, ``cluster`` and ``label``, where nodes sharing a label are already known
    to be connected. ``shingle_sets`` contains the ``shingles`` of each node.
    """
    mark_worth = 2 * (100 + min_percent)
    node_tokens = stage(_with_tokens(nodes, shingle_sets, min_percent))
    centre_aggs = {
        "centre": "min_by(node, struct(excess, node))",
        "least_excess": "min(excess)",
    }
    with_centre = stage(
        with_group_aggregates(
            node_tokens.drop("marks"), ["cluster"], ["node"], **centre_aggs
        )
    )
    # If two nodes are similar without sharing a token, both are also similar to the node with the minimum excess.
    centre_edges = project(
        with_centre.where("excess + least_excess <= 0"), [], a="node", b="centre"
    )

    min_overlap = f"greatest(ceil((excess + least_excess) / {mark_worth}), 1)"
    with_prefix = with_columns(
        with_centre.join(_find_cross_label_tokens(node_tokens), "node"),
        prefix=f"int(size(marks) + 1 - {min_overlap})",
    )
    candidates = stage(with_prefix.where("prefix > 0"))
    payloads = candidates.select("node", "label", "excess", "marks")
    token_edges = find_edges_in_tiles(
        _shard_by_prefix(candidates),
        ["cluster", "lane"],
        payloads,
        partial(find_tile_edges, mark_worth),
    )
    return centre_edges.union(token_edges)


def _with_tokens(
    nodes: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Add each node's ``marks`` and ``excess``. ``probes`` flags nodes outside their cluster's most common label."""
    label_counts = aggregate(nodes, ["cluster", "label"], n="count(*)")
    cluster_stats = aggregate(
        label_counts,
        ["cluster"],
        members="sum(n)",
        main_label="max_by(label, struct(n, label))",
    )
    with_stats = stage(with_group_facts(nodes, cluster_stats, ["cluster"], ["node"]))
    exploded = project(
        with_stats.join(shingle_sets, "node"),
        ["cluster", "members"],
        shingle="explode(shingles)",
    )
    frequent = aggregate(
        exploded, ["cluster", "members", "shingle"], holders="count(*)"
    ).where("2 * holders > members")
    # The collected list is bounded: it has fewer than twice as many shingles as the cluster's average set.
    majority_sets = aggregate(frequent, ["cluster"], majority="collect_list(shingle)")
    with_majority = with_group_facts(
        with_stats, majority_sets, ["cluster"], ["node"]
    ).join(shingle_sets, "node")
    symmetric_diff = "coalesce(concat(array_except(shingles, majority), array_except(majority, shingles)), shingles)"
    return project(
        with_columns(with_majority, marks=symmetric_diff),
        ["node", "cluster", "label", "marks"],
        probes="label != main_label",
        excess=f"{100 + min_percent}L * size(marks) - {100 - min_percent}L * size(shingles)",
    )


def _find_cross_label_tokens(node_tokens: DataFrame) -> DataFrame:
    """Return each node's ``marks`` shared with another label, rarest first. Other tokens cannot merge components."""
    exploded = project(node_tokens, ["cluster", "node", "label"], mark="explode(marks)")
    token_aggs = {"holders": "count(*)", "is_telling": "min(label) < max(label)"}
    cross_label = with_group_aggregates(
        exploded, ["cluster", "mark"], ["node"], "is_telling", **token_aggs
    )
    return aggregate(
        cross_label,
        ["node"],
        marks="sort_array(collect_list(struct(holders, mark))).mark",
    )


def _shard_by_prefix(candidates: DataFrame) -> DataFrame:
    """Hash each cluster's tokens into ``lanes`` shards, and replicate a node to each ``lane`` of its prefix tokens.

    A cluster uses a single shard as long as tiling that shard would replicate its nodes less.
    """
    tile_fraction = node_tile_fraction("size(marks)")
    tiles = f"sum({tile_fraction})"
    tiles_by_token = f"sum({tile_fraction} * prefix)"
    n_shards = f"if({tiles_by_token} < 2 * {tiles} * ({tiles} - 1), ceil({tiles_by_token}), 1L)"
    with_shard_count = with_group_facts(
        candidates,
        stage(aggregate(candidates, ["cluster"], lanes=n_shards)),
        ["cluster"],
        ["node"],
    )
    return project(
        with_shard_count,
        ["cluster", "node", "probes", "lanes"],
        n_shingles="size(marks)",
        lane="explode(array_distinct(transform(slice(marks, 1, prefix), _mark -> pmod(_mark, lanes))))",
    )


def _expand_ranges(starts: np.ndarray, ends: np.ndarray) -> RaggedArray:
    """Return one row of indices for each range ``[start, end)``."""
    offsets = sizes_to_offsets(ends - starts)
    return RaggedArray(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts),
        offsets,
    )


def common_marks(
    marks: RaggedArray, is_own: np.ndarray, partners: np.ndarray
) -> np.ndarray:
    """For each candidate in ``partners``, count the tokens that are set in the ``is_own`` mask."""
    token_indices = _expand_ranges(marks.bounds[partners], marks.bounds[partners + 1])
    return token_indices.count(is_own[marks.values[token_indices.values]])


def find_tile_edges(mark_worth: int, tile: pa.Table) -> pa.Table:
    """Return edges from probe-side (``asks``) nodes to similar index-side (``answers``) nodes.

    A pair must share a prefix token in the tile's shard. Pairs that are already connected are skipped,
    so there are fewer edges than nodes.
    """
    nodes, excess, is_probe, on_probe_side, on_index_side = (
        tile[name].to_numpy()
        for name in ("node", "excess", "probes", "asks", "answers")
    )
    labels = tile["label"].to_numpy().copy()
    token_hashes = RaggedArray.of_lists(tile["marks"])
    vocabulary, token_ids = np.unique(token_hashes.values, return_inverse=True)
    tokens = token_hashes.holding(token_ids)
    row_ids = token_hashes.owners
    # The maximum excess a candidate can have if this is the first token the pair shares.
    max_excess = (
        mark_worth * (tokens.sizes[row_ids] - tokens.positions) - excess[row_ids]
    )
    in_prefix = (max_excess >= excess.min()) & (
        token_hashes.values % tile["lanes"][0].as_py() == tile["lane"][0].as_py()
    )

    # Sort the index by token, then by excess, so each token's eligible candidates form a contiguous range.
    excess_values = np.unique(excess)
    base_keys = token_ids * len(excess_values)
    keys = base_keys + np.searchsorted(excess_values, excess)[row_ids]
    index = np.flatnonzero(in_prefix & on_index_side[row_ids])
    index = index[np.argsort(keys[index])]
    lookups = tokens.holding(np.arange(len(token_ids))).where(
        in_prefix & on_probe_side[row_ids]
    )
    starts = np.searchsorted(keys[index], base_keys[lookups.values])
    ends = np.searchsorted(
        keys[index],
        (base_keys + np.searchsorted(excess_values, max_excess, "right"))[
            lookups.values
        ],
    )

    is_probe_token = np.zeros(len(vocabulary), bool)
    a = []
    b = []
    for probe in np.flatnonzero(lookups.sizes):
        probe_slice = slice(*lookups.bounds[probe : probe + 2])
        hits = index[_expand_ranges(starts[probe_slice], ends[probe_slice]).values]
        candidates = row_ids[hits[max_excess[hits] >= excess[probe]]]
        # If both nodes are probes, only the one with the higher id verifies the pair.
        should_verify = (labels[candidates] != labels[probe]) & ~(
            is_probe[candidates] & (nodes[candidates] > nodes[probe])
        )
        if not len(candidates := np.unique(candidates[should_verify])):
            continue
        is_probe_token[tokens[probe]] = True
        matches = candidates[
            mark_worth * common_marks(tokens, is_probe_token, candidates)
            >= excess[probe] + excess[candidates]
        ]
        is_probe_token[tokens[probe]] = False
        for neighbour in matches:
            if labels[neighbour] != labels[probe]:
                labels[labels == labels[neighbour]] = labels[probe]
                a.append(nodes[probe])
                b.append(nodes[neighbour])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
