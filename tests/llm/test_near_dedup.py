"""Test near-duplicate clustering against a brute-force all-pairs comparison in Python."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import components, prefix_join, tiles
from riskloom.llm.components import connected_components
from riskloom.llm.minmax import JaccardSimilarity
from riskloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from riskloom.operators.frames import create_literal_df
from tests.helpers import rows
from tests.llm.corpora import (
    LONG_TEXT,
    sorted_rows,
    empty_documents,
    numbered_documents,
    edge_case_documents,
    generate_prose,
    words,
)

COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def _shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width, 0) + bool(tokens))
    }


def _find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted([roots[a], roots[b]])
        roots = (
            {node: low if root == high else root for node, root in roots.items()}
            if low != high
            else roots
        )
    return roots


def _apply_edits(original, num_edits, seed):
    rng, tokens = random.Random(seed), list(original)
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = rng.choice(["x", "y", f"new{seed}"])
    return " ".join(tokens)


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_SHINGLES", 9000)
    sliding_words = words(2, 200)
    template = words(3, 70)
    threshold_words = words(4, 102)
    texts = [
        *(_apply_edits(words(1, 100), seed % 6, seed) for seed in range(240)),
        *(" ".join(sliding_words[start : start + 100]) for start in range(0, 100, 5)),
        *(" ".join(template + words(seed, 12)) for seed in range(100, 160)),
        *(
            " ".join(threshold_words[start:end])
            for start, end in [(0, 102), (0, 87), (16, 102)]
        ),
        *[
            "one",
            "ONE",
            "one two",
            "one\n two",
            "Été",
            "été",
            "a a a a",
            "a a a",
            "",
            "",
        ],
    ]
    random.Random(0).shuffle(texts)
    shingle_sets = [_shingles(text, 3) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    roots = _find_component_roots(
        range(len(texts)),
        (p for p in pairs if _is_near_duplicate(*(shingle_sets[i] for i in p))),
    )
    result_df = find_near_duplicates(
        numbered_documents(spark, texts), JaccardSimilarity(3, 85)
    )
    assert rows(result_df.select(COLUMNS)) == [
        (i, len(shingles), roots[i], roots[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def _is_near_duplicate(a, b):
    return bool(a) and 100 * len(a & b) >= 85 * len(a | b)


def _generate_variants(count):
    """Generate variants of one text, each with four words replaced from a pool of five.

    All variants are similar, but few pairs reach the similarity threshold.
    """
    rng = random.Random(5)
    pool = words(6, 5)
    texts = []
    for _ in range(count):
        edits = dict(zip(rng.sample(range(150), 4), rng.choices(pool, k=4)))
        texts.append(
            " ".join(
                edits.get(position, word) for position, word in enumerate(words(5, 150))
            )
        )
    return texts


def _find_similar_pairs(shingle_sets):
    column_index = {
        shingle: index for index, shingle in enumerate(set().union(*shingle_sets))
    }
    incidence = np.zeros((len(shingle_sets), len(column_index)), np.float32)
    for row, shingles in zip(incidence, shingle_sets):
        row[list(map(column_index.get, shingles))] = 1
    intersections = incidence @ incidence.T
    sizes = incidence.sum(axis=1)
    return np.argwhere(
        np.triu(
            100 * intersections >= 85 * (np.add.outer(sizes, sizes) - intersections), 1
        )
    ).tolist()


@pytest.mark.parametrize(
    "tile_shingles", [20_000, 2500], ids=["one lane", "many lanes"]
)
def test_clusters_of_many_variants_match_brute_force(spark, monkeypatch, tile_shingles):
    monkeypatch.setattr(tiles, "TILE_SHINGLES", tile_shingles)
    texts = _generate_variants(1500)
    roots = _find_component_roots(
        range(len(texts)), _find_similar_pairs([_shingles(text, 3) for text in texts])
    )
    assert 100 < len(set(roots.values())) < len(texts) - 100
    result_df = find_near_duplicates(
        numbered_documents(spark, texts), JaccardSimilarity(3, 85)
    )
    assert rows(result_df.select("doc_id", "component_id")) == sorted(roots.items())


def test_prefix_join_prunes_most_pairs_before_verification(monkeypatch):
    shingle_sets = [_shingles(text, 3) for text in _generate_variants(1500)]
    base_shingles = _shingles(" ".join(words(5, 150)), 3)
    rarest_first = reversed(
        Counter(
            shingle
            for shingles in shingle_sets
            for shingle in sorted(shingles ^ base_shingles)
        ).most_common()
    )
    shingle_ranks = {shingle: rank for rank, (shingle, _) in enumerate(rarest_first)}
    diffs = [
        sorted(map(shingle_ranks.get, shingles ^ base_shingles))
        for shingles in shingle_sets
    ]
    shared_fields = {
        "probes": True,
        "asks": True,
        "answers": True,
        "lanes": 1,
        "lane": 0,
    }
    tile = [
        {
            "node": n,
            "label": n,
            "marks": diffs[n],
            "excess": 185 * len(diffs[n]) - 15 * len(shingles),
            **shared_fields,
        }
        for n, shingles in enumerate(shingle_sets)
    ]
    verified_counts = []
    original_common_marks = prefix_join.common_marks
    monkeypatch.setattr(
        prefix_join,
        "common_marks",
        lambda *args: verified_counts.append(len(args[-1]))
        or original_common_marks(*args),
    )
    edges = (
        prefix_join.find_tile_edges(370, pa.Table.from_pylist(tile))
        .to_pandas()
        .values.tolist()
    )
    assert _find_component_roots(
        range(len(shingle_sets)), edges
    ) == _find_component_roots(
        range(len(shingle_sets)), _find_similar_pairs(shingle_sets)
    )
    assert sum(verified_counts) < 0.15 * len(shingle_sets) ** 2 / 2


def test_duplicates_sharing_min_id_are_both_flagged_kept_but_deduplicate_to_one_row(
    spark,
):
    docs = create_literal_df(
        spark,
        [
            (1, generate_prose(1)),
            (1, generate_prose(1) + " end"),
            (2, generate_prose(1)),
        ],
        "doc_id long, text string",
    )
    assert rows(find_near_duplicates(docs).select("doc_id", "kept")) == [
        (1, True),
        (1, True),
        (2, False),
    ]
    assert [row.doc_id for row in drop_near_duplicates(docs).collect()] == [1]


def test_edge_case_rows(spark):
    docs = edge_case_documents(spark, "node", "kept", "buckets", "fingerprint")
    extra_docs = create_literal_df(
        spark,
        [(20, LONG_TEXT + " end"), (21, generate_prose(9) + " end")],
        "doc_id long, text string",
    )
    result_df = find_near_duplicates(
        docs.unionByName(extra_docs, allowMissingColumns=True)
    )
    root_rows = [
        (doc_id, doc_id, True) for doc_id in (1, 2, 3, 4, 5, 6, 6, 7, 7, None, 8, 21)
    ]
    expected = [*root_rows, (20, 4, False), (None, 21, False)]
    assert sorted_rows(
        result_df.select("doc_id", "component_id", "kept").collect()
    ) == sorted_rows(expected)


def test_empty_input(spark):
    assert find_near_duplicates(empty_documents(spark)).select(COLUMNS).collect() == []


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    similarity = JaccardSimilarity(1, 85)
    texts = [
        " ".join(words(seed, 12)[window])
        for seed in range(400)
        for window in (slice(9), slice(3, 12))
    ]
    signatures = similarity.signatures(similarity.shingle_sets(pa.array(texts)))
    matches = signatures[:, 0::2] == signatures[:, 1::2]
    assert [half.mean() for half in np.split(matches, 2)] == pytest.approx(
        [0.5, 0.5], abs=0.01
    )
    minhash_variance = 0.25 / (len(matches) / 2)
    assert matches.mean(axis=0).var() < 0.55 * minhash_variance


def test_rows_per_band_are_maximised_within_false_negative_limit():
    assert (JaccardSimilarity().band_rows, JaccardSimilarity(3, 85).band_rows) == (6, 8)
    with pytest.raises(ValueError, match="too few"):
        JaccardSimilarity(min_percent=10)


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 10)
    nodes = random.Random(0).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[100], node) for node in nodes[101:]),
        (nodes[1], nodes[0]),
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = rows(
            connected_components(
                create_literal_df(spark, [*edges, (999, 999)], "a long, b long")
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert actual == sorted(
        _find_component_roots([*nodes[:61], *nodes[100:]], edges).items()
    )
