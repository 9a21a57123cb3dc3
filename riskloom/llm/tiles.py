"""Tiled pairwise comparison within groups, keeping task size bounded regardless of group size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.groups import with_group_aggregates
from riskloom.operators.frames import project, with_columns
from riskloom.session import stage

# Approximate number of shingles on each side of a tile. Each node also adds a fixed overhead, which
# bounds the number of very small nodes in a tile.
TILE_SHINGLES = 250_000
NODE_WEIGHT = 20


def node_tile_fraction(n_shingles: str) -> str:
    """Build SQL for the fraction of one side of a tile that a node occupies."""
    return f"(({n_shingles} + {NODE_WEIGHT}) / {TILE_SHINGLES})"


def find_edges_in_tiles(
    candidates: DataFrame,
    by: Sequence[str],
    node_payloads: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    """Group ``candidates`` on the ``by`` columns and return the edges ``a, b`` that ``compare`` finds in each group.

    ``candidates`` has ``node``, ``n_shingles`` and ``probes``, and ``node_payloads`` has each node's large columns.
    Large groups are split into a grid of tiles. Probe nodes are hash-partitioned across grid rows (flagged ``asks``)
    and all nodes across grid columns (flagged ``answers``), so each probe-node pair is compared in exactly one tile.
    """

    def build_tile_count_expr(predicate: str) -> str:
        total_weight = f"sum(if({predicate}, n_shingles + {NODE_WEIGHT}, 0))"
        return f"least(ceil({total_weight} / {TILE_SHINGLES}), count_if({predicate}))"

    def compare_tile(tile: pa.Table) -> pa.Table:
        return compare(tile)

    with_grid_shape = with_group_aggregates(
        stage(candidates),
        by,
        ["node"],
        "height > 0 AND size > 1",
        height=build_tile_count_expr("probes"),
        width=build_tile_count_expr("true"),
        size="count(*)",
    )
    with_coordinates = with_columns(
        with_grid_shape,
        y="pmod(xxhash64(node, 0), height)",
        x="pmod(xxhash64(node, 1), width)",
    )
    column_tiles = "sequence(x, x + (height - 1) * width, width)"
    row_tiles = "sequence(y * width, y * width + width - 1)"
    tiles = project(
        with_columns(
            with_coordinates,
            tile=f"explode(if(probes, array_union({column_tiles}, {row_tiles}), {column_tiles}))",
        ),
        [*candidates.columns, "tile"],
        asks="probes AND tile div width = y",
        answers="tile % width = x",
    )
    return stage(
        tiles.join(node_payloads, "node")
        .groupBy(*by, "tile")
        .applyInArrow(compare_tile, "a long, b long")
    )
