"""Exact deduplication by Karp-Miller-Rosenberg block labelling (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks. Sorting assigns the same integer id to equal blocks and
distinct ids to different blocks. Adjacent ids are then paired and the pairs are assigned ids in the
same way, until each text has a single id. Hashes are used only for partitioning: equality is always
checked on content, so two different texts cannot collide. The text is shuffled once, in records of
bounded size, and each subsequent level halves the remaining data.
"""

from __future__ import annotations

import hashlib
import json
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from riskloom.functions.syntax import constant_array
from riskloom.llm.documents import KEY, filter_kept_documents
from riskloom.llm.groups import with_group_aggregates
from riskloom.llm.ragged import RaggedArray, sizes_to_offsets
from riskloom.llm.tasks import SLICE_BYTES, map_slices
from riskloom.operators.frames import aggregate, project, union_all, with_columns
from riskloom.session import stage

# Rows with the same id and text are collapsed into one record per input partition (``origin``).
ROW = [*KEY, "origin"]
BLOCKS = "doc_id long, text_hash long, origin int, position long, width long, content binary, digest binary"

# A content id encodes the rank within a sort bucket, then the bucket, then the level.
BUCKETS = 2**24
LEVELS = 32

# Hot keys (the most frequent contents in a sample) get the lowest ids before the sort, so that their
# rows need not be shuffled to one task. Any other content accounts for at most about 0.1% of the records.
PROBE_FRACTION = 0.01
MIN_PROBE_HITS = 3
MAX_FREQUENT = 1024


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Group documents whose texts are identical after ASCII lower-casing.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's largest id),
    ``group_size``, ``kept``, ``text_sha256`` of the normalised text, the text's integer
    ``identity`` within this result, and ``text_hash``.

    Null text is treated as empty, and texts are compared in full regardless of length. Null ids rank
    lowest. Duplicate rows and ids are all counted, and exactly one row per group is kept.
    Other columns are ignored, and empty input returns no rows.
    """
    content_ids = _assign_content_ids(docs, block_bytes)
    grouped = with_group_aggregates(
        content_ids,
        ["identity"],
        ROW,
        group_size="sum(copies)",
        keeper=f"max(struct({', '.join(ROW)}))",
    )
    return project(
        grouped.selectExpr("*", "explode(sequence(1L, copies)) AS copy"),
        ["doc_id"],
        keep_id="keeper.doc_id",
        group_size="group_size",
        kept=f"copy = 1 AND keeper <=> struct({', '.join(ROW)})",
        text_sha256="lower(hex(digest))",
        identity="identity",
        text_hash="text_hash",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Return the row that :func:`find_exact_duplicates` keeps for each group, with all columns unchanged."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, block_bytes))


def _assign_content_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Assign ids to blocks, then to pairs of ids, until every row has a single content id."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive.")
    rows = project(
        docs, [], **KEY, origin="spark_partition_id()", text="coalesce(text, '')"
    )
    split_blocks = partial(_split_into_blocks, block_bytes)
    blocks = with_columns(
        map_slices(rows, split_blocks, BLOCKS, 8 * SLICE_BYTES), copies="1L"
    )
    frequent_rank = _hot_key_rank_expr(
        map_slices(rows.sample(PROBE_FRACTION, seed=0), split_blocks, BLOCKS)
    )
    levels = [stage(_pair_adjacent_ids(_named(blocks, frequent_rank, 0)))]
    [max_blocks] = levels[0].selectExpr("coalesce(max(width), 1)").first()
    for level in range(1, (max_blocks - 1).bit_length() + 1):
        blocks = with_columns(levels[-1].where("width > 1"), width="(width + 1) div 2")
        # A pair is no more frequent than its parts, so sampling stops at the first level without hot keys.
        frequent_rank = frequent_rank and _hot_key_rank_expr(
            blocks.sample(PROBE_FRACTION, seed=0)
        )
        levels.append(stage(_pair_adjacent_ids(_named(blocks, frequent_rank, level))))
    return project(
        union_all(levels).where("width = 1"),
        [*ROW, "copies", "digest"],
        identity="content.head",
    )


def _split_into_blocks(block_bytes: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per block of the normalised texts. An empty text produces one empty block."""
    texts = RaggedArray.of_bytes(pc.ascii_lower(rows["text"]))
    block_counts = np.maximum(-(-texts.sizes // block_bytes), 1)
    blocks = RaggedArray(
        np.repeat(texts.bounds[:-1], block_counts), sizes_to_offsets(block_counts)
    )
    positions = blocks.positions
    starts = blocks.values + positions * block_bytes
    digests = pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary())
    return pa.record_batch(
        {
            **{name: rows[name].take(blocks.owners) for name in ROW},
            "position": positions,
            "width": block_counts[blocks.owners],
            "content": RaggedArray(
                texts.values, np.append(starts, len(texts.values))
            ).to_binary(),
            "digest": digests.take(pa.array(blocks.owners, mask=positions > 0)),
        }
    )


def _hot_key_rank_expr(sample: DataFrame) -> str | None:
    """Build SQL for the 1-based rank of ``content`` among the sample's sorted hot keys, or 0 for other values.

    Returns ``None`` if the sample has no hot keys.
    """
    key_counts = aggregate(sample, ["content"], n="count(*)").where(
        f"n >= {MIN_PROBE_HITS}"
    )
    hot_keys = key_counts.orderBy(desc("n"), "content").limit(MAX_FREQUENT)
    hashes, contents_json = hot_keys.selectExpr(
        "collect_list(xxhash64(content))", "to_json(sort_array(collect_list(content)))"
    ).first()
    if not hashes:
        return None
    sorted_keys = constant_array(
        json.loads(contents_json), sample.schema["content"].dataType.simpleString()
    )
    may_be_hot_key = (
        f"xxhash64(content) IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"
    )
    return f"if({may_be_hot_key}, array_position({sorted_keys}, content), 0)"


def _named(blocks: DataFrame, frequent_rank: str | None, level: int) -> DataFrame:
    """Replace ``content`` with an integer id, ``name``, that is unique to that content and level."""
    is_rare = "frequent_rank = 0"
    bucketed = with_columns(
        with_columns(blocks, frequent_rank=frequent_rank or "0L"),
        bucket=f"pmod(if({is_rare}, xxhash64(content), xxhash64({', '.join(ROW)}, position)), {BUCKETS})",
        content=f"if({is_rare}, content, NULL)",
    )
    rank_expr = f"bigint(dense_rank() OVER (PARTITION BY bucket ORDER BY content)) * {BUCKETS} + bucket"
    id_expr = f"if({is_rare}, {MAX_FREQUENT} + {rank_expr}, frequent_rank) * {LEVELS} + {level}"
    return project(
        bucketed, [*ROW, "position", "width", "copies", "digest"], name=id_expr
    )


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Combine the ids at positions 2i and 2i + 1 into the content at i. An unpaired last id is padded with -1."""
    with_pair_positions = with_columns(
        block_ids, is_head="position % 2 = 0", position="position div 2"
    )
    return aggregate(
        with_pair_positions,
        [*ROW, "position", "width"],
        content="struct(max(if(is_head, name, -1)) AS head, max(if(is_head, -1, name)) AS tail)",
        copies="sum(if(is_head, copies, 0))",
        digest="max(digest)",
    )
