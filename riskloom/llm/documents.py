"""Document keys and helpers for joining, filtering and sampling documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from riskloom.llm.key_filter import BloomFilter
from riskloom.operators.frames import aggregate, project, create_literal_df
from riskloom.operators.joins import null_safe_join, salted_left_join
from riskloom.session import stage

# Ids may be null or duplicated, so the key includes a text hash to distinguish rows with the same id.
KEY = {"doc_id": "bigint(doc_id)", "text_hash": "xxhash64(coalesce(text, ''))"}

BROADCAST_BYTES = 2**25
BYTES_PER_KEY = 64


def join_document_attributes(
    docs: DataFrame, attrs_df: DataFrame, extra_bytes: str = "0"
) -> DataFrame:
    """Left-join the staged ``attrs_df`` on ``KEY``. The original document columns are nested in the ``row`` struct.

    If ``attrs_df`` fits in ``BROADCAST_BYTES``, counting ``extra_bytes`` per row, it is broadcast to avoid
    shuffling the text. Otherwise a Bloom filter on its keys selects candidate documents for a salted join,
    and the remaining documents bypass the shuffle.
    """
    keyed_df = project(docs, [], row="struct(*)", **KEY)
    num_rows, num_bytes = attrs_df.selectExpr(
        "count(*)", f"coalesce(sum({BYTES_PER_KEY} + {extra_bytes}), 0)"
    ).first()
    if num_bytes <= BROADCAST_BYTES:
        return null_safe_join(keyed_df, broadcast(attrs_df), list(KEY), "left")
    flagged_df = BloomFilter.of(attrs_df, list(KEY), num_rows).mark(
        keyed_df, "may_match"
    )
    joined_df = salted_left_join(flagged_df.where("may_match"), attrs_df, list(KEY))
    return joined_df.unionByName(
        flagged_df.where("NOT may_match"), allowMissingColumns=True
    ).drop("may_match")


def filter_kept_documents(docs: DataFrame, keep_flags_df: DataFrame) -> DataFrame:
    """Filter ``docs`` using ``keep_flags_df``, which has the ``KEY`` columns and a ``kept`` flag for every row.

    Rows with the same id and text are deduplicated, keeping the one whose JSON representation sorts first.
    """
    per_key_df = aggregate(keep_flags_df, KEY, stays="bool_or(kept)", n="count(*)")
    dropped_or_duplicate_df = stage(per_key_df.where("NOT stays OR n > 1").drop("n"))
    flagged_df = join_document_attributes(docs, dropped_or_duplicate_df)
    filtered_df = flagged_df.where("isnull(stays)").select("row")
    if not dropped_or_duplicate_df.where("stays").isEmpty():
        filtered_df = filtered_df.union(
            aggregate(
                flagged_df.where("stays"), KEY, row="min_by(row, to_json(row))"
            ).select("row")
        )
    return filtered_df.select("row.*")


def sample_distinct_texts(
    docs: DataFrame, value: Column, max_texts: int, max_bytes: int
) -> DataFrame:
    """Compute ``value`` on a uniform sample of distinct texts and return it in one partition for model fitting.

    Texts are sampled without truncation, up to ``max_texts`` and ``max_bytes``, skipping any that exceed the
    remaining byte budget. Sampling is by text hash, so it is independent of duplicate counts and partitioning.
    """
    texts_df = project(docs.where("isnotnull(text)"), ["text"], draw="xxhash64(text)")
    sizes_df = (
        aggregate(texts_df, ["draw"], size="max(octet_length(text))")
        .orderBy("draw")
        .limit(max_texts)
    )
    sampled_hashes, remaining_bytes = [], max_bytes
    for text_hash, num_bytes in sizes_df.collect():
        if num_bytes <= remaining_bytes:
            sampled_hashes.append(text_hash)
            remaining_bytes -= num_bytes
    matched_df = texts_df.join(
        broadcast(
            create_literal_df(docs.sparkSession, zip(sampled_hashes), "draw long")
        ),
        "draw",
        "left_semi",
    )
    sample_df = matched_df.distinct().select("draw", value.alias("value"))
    return sample_df.orderBy("draw").limit(max_texts).select("value").coalesce(1)
