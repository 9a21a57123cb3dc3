"""Exact and fuzzy line deduplication across a corpus, implemented entirely in Spark SQL.

Two lines within edit distance k become equal after deleting at most k words from each. These deletion
variants are hashed into join keys, and each candidate pair is verified by its word-level edit distance.
A variant is paired only with the earliest compatible line, so the number of comparisons stays linear
rather than quadratic, even for a template with millions of instances.

Lines that share no block hash with another line cannot match, so they skip variant generation.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame

from riskloom.functions.syntax import array_of
from riskloom.llm.documents import KEY, join_document_attributes
from riskloom.llm.edits import (
    BOTH_ENDS,
    block_hashes,
    deletion_variants,
    within_edit_distance,
)
from riskloom.llm.groups import with_group_aggregates
from riskloom.operators.frames import aggregate, project, with_columns
from riskloom.operators.joins import salted_left_join
from riskloom.session import stage

Unit = Literal["word", "character"]

# Lines are ordered by document id (nulls last), then by position within the document.
LINE_POSITION_EXPR = "struct(isnull(doc_id) AS lacks_id, doc_id, text_hash, line_no)"
CONTENT_HASH_COLUMNS = ["content_a", "content_b"]
IRREGULAR_WHITESPACE = ("  ", r"\t", r"\u000b", r"\u000c", r"\r")


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, min_units: int = 5, unit: Unit = "word"
) -> DataFrame:
    """Remove every line that is within ``max_edits`` of an earlier line in the corpus.

    An edit inserts, deletes or replaces a ``unit``, after whitespace is normalised. Lines with fewer
    than ``min_units`` units only match exactly. The earlier line may be in the same document, and
    may itself be removed. A candidate line of n units generates about (2n)^k / k! variants for
    k edits, so ``max_edits`` above 1 is expensive for long lines.

    Returns one row per input row: ``doc_id``, the deduplicated ``text``, the original ``n_lines``,
    ``n_removed``, and ``removed_lines`` (zero-based line numbers).

    A null text stays null and has no lines. Blank lines are always kept, and long lines are never
    truncated. Null ids sort last, and texts that share an id are ordered by hash. Rows with the same
    id and text are treated as one document and get the same result. Other columns are ignored,
    and empty input returns no rows.
    """
    if not 0 <= max_edits < min_units or unit not in ("word", "character"):
        raise ValueError(
            "max_edits lies between 0 and min_units - 1, and unit is 'word' or 'character'."
        )
    docs = docs.select("doc_id", "text")
    lines = _hash_lines(docs, max_edits, min_units, unit)
    duplicate_lines = _find_exact_duplicate_lines(lines)
    if max_edits:
        duplicate_lines = duplicate_lines.union(
            _find_near_duplicate_lines(
                _find_candidate_lines(docs, lines, unit), max_edits
            )
        )
    removals = stage(
        aggregate(duplicate_lines, KEY, removed="sort_array(collect_set(line_no))")
    )

    docs_with_removals = project(
        join_document_attributes(docs, removals, extra_bytes="4 * size(removed)"),
        ["doc_id"],
        text="row.text",
        lines=r"split(row.text, '\n')",
        removed_lines="coalesce(removed, array())",
    )
    kept_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), removed_lines), line_no -> lines[line_no])"
    return project(
        docs_with_removals,
        ["doc_id"],
        text=rf"if(size(removed_lines) = 0, text, array_join({kept_lines_expr}, '\n'))",
        n_lines="bigint(coalesce(array_size(lines), 0))",
        n_removed="bigint(size(removed_lines))",
        removed_lines="removed_lines",
    )


def _tokenize_line_expr(line: str, unit: Unit) -> str:
    """Build a SQL expression that tokenises a line into units separated by single spaces."""
    needs_normalizing = " OR ".join(
        f"contains({line}, '{whitespace}')" for whitespace in IRREGULAR_WHITESPACE
    )
    words = rf"trim(if({needs_normalizing}, regexp_replace({line}, '[ \t-\r]+', ' '), {line}))"
    return (
        words
        if unit == "word"
        else rf"array_join(regexp_extract_all(replace({words}, ' ', '\t'), '(?s).', 0), ' ')"
    )


def _hash_lines(
    docs: DataFrame, max_edits: int, min_units: int, unit: Unit
) -> DataFrame:
    """Return one row per non-blank line, with its 128-bit content hash and its block hashes."""
    lines = project(docs, ["text"], **KEY).selectExpr(
        *KEY,
        rf"posexplode(transform(split(text, '\n'), line -> {_tokenize_line_expr('line', unit)})) AS (line_no, units)",
    )
    with_counts = with_columns(
        lines.where("units != ''"),
        n="octet_length(units) - octet_length(replace(units, ' ')) + 1",
    )
    return stage(
        project(
            with_counts,
            [*KEY, "line_no"],
            content_a="xxhash64(units)",
            content_b="xxhash64(1, units)",
            blocks=f"if({max_edits} > 0 AND n >= {min_units}, {block_hashes('units', 'n', max_edits)}, NULL)",
        )
    )


def _find_exact_duplicate_lines(lines: DataFrame) -> DataFrame:
    duplicates = with_group_aggregates(
        lines,
        CONTENT_HASH_COLUMNS,
        [*KEY, "line_no"],
        "n > 1",
        n="count(*)",
        earliest=f"min({LINE_POSITION_EXPR})",
    )
    return duplicates.where(f"{LINE_POSITION_EXPR} > earliest").select(*KEY, "line_no")


def _find_candidate_lines(docs: DataFrame, lines: DataFrame, unit: Unit) -> DataFrame:
    """Return the first occurrence of each line sharing a block with another, with ``line`` ids in corpus order."""
    blocks = project(
        lines, ["content_a"], block="explode(blocks)", origin="spark_partition_id()"
    )
    shared_blocks = with_group_aggregates(
        blocks,
        ["block"],
        ["content_a", "origin"],
        "differ",
        differ="min(content_a) < max(content_a)",
    )
    end_flags = aggregate(
        shared_blocks, ["content_a"], open_ends=f"int(bit_or(block & {BOTH_ENDS}))"
    )
    first_occurrences = aggregate(
        lines.where("isnotnull(blocks)"),
        CONTENT_HASH_COLUMNS,
        place=f"min({LINE_POSITION_EXPR})",
    ).join(end_flags, "content_a")
    numbered = with_columns(
        stage(first_occurrences.drop(*CONTENT_HASH_COLUMNS)).orderBy("place"),
        line="monotonically_increasing_id()",
    )
    candidates_by_doc = stage(
        aggregate(
            numbered.selectExpr("*", "place.*"),
            KEY,
            wanted="collect_list(struct(line, line_no, open_ends))",
        )
    )
    candidate_docs = join_document_attributes(
        docs, candidates_by_doc, extra_bytes="56 * size(wanted)"
    ).where("isnotnull(wanted)")
    with_units_expr = f"transform(wanted, one -> struct(one, {_tokenize_line_expr('lines[one.line_no]', unit)} AS units))"
    candidate_lines = project(
        candidate_docs, [*KEY, "wanted"], lines=r"split(row.text, '\n')"
    ).selectExpr(*KEY, f"inline({with_units_expr})")
    return stage(candidate_lines.select(*KEY, "one.*", "units"))


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the document key and line number of each line within ``max_edits`` of an earlier line."""
    earliest_by_budget = array_of(
        f"min(if(closed <= {budget}, line, NULL))" for budget in range(max_edits + 1)
    )
    variants = deletion_variants(lines, max_edits)
    shared_variants = with_group_aggregates(
        variants,
        ["key"],
        ["line"],
        "differ",
        differ="min(line) < max(line)",
        earliest=earliest_by_budget,
    )
    pairs = stage(
        project(shared_variants, ["line"], earlier="earliest[spare]")
        .where("earlier < line")
        .distinct()
    )

    with_earlier = salted_left_join(
        pairs, project(lines, [], earlier="line", before="units"), ["earlier"], ["line"]
    )
    tokenized_pairs = with_columns(
        with_earlier.join(lines, "line"), a="split(units, ' ')", b="split(before, ' ')"
    )
    # Bind the arrays to a lambda variable so each line is split once rather than at every reference.
    is_match_expr = f"exists(array(struct(a, b)), pair -> {within_edit_distance('pair.a', 'pair.b', max_edits)})"
    return tokenized_pairs.where(is_match_expr).select(*KEY, "line_no")
