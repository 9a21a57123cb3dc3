"""Tests for line deduplication, compared with brute-force pairwise edit distance."""

import random

import pytest

from riskloom.llm.edits import within_edit_distance
from riskloom.llm.line_dedup import dedup_lines
from riskloom.operators.frames import create_literal_df
from tests.helpers import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sorted_rows,
    empty_documents,
    numbered_documents,
    edge_case_documents,
    generate_prose,
    words,
)


def _edit_distance(a, b):
    previous = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        current = [i]
        for j, y in enumerate(b, 1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (x != y))
            )
        previous = current
    return previous[-1]


def _brute_force_dedup(texts, max_edits, unit):
    def is_duplicate(a, b):
        comparable = min(len(a), len(b)) >= 5 and abs(len(a) - len(b)) <= max_edits
        return a == b or (comparable and _edit_distance(a, b) <= max_edits)

    seen = set()
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), []
        for line_number, line in enumerate(lines):
            tokens = tuple(line.split() if unit == "word" else " ".join(line.split()))
            if tokens and any(is_duplicate(tokens, other) for other in seen):
                removed.append(line_number)
            seen.add(tokens)
        deduped_text = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        yield doc_id, deduped_text, len(lines), len(removed), removed


@pytest.mark.parametrize(
    ("max_edits", "unit", "pieces"),
    [
        (1, "word", ["a ", "é  ", "cc\t"]),
        (1, "character", ["a", "😀", " "]),
        (0, "word", ["a ", "b\r"]),
    ],
)
def test_removes_line_iff_an_earlier_line_is_within_max_edits(
    spark, max_edits, unit, pieces
):
    rng = random.Random(0)
    lines = ["".join(rng.choices(pieces, k=rng.randint(0, 11))) for _ in range(420)]
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    actual = dedup_lines(numbered_documents(spark, texts), max_edits, unit=unit)
    assert rows(actual, "doc_id") == list(_brute_force_dedup(texts, max_edits, unit))


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_detects_mixed_edits_only_up_to_max_edits(spark, max_edits):
    rng = random.Random(max_edits)

    def apply_random_edits(line):
        line = list(line)
        for _ in range(rng.randint(max_edits, max_edits + 1)):
            position = rng.randint(0, len(line))
            delete_count, inserted_words = rng.choice(
                [(1, []), (0, ["new"]), (1, ["other"])]
            )
            line[position : position + delete_count] = inserted_words
        return line

    originals = [
        rng.choices(words(seed, 4), k=rng.randint(5, 17)) for seed in range(120)
    ]
    texts = [
        " ".join(line)
        for original in originals
        for line in (original, apply_random_edits(original))
    ]
    rng.shuffle(texts)
    expected = list(_brute_force_dedup(texts, max_edits, "word"))
    assert 30 < sum(row[3] for row in expected) < len(originals)
    assert (
        rows(dedup_lines(numbered_documents(spark, texts), max_edits), "doc_id")
        == expected
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_within_edit_distance_matches_reference(spark, max_edits):
    rng = random.Random(1)
    pairs = [
        tuple(rng.choices("ab", k=rng.randint(0, 4 + max_edits)) for _ in "ab")
        for _ in range(600)
    ]
    df = create_literal_df(spark, pairs, "a array<string>, b array<string>")
    actual = df.selectExpr(within_edit_distance("a", "b", max_edits))
    assert [row[0] for row in actual.collect()] == [
        _edit_distance(*pair) <= max_edits for pair in pairs
    ]


def test_keeps_lines_that_only_match_through_a_later_line(spark):
    texts = ["x a b c d e", "a b c d e y", "a b c d e", "a b z c d e"]
    assert [
        row.n_removed
        for row in dedup_lines(numbered_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    ] == [0, 0, 1, 1]


@pytest.mark.parametrize(
    "options", [{"max_edits": -1}, {"max_edits": 5}, {"unit": "byte"}]
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        dedup_lines(empty_documents(spark), **options)


def test_handles_edge_case_rows_long_lines_and_frequent_templates(spark):
    long_line = " ".join(words(0, 50_000))
    template_rows = [(100 + n, f"Posted by user{n} in the forum") for n in range(2000)]
    extra_rows = [
        (20, long_line),
        (21, f"{long_line} more\n\nown"),
        (22, generate_prose(9)),
        *template_rows,
    ]
    docs = edge_case_documents(spark, "line", "removed", "units").unionByName(
        create_literal_df(spark, extra_rows, "doc_id long, text string"),
        allowMissingColumns=True,
    )
    unchanged_rows = [row[:2] for row in EDGE_CASE_ROWS if row[1] != generate_prose(9)]
    expected = [
        *unchanged_rows,
        (None, ""),
        extra_rows[0],
        (21, "\nown"),
        extra_rows[2],
        template_rows[0],
    ]
    actual = dedup_lines(docs).collect()
    emptied_rows = [(doc_id, "") for doc_id, _ in template_rows[1:]]
    assert sorted_rows(row[:2] for row in actual) == sorted_rows(
        [*expected, *emptied_rows]
    )
    assert {row.n_lines for row in actual if row.text is None} == {0}


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(empty_documents(spark)).collect() == []
