"""Small test corpora. All text is synthetic."""

import random

from riskloom.operators.frames import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
SHORT_WORDS = "a of the to in and is it".split()


def words(seed: int, count: int) -> list[str]:
    """Generate random words with few duplicates."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=5)) for _ in range(count)]


def generate_prose(seed: int, count: int = 120) -> str:
    """Generate sentences of long and short words, with a few sentences per line."""
    rng = random.Random(seed)
    tokens = [
        rng.choice(SHORT_WORDS) if rng.random() < 0.3 else word[:6]
        for word in words(seed, count)
    ]
    sentences = (
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


LONG_TEXT = generate_prose(1, 120_000)

# Nulls in every column, empty and very long texts, a duplicate row, a duplicate id, and special characters.
EDGE_CASE_ROWS = [
    (1, None, "xx", "a"),
    (2, "", "xx", "a"),
    (3, " \t\r\n\x0b\x0c", None, "a"),
    (4, LONG_TEXT, "xx", None),
    (5, "z" * 70_000, None, "b"),
    (6, generate_prose(6), "xx", "b"),
    (6, generate_prose(6), "xx", "b"),
    (7, generate_prose(7), "xx", "b"),
    (7, generate_prose(8), "xx", "b"),
    (None, generate_prose(9), "xx", "b"),
    (None, None, None, None),
    (8, "Ünï cödé 漢字 😀\x00 ▁ <|endoftext|> it's \n\n x", None, "b"),
]


def documents(spark, rows, schema="doc_id long, text string"):
    return create_literal_df(spark, rows, schema).coalesce(3)


def numbered_documents(spark, texts):
    return documents(spark, enumerate(texts))


def edge_case_documents(spark, *conflicting_columns):
    """Return the edge-case rows with extra string columns that collide with operators' internal or output names."""
    extra_columns = [
        "row",
        "result",
        "text_hash",
        "value",
        "_salt",
        "a.b",
        *conflicting_columns,
    ]
    return documents(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in extra_columns)
    )


def empty_documents(spark):
    return documents(spark, [], DOCUMENT_SCHEMA)


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)
