"""Test tokenization against the Hugging Face tokenizer, and sequence packing against a sequential reference."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm.byte_pairs import BytePairTokenizer
from riskloom.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_layouts,
    tokenize_into_pieces,
)
from riskloom.operators.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sorted_rows,
    empty_documents,
    edge_case_documents,
)

HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
FRAGMENTS = [
    *" \n\t\r\x1c\x85  　'.,1é漢😀",
    "  ",
    "s",
    "re",
    "ll",
    "The",
    "<|endoftext|>",
]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return BytePairTokenizer(_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def stock_ids():
    reference = Tokenizer.from_file(_path("byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    return lambda text: reference.encode(text or "", add_special_tokens=False).ids


def _pack_sequentially(lengths, capacity):
    large_lengths = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    sequences = []
    while large_lengths:
        sequences.append([large_lengths.pop(0)])
        if best_fit := next(
            (
                length
                for length in large_lengths
                if length + sequences[-1][0] <= capacity
            ),
            None,
        ):
            large_lengths.remove(best_fit)
            sequences[-1].append(best_fit)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [
            sequence for sequence in sequences if sum(sequence) + length <= capacity
        ]:
            max(candidates, key=sum).append(length)
        else:
            sequences.append([length])
    return sorted(map(sum, sequences))


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_reference_tokenizer(tokenizer, stock_ids, texts):
    assert [ids.tolist() for ids in tokenizer.encode(pa.array(texts))] == list(
        map(stock_ids, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(_path("word_bpe_49k.json"))


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 24), max_size=60))
def test_layouts_match_sequential_packing(lengths):
    layouts = plan_layouts(Counter(lengths), 24)
    sequences = [
        [size for size, n in layout.runs for _ in range(n)]
        for layout in layouts
        for _ in range(layout.sequences)
    ]
    assert sorted(sum(sequences, [])) == sorted(lengths)
    assert sorted(map(sum, sequences)) == _pack_sequentially(lengths, 24)


def test_plan_size_is_bounded_for_large_piece_counts():
    rng = random.Random(0)
    layouts = plan_layouts(
        {length: rng.randrange(1, 10**9) for length in range(1, 2049)}, 2048
    )
    assert sum(len(layout.runs) for layout in layouts) < 20 * 2048


@pytest.mark.usefixtures("as_if_large")
def test_packed_pieces_have_no_gaps_or_overlaps(spark):
    rng = random.Random(0)
    input_rows = [(n, 0, rng.randint(1, 64), "replaced") for n in range(600)] + [
        (None, 0, 9, "replaced")
    ] * 300
    packed_pdf = pack_pieces(
        create_literal_df(
            spark, input_rows, "doc_id long, piece int, length long, offset string"
        ),
        64,
    ).toPandas()
    lengths_by_sequence = packed_pdf.sort_values("offset").groupby("sequence_id").length
    assert (lengths_by_sequence.cumsum() - packed_pdf.length).equals(packed_pdf.offset)
    assert sorted(lengths_by_sequence.sum()) == _pack_sequentially(
        [row[2] for row in input_rows], 64
    )
    assert packed_pdf.sequence_id.max() + 1 == packed_pdf.sequence_id.nunique()


def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, tokenizer, stock_ids
):
    capacity, expected = 512, []
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        ids = [*stock_ids(text), 0]
        ends = range(len(ids), 0, -capacity)[::-1]
        expected += [
            (doc_id, n, start, ids[start:end])
            for n, (start, end) in enumerate(zip([0, *ends], ends))
        ]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            edge_case_documents(spark, "length", "ids"), tokenizer, capacity, 0
        ),
        capacity,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (*row[:3], sequences[row.sequence_id][row.offset :][: row.length])
        for row in packed_df.collect()
    ]
    assert sorted_rows(actual) == sorted_rows(expected)
    assert max(map(len, sequences.values())) == capacity


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_literal_df(
                spark,
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
                "doc_id long, piece int, length long",
            ),
            8,
        )


def test_empty_input(spark, tokenizer):
    assert (
        pack_pieces(
            tokenize_into_pieces(empty_documents(spark), tokenizer, 8, 0), 8
        ).collect()
        == []
    )
