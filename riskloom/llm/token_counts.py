"""How many tokens each text has, exactly as its tokenizer's library counts them.

Texts reach Python as Arrow batches, and only their lengths go back. A tokenizer needs hundreds of
bytes for each token in flight, so texts are split at boundaries that no token can cross, and the
pieces are encoded in batches of equal byte size. Pieces repeat, and a worker remembers the lengths
of the frequent ones. Nothing is shuffled.
"""

from __future__ import annotations

import math
import os
import string
from abc import ABC, abstractmethod
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from riskloom.llm.ragged import RaggedArray, sizes_to_offsets
from riskloom.llm.tasks import apply_arrow_kernel
from riskloom.llm.words import byte_class
from riskloom.operators.frames import with_columns

# Equal pieces are merged within a window of text, and the new ones are encoded in much smaller batches.
WINDOW_BYTES = 2**21
BATCH_BYTES = 2**15

# A worker remembers this many pieces of at most this many characters. The frequent ones come early.
REMEMBERED_PIECES = 400_000
REMEMBERED_LENGTH = 24

VISIBLE = string.ascii_letters + string.digits + string.punctuation

# The last UTF-8 bytes of the white space beyond ASCII, which ends at U+3000.
WIDE_SPACE_ENDS = sorted(
    {chr(point).encode()[-1] for point in range(0x80, 0x3001) if chr(point).isspace()}
)

WORD_MARKER = "▁"


def balanced_batches(pieces: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    """Cut pieces into runs of about equal bytes. A run exceeds ``batch_bytes`` by less than one piece."""
    bounds = sizes_to_offsets(pc.binary_length(pieces).to_numpy())
    even_shares = np.linspace(
        0, bounds[-1], max(math.ceil(bounds[-1] / batch_bytes), 1), endpoint=False
    )
    edges = np.unique([*np.searchsorted(bounds, even_shares), len(pieces)])
    return (pieces[start:end] for start, end in pairwise(edges))


def _byte_pair_mask(before: str, after: str) -> np.ndarray:
    return np.outer(byte_class(before), byte_class(after))


class TokenCounter(ABC):
    """Counts the tokens of texts from the lengths of their pieces.

    ``safe[a, b]`` says that no token crosses from the byte ``a`` to the byte ``b``. Some tokenizers treat the
    start of a text specially, so all later pieces are encoded behind ``lead``, whose tokens are then taken off.
    """

    def __init__(self, safe: np.ndarray, lead: str):
        self._safe, self._lead = safe, lead
        self._remembered: dict[str, int] = {}

    @staticmethod
    def from_file(path: str) -> TokenCounter:
        """Load a ``tokenizers`` file (``.json``) or a SentencePiece model (``.model``)."""
        kinds = {".json": _TokenizersCounter, ".model": _SentencePieceCounter}
        _, ending = os.path.splitext(path)
        if ending not in kinds:
            raise ValueError(
                f"{path} is no tokenizer file; those end in {' or '.join(kinds)}."
            )
        return kinds[ending](path)

    @abstractmethod
    def encoded_lengths(self, batch: list[str]) -> list[int]:
        """Have the library encode a batch, and keep only the number of ids of each item."""

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Cut each text at all safe boundaries. An empty text has no piece."""
        text = RaggedArray.of_bytes(texts)
        is_cut = np.ones(len(text.values) + 1, bool)
        is_cut[1:-1] = self._safe[text.values[:-1], text.values[1:]]
        is_cut[text.bounds] = True
        cuts = np.flatnonzero(is_cut)
        pieces = RaggedArray(text.values, cuts).to_binary().view(pa.string())
        return pa.ListArray.from_arrays(
            pa.array(np.searchsorted(cuts, text.bounds), pa.int32()), pieces
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """The number of tokens of each text."""
        split = self.split(texts)
        pieces = split.values
        bounds = split.offsets.to_numpy()
        lengths = np.concatenate(
            [
                np.zeros(0, np.int64),
                *map(self._following, balanced_batches(pieces, WINDOW_BYTES)),
            ]
        )
        if self._lead:
            firsts = np.unique(bounds)[:-1]
            lengths[firsts] = self._encode(pieces.take(firsts), "")
        return pa.array(RaggedArray(lengths, bounds).reduce(np.add))

    def _following(self, pieces: pa.Array) -> np.ndarray:
        """The lengths that pieces have inside a text. Only the distinct pieces that are new get encoded."""
        merged = pieces.dictionary_encode()
        distinct = merged.dictionary.to_numpy(zero_copy_only=False)
        lengths = np.array(
            [self._remembered.get(piece, -1) for piece in distinct], np.int64
        )
        new = np.flatnonzero(lengths < 0)
        lengths[new] = self._encode(merged.dictionary.take(new), self._lead)
        short = (
            entry
            for entry in zip(distinct[new], lengths[new].tolist())
            if len(entry[0]) <= REMEMBERED_LENGTH
        )
        self._remembered.update(
            islice(short, REMEMBERED_PIECES - len(self._remembered))
        )
        return lengths[merged.indices.to_numpy()]

    def _encode(self, pieces: pa.Array, lead: str) -> list[int]:
        [of_lead] = self.encoded_lengths([lead])
        return [
            length - of_lead
            for batch in balanced_batches(pieces, BATCH_BYTES)
            for length in self.encoded_lengths(
                [lead + piece for piece in batch.to_numpy(zero_copy_only=False)]
            )
        ]


class _TokenizersCounter(TokenCounter):
    """Tokens stay inside the words of the pre-tokenizer. If those run across spaces, texts are encoded whole."""

    def __init__(self, path: str):
        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        splitter = tokenizer.pre_tokenizer
        has_usual_pattern = (
            isinstance(splitter, pre_tokenizers.ByteLevel) and splitter.use_regex
        )
        if (
            has_usual_pattern
            and not splitter.add_prefix_space
            and tokenizer.normalizer is None
        ):
            safe, lead = self._ends_of_byte_level_words(), ""
        else:
            safe = _byte_pair_mask(VISIBLE if self._spaces_end_words() else "", " ")
            lead = "a"
        for token in tokenizer.get_added_tokens_decoder().values():
            for spelling in {
                token.content,
                token.content.lower(),
                token.content.upper(),
            }:
                spelt = list(spelling.encode())
                safe[spelt[:-1], spelt[1:]] = safe[:, spelt[0]] = safe[spelt[-1]] = (
                    False
                )
        super().__init__(safe, lead)

    @staticmethod
    def _ends_of_byte_level_words() -> np.ndarray:
        """A word ends before white space, and where a run of letters or of digits does."""
        ends_no_space = byte_class(VISIBLE, non_ascii=True)
        ends_no_space[WIDE_SPACE_ENDS] = False
        return (
            np.outer(ends_no_space, byte_class(" \t\n\r"))
            | _byte_pair_mask(string.ascii_letters, string.digits + string.punctuation)
            | _byte_pair_mask(string.digits, string.ascii_letters + string.punctuation)
        )

    def _spaces_end_words(self) -> bool:
        tokenizer = self._tokenizer
        if any(
            " " in token.content
            for token in tokenizer.get_added_tokens_decoder().values()
        ):
            return False
        probes = (
            tokenizer.encode(f"{sign} {sign}", add_special_tokens=False)
            for sign in VISIBLE
        )
        return all(probe.char_to_word(0) != probe.char_to_word(2) for probe in probes)

    def encoded_lengths(self, batch: list[str]) -> list[int]:
        # A task owns one core, so the library should not start threads for all of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return list(
            map(len, self._tokenizer.encode_batch_fast(batch, add_special_tokens=False))
        )


class _SentencePieceCounter(TokenCounter):
    """A space starts a new token, unless the vocabulary has entries of several words. Then texts are encoded whole."""

    def __init__(self, path: str):
        self._processor = SentencePieceProcessor(model_file=path)
        vocabulary = self._processor.id_to_piece(
            list(range(self._processor.vocab_size()))
        )
        spans_words = any(
            WORD_MARKER in entry.lstrip(WORD_MARKER) for entry in vocabulary
        )
        super().__init__(_byte_pair_mask("" if spans_words else VISIBLE, " "), "a")

    def encoded_lengths(self, batch: list[str]) -> list[int]:
        return list(map(len, self._processor.encode(batch, num_threads=1)))


def count_tokens(docs: DataFrame, counter: TokenCounter, limit: int) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` for each whole text, replacing columns so named.

    No begin, end or padding token is added and nothing is truncated. The spelling of a special token
    inside a text counts as the library counts it by default. A null text is empty and has no tokens, and
    a text of exactly ``limit`` tokens is not over it. A stretch without a safe boundary is encoded in one
    piece, however long. Rows do not affect each other, so repeated rows, null ids and empty tables pass
    through as they are.
    """
    sized = with_columns(docs, n_bytes="bigint(octet_length(coalesce(text, '')))")
    counted = sized.withColumn(
        "n_tokens",
        apply_arrow_kernel(
            docs.sparkSession, counter.count, "long", limit=WINDOW_BYTES
        ),
    )
    return with_columns(counted, over_limit=f"n_tokens > {limit}")
