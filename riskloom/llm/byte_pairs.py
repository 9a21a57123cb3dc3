"""Byte-level BPE tokenisation backed by a ``tokenizers`` file."""

from __future__ import annotations

import string

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from riskloom.llm.chunks import ID_TYPE, ChunkTokenizer
from riskloom.llm.ragged import RaggedArray, sizes_to_offsets
from riskloom.llm.words import byte_class

ASCII_LETTER = byte_class(string.ascii_letters)
ASCII_VISIBLE = byte_class(string.ascii_letters + string.digits + string.punctuation)

# UTF-8 lead bytes of non-ASCII whitespace: U+0085, U+00A0, U+1680, U+2000 to U+205F and U+3000.
MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
NON_SPACE_LEAD_BYTE = (ASCII_VISIBLE | byte_class("", non_ascii=True)) & ~np.isin(
    np.arange(256), MULTIBYTE_SPACE_LEAD_BYTES
)


class BytePairTokenizer(ChunkTokenizer):
    """Matches ``tokenizers`` output without adding special tokens. Any in the input are encoded as plain text."""

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        uses_default_split = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        has_custom_tokens = any(
            not token.special
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if (
            not uses_default_split
            or pre_tokenizer.add_prefix_space
            or self._tokenizer.normalizer
            or has_custom_tokens
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark split points only where the pre-tokenizer regex ends a match regardless of context."""
        is_letter = ASCII_LETTER.take(data)
        is_boundary = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
        is_boundary[:-1] |= (data[1:-1] == ord(" ")) & NON_SPACE_LEAD_BYTE.take(
            data[2:]
        )
        before_newline = np.flatnonzero(data[1:] == ord("\n"))
        is_boundary[before_newline] |= ASCII_VISIBLE[data[before_newline]]
        return is_boundary

    def encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        # Set on every call because this setting is lost during pickling.
        self._tokenizer.encode_special_tokens = True
        words = [chunk.decode() for chunk in chunks]
        [encoding] = self._tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            sizes_to_offsets(list(map(len, chunks))),
        )
        return (
            RaggedArray(ids, offsets)
            .to_binary()
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
