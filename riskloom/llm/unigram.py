"""SentencePiece encoding and decoding, using Viterbi segmentation over a double-array trie."""

from __future__ import annotations

import math
from array import array
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from sentencepiece import SentencePieceProcessor

from riskloom.llm.chunks import TOKENISING_SLICE_BYTES, ChunkTokenizer
from riskloom.llm.ragged import RaggedArray
from riskloom.llm.tasks import apply_arrow_kernel

# SentencePiece conventions: the whitespace marker, the surface form of an unknown piece, and the
# penalty subtracted from the minimum piece score for an out-of-vocabulary character.
SPACE_MARKER = "▁"
UNKNOWN_SURFACE = " ⁇ "
UNKNOWN_PENALTY = 10.0

NO_PIECE = -1


class DoubleArrayTrie:
    """A double-array trie with byte-string keys (Aoe, 1989).

    The transition from ``state`` to ``base[state] + byte`` is valid if ``check`` equals ``state`` at
    that index. The root is state 0, and ``value`` maps each terminal state to its key's id.
    """

    def __init__(self, ids: Mapping[bytes, int]):
        transitions = defaultdict(set)
        for key in ids:
            for length, byte in enumerate(key):
                transitions[key[:length]].add(byte)
        bases = self._first_fit(transitions)
        size = max(bases.values(), default=0) + 256
        self.base = [0] * size
        self.check = [-1] * size
        self.value = [NO_PIECE] * size
        for prefix, base in bases.items():
            state = bases[prefix[:-1]] + prefix[-1] if prefix else 0
            self.base[state] = base
            for byte in transitions[prefix]:
                self.check[base + byte] = state
                self.value[base + byte] = ids.get(prefix + bytes([byte]), NO_PIECE)

    @staticmethod
    def _first_fit(transitions: Mapping[bytes, set[int]]) -> dict[bytes, int]:
        """Allocate base offsets by first fit, in descending fan-out order so that smaller nodes fill the gaps."""
        occupied, bases = bytearray(512), {}
        nodes_by_fanout = sorted(transitions.items(), key=lambda node: -len(node[1]))
        for _, nodes in groupby(nodes_by_fanout, key=lambda node: len(node[1])):
            slot = 255
            for prefix, children in nodes:
                min_byte = min(children)
                slot = occupied.index(0, slot + 1)
                while any(occupied[slot - min_byte + byte] for byte in children):
                    slot = occupied.index(0, slot + 1)
                bases[prefix] = slot - min_byte
                for byte in children:
                    occupied[slot - min_byte + byte] = 1
                occupied.extend(bytes(max(slot + 513 - len(occupied), 0)))
        return bases


class UnigramTokenizer(ChunkTokenizer):
    """A lossless tokenizer that selects the segmentation with the highest total log score.

    ``surfaces`` maps each id to its bytes, ``log_scores`` scores the ids eligible for segmentation,
    and ``byte_ids`` lists the 256 byte-fallback ids for out-of-vocabulary characters. A space is
    prepended when encoding and stripped when decoding. Text is not normalised.
    """

    def __init__(
        self,
        surfaces: Sequence[bytes],
        log_scores: Mapping[int, float],
        byte_ids: Sequence[int],
    ):
        super().__init__()
        self.log_scores = dict(log_scores)
        self.unknown_score = min(log_scores.values()) - UNKNOWN_PENALTY
        self._byte_ids = list(byte_ids)
        self._surfaces = pa.array(
            [*surfaces, UNKNOWN_SURFACE.encode()], pa.large_binary()
        )
        self._trie = DoubleArrayTrie({surfaces[piece]: piece for piece in log_scores})
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for piece in log_scores:
            for left_byte, right_byte in zip(surfaces[piece], surfaces[piece][1:]):
                self._separable[left_byte, right_byte] = False

    @classmethod
    def from_file(cls, path: str) -> UnigramTokenizer:
        """Load the vocabulary of a SentencePiece model with byte fallback.

        Unigram models store log scores. BPE models store merge ranks instead, which are converted
        to log probabilities using Zipf's law; the resulting ids are valid for that model, but may
        differ from its BPE segmentation.
        """
        model = SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{path} has no byte fallback.")
        special = {
            piece: b""
            for piece in range(len(model))
            if model.is_control(piece) or model.is_unused(piece)
        }
        special |= {piece: bytes([byte]) for byte, piece in enumerate(byte_ids)}
        special[model.unk_id()] = UNKNOWN_SURFACE.encode()
        surfaces = (
            model.id_to_piece(piece).replace(SPACE_MARKER, " ").encode()
            for piece in range(len(model))
        )
        scores = {
            piece: model.get_score(piece)
            for piece in range(len(model))
            if piece not in special
        }
        if all(score.is_integer() for score in scores.values()):
            harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
            ranked = enumerate(sorted(scores, key=scores.get, reverse=True), 1)
            scores = {piece: -math.log(rank * harmonic_sum) for rank, piece in ranked}
        return cls(
            [special.get(piece, surface) for piece, surface in enumerate(surfaces)],
            scores,
            byte_ids,
        )

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: character boundaries whose adjacent byte pair occurs in no piece."""
        return self._separable.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        return [self._best_path(chunk).tobytes() for chunk in chunks]

    def best_split(self, data: bytes) -> list[int]:
        """Return the ids of the best segmentation of UTF-8 bytes, breaking ties in favour of longer final pieces."""
        return self._best_path(data).tolist()

    def _best_path(self, data: bytes) -> array:
        """Run Viterbi over a lattice stored in typed arrays, using 16 bytes of memory per input byte."""
        base = self._trie.base
        check = self._trie.check
        value = self._trie.value
        log_scores = self.log_scores
        size = len(data)
        scores = array("d", [-math.inf]) * (size + 1)
        backpointers = array("i", [0]) * (size + 1)
        last_piece = array("i", [NO_PIECE]) * (size + 1)
        scores[0], start = 0.0, 0
        while start < size:
            lead_byte = data[start]
            next_start = start + (
                1
                if lead_byte < 0xC0
                else 2 if lead_byte < 0xE0 else 3 if lead_byte < 0xF0 else 4
            )
            if (score := scores[start] + self.unknown_score) > scores[next_start]:
                scores[next_start], backpointers[next_start], last_piece[next_start] = (
                    score,
                    start,
                    NO_PIECE,
                )
            state, end = 0, start
            while end < size and check[next_state := base[state] + data[end]] == state:
                state, end = next_state, end + 1
                if (piece := value[state]) != NO_PIECE and (
                    score := scores[start] + log_scores[piece]
                ) > scores[end]:
                    scores[end], backpointers[end], last_piece[end] = (
                        score,
                        start,
                        piece,
                    )
            start = next_start

        reversed_ids, end = array("i"), size
        while end:
            start, piece = backpointers[end], last_piece[end]
            if piece == NO_PIECE:
                reversed_ids.extend(
                    self._byte_ids[byte] for byte in reversed(data[start:end])
                )
            else:
                reversed_ids.append(piece)
            end = start
        return reversed_ids[::-1]

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        text = RaggedArray.of_bytes(texts)
        starts = text.bounds[:-1][text.sizes > 0]
        prefixed = RaggedArray(
            np.insert(text.values, starts, ord(" ")),
            text.bounds + np.searchsorted(starts, text.bounds),
        )
        return self.encode(prefixed.to_binary()).to_lists()

    def decode_lists(self, id_lists: pa.Array) -> pa.Array:
        ids = RaggedArray.of_lists(id_lists)
        unknown_id = len(self._surfaces) - 1
        valid_ids = np.where(
            (ids.values >= 0) & (ids.values < unknown_id), ids.values, unknown_id
        ).astype(np.int32)
        pieces = RaggedArray.of_bytes(self._surfaces.take(valid_ids))
        text = RaggedArray(pieces.values, pieces.bounds[ids.bounds])
        starts = text.bounds[:-1][text.sizes > 0]
        space_idx = starts[text.values[starts] == ord(" ")]
        return RaggedArray(
            np.delete(text.values, space_idx),
            text.bounds - np.searchsorted(space_idx, text.bounds),
        ).to_binary()


def encode(
    docs: DataFrame, tokenizer: UnigramTokenizer, output: str = "ids"
) -> DataFrame:
    """Encode each full ``text`` as piece ids in ``output``, replacing any existing column of that name.

    Null or empty text produces no ids. Out-of-vocabulary characters and literal space markers use
    byte fallback. Rows are encoded independently, so duplicate rows, null ids and empty DataFrames
    are preserved.
    """
    ids = apply_arrow_kernel(
        docs.sparkSession,
        tokenizer.encode_texts,
        "array<int>",
        limit=TOKENISING_SLICE_BYTES,
    )
    return docs.withColumn(output, ids)


def decode(
    encoded: DataFrame, tokenizer: UnigramTokenizer, output: str = "text"
) -> DataFrame:
    """Decode each row's ``ids`` into ``output``. Ids from :func:`encode` round-trip to the original text.

    Null or empty arrays decode to an empty string. Control ids are skipped, null or unknown ids decode
    to ``⁇``, and invalid UTF-8 is replaced with U+FFFD.
    """
    decoded_bytes = apply_arrow_kernel(
        encoded.sparkSession, tokenizer.decode_lists, "binary", argument="ids"
    )
    return encoded.withColumn(output, make_valid_utf8(decoded_bytes.cast("string")))
