"""Language identification with bit-sliced Bloom filters.

Each language has a Bloom filter of its byte n-grams. The filters share their hash functions and are
interleaved, with one bit per language in every slot, so a few lookups return a bitmask of all
languages that contain an n-gram. Hits in a text are counted per language and corrected for the
filter's expected false positives, and the language with the highest count is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, explode

from riskloom.functions.syntax import sql_literal
from riskloom.llm.ragged import RaggedArray
from riskloom.llm.tasks import (
    SLICE_BYTES,
    apply_arrow_kernel,
    count_keys,
    record,
    with_struct_fields,
)
from riskloom.llm.words import (
    LETTER,
    LOW_BYTE_MASKS,
    byte_class_mask,
    mix64,
    sliding_uint64,
)
from riskloom.operators.frames import aggregate, create_literal_df, with_columns
from riskloom.session import stage

UNDETERMINED = "und"
NGRAM_BYTES = (3, 5)

NUM_HASH_FUNCTIONS = 3

# Allocate at least this many slots per n-gram of the largest language, to keep the false positive rate near 3%.
SLOTS_PER_NGRAM = 8
MIN_SLOT_BITS, MAX_SLOT_BITS = 16, 32

# Lookup table: row m contains the eight bits of mask m.
MASK_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def letter_ngrams(texts: pa.Array) -> Iterator[RaggedArray]:
    """Yield the byte n-grams of each length over the lower-cased words, separated and padded by single spaces."""
    space, empty = (pa.scalar(text, texts.type) for text in (" ", ""))
    text = RaggedArray.of_bytes(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    )
    is_letter = byte_class_mask(text.values, LETTER)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[text.bounds[:-1]] = True
    letters = text.holding(
        (text.values - ord(" ")) * is_letter + np.uint8(ord(" "))
    ).where(keep_mask)
    windows = sliding_uint64(letters.values).copy()
    for length in NGRAM_BYTES:
        in_bounds = np.ones(len(windows), bool)
        for offset in range(1, length):
            in_bounds[letters.bounds[1:][letters.sizes >= offset] - offset] = False
        yield letters.holding(windows & LOW_BYTE_MASKS[length]).where(in_bounds)


def _all_ngrams(texts: pa.Array) -> np.ndarray:
    return np.concatenate([grams.values for grams in letter_ngrams(texts)])


def _slots(grams: np.ndarray, slot_bits: int) -> list[np.ndarray]:
    """Compute the slot indices of each n-gram by double hashing with the two halves of one 64-bit hash."""
    base, stride = mix64(grams).view(np.uint32).reshape(-1, 2).T
    return [
        ((base + i * stride) >> (MAX_SLOT_BITS - slot_bits)).astype(np.int64)
        for i in range(NUM_HASH_FUNCTIONS)
    ]


def _hash_ngrams_to_slots(slot_bits: int, grams: pa.ListArray) -> pa.Array:
    keys = RaggedArray.of_lists(grams)
    return RaggedArray.side_by_side(
        list(map(keys.holding, _slots(keys.values.view(np.uint64), slot_bits)))
    ).to_lists()


def _build_filter_words(members: DataFrame, slot_bits: int) -> pa.Table:
    """Return the non-zero 64-bit words of each language's filter, merging the bits set by each task with ``bit_or``."""
    slots = apply_arrow_kernel(
        members.sparkSession,
        partial(_hash_ngrams_to_slots, slot_bits),
        "array<long>",
        "array(key)",
    )
    set_bits = with_columns(
        members.select("language", explode(slots).alias("slot")), word="int(slot >> 6)"
    )
    return aggregate(
        set_bits, ["language", "word"], bits="bit_or(1L << int(slot & 63))"
    ).toArrow()


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit-sliced Bloom filters, one per language, in descending order of training text size.

    Bit ``i % 8`` of ``masks[i // 8, slot]`` corresponds to ``languages[i]``.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    slot_bits: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        min_ratio: float = 0.1,
        slot_bits: int | None = None,
        max_languages: int = 512,
        max_filter_bytes: int = 2**25,
    ) -> LanguageBloomFilters:
        """Fit the filters on all n-grams of every document with a non-null ``lang``.

        Every n-gram, however rare, is assigned to the language where its relative frequency is highest, and to
        any other where it reaches ``min_ratio`` of that frequency; this excludes quotations from other languages.

        By default the filters are sized from the number of distinct n-grams. They are sent to every executor,
        so their size is capped at ``max_filter_bytes``, at the cost of more false positives to correct for.
        Raises ``ValueError`` if there are more than ``max_languages`` languages.
        """
        if slot_bits is not None and not 6 <= slot_bits <= MAX_SLOT_BITS:
            raise ValueError(f"slot_bits must lie between 6 and {MAX_SLOT_BITS}.")
        counts = stage(
            count_keys(docs.where("isnotnull(lang)"), "string(lang)", _all_ngrams)
        )
        stats_df = aggregate(
            counts, ["label"], total="sum(n)", kinds="count(*)"
        ).orderBy(desc("total"), "label")
        lang_stats = stats_df.limit(max_languages + 1).collect()
        if len(lang_stats) > max_languages:
            raise ValueError(f"The documents have more than {max_languages} languages.")
        n_planes = -(-len(lang_stats) // 8)
        if slot_bits is None:
            target_bits = (
                SLOTS_PER_NGRAM * max((row.kinds for row in lang_stats), default=0)
            ).bit_length()
            budget_bits = (max_filter_bytes // max(n_planes, 1)).bit_length() - 1
            slot_bits = max(min(target_bits, budget_bits, MAX_SLOT_BITS), MIN_SLOT_BITS)

        lang_rows = [
            (lang_id, row.label, row.total) for lang_id, row in enumerate(lang_stats)
        ]
        totals = broadcast(
            create_literal_df(
                docs.sparkSession, lang_rows, "language int, label string, total long"
            )
        )
        ratios = with_columns(
            counts.join(totals, "label"),
            ratio="n / total / max(n / total) OVER (PARTITION BY key)",
        )
        filter_words = _build_filter_words(
            ratios.where(f"ratio >= {sql_literal(min_ratio)}"), slot_bits
        )
        lang_ids, word_indices, word_bits = (
            column.to_numpy() for column in filter_words.columns
        )

        masks = np.zeros((n_planes, 2**slot_bits), np.uint8)
        fill_ratios = np.zeros(len(lang_stats))
        for lang_id in range(len(lang_stats)):
            packed = np.zeros(2**slot_bits // 64, "<i8")
            packed[word_indices[lang_ids == lang_id]] = word_bits[lang_ids == lang_id]
            bits = np.unpackbits(packed.view(np.uint8), bitorder="little")
            masks[lang_id // 8] |= bits << lang_id % 8
            fill_ratios[lang_id] = bits.sum() / (len(bits) + 1)
        return cls(
            tuple(row.label for row in lang_stats),
            masks,
            fill_ratios**NUM_HASH_FUNCTIONS,
            slot_bits,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the ``lang_pred`` and ``score`` columns, using only each document's full text.

        The score is the fraction of the text's n-grams in the language's filter, corrected for false positives.
        A text that is null or has no letters gets ``und`` with a score of 0, as does every text if the
        model has no languages. Ties go to the language with more training text. Rows are processed
        independently, so duplicate rows, null ids and empty tables pass through as they are.
        """
        schema = "lang_pred string, score double"
        return with_struct_fields(
            docs,
            apply_arrow_kernel(
                docs.sparkSession, self.predict_texts, schema, limit=SLICE_BYTES // 4
            ),
        )

    def predict_texts(self, texts: pa.Array) -> pa.StructArray:
        if not self.languages:
            return record(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
            )
        coverage = self.coverage(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return record(
            lang_pred=pc.if_else(
                has_letter,
                pa.array(self.languages).take(coverage.argmax(axis=1)),
                UNDETERMINED,
            ),
            score=pc.if_else(has_letter, coverage.max(axis=1).clip(0, 1), 0.0),
        )

    def coverage(self, texts: pa.Array) -> np.ndarray:
        """Return an unbiased estimate of the fraction of each text's n-grams that belong to each language."""
        hits = np.zeros((len(texts), len(self.masks), 8))
        ngram_counts = np.zeros(len(texts))
        for grams in letter_ngrams(texts):
            slots = _slots(grams.values, self.slot_bits)
            offsets = grams.owners * 256
            ngram_counts += grams.sizes
            for plane, masks in enumerate(self.masks):
                hit_masks = reduce(np.bitwise_and, map(masks.take, slots))
                hits[:, plane] += (
                    np.bincount(
                        offsets + hit_masks, minlength=256 * len(texts)
                    ).reshape(-1, 256)
                    @ MASK_BITS
                )
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.maximum(ngram_counts, 1)[:, None]
        )
        return (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)
