"""Extract sentences containing identity terms and compute feature changes for counterfactual term swaps."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.functions.syntax import sql_literal
from riskloom.llm.ragged import RaggedArray
from riskloom.llm.tasks import apply_arrow_kernel
from riskloom.llm.words import Vocabulary, WordSpans
from riskloom.operators.frames import project

# Lowercase identity terms, grouped by part of speech. Terms within a group are interchangeable.
GROUP_TERMS = """
    women men girls boys muslims christians jews hindus buddhists atheists immigrants refugees
    africans arabs asians europeans mexicans lesbians people
"""
INDIVIDUAL_TERMS = "woman man girl boy immigrant refugee person"
ADJECTIVE_TERMS = """
    muslim christian jewish hindu buddhist sikh catholic atheist black white african arab asian european
    american chinese indian mexican latino gay lesbian bisexual queer straight transgender nonbinary
    female male blind deaf disabled elderly young
"""
IDENTITY_TERMS = tuple(
    tuple(group.split()) for group in (GROUP_TERMS, INDIVIDUAL_TERMS, ADJECTIVE_TERMS)
)

SENTENCE_END = r"(?<=[.!?])\s+|\n"


class IdentityTermSwapper:
    """Simulates replacing all occurrences of an identity term in a sentence with each other term in its group.

    Swapped sentences are never materialised. ``extract_features`` returns features word by word, so a swap
    only changes the feature counts of the two terms involved, and its cost is independent of sentence length.
    """

    def __init__(
        self,
        identity_terms: Sequence[Sequence[str]],
        extract_features: Callable[[pa.Array], RaggedArray],
    ):
        terms = sorted({term for group in identity_terms for term in group})
        word_hashes = _hash_words(pa.array(terms, pa.string()))
        if (word_hashes.sizes != 1).any():
            raise ValueError("Identity terms must be single words.")
        term_to_hash = dict(zip(terms, word_hashes.values.tolist()))
        features = extract_features(pa.array(terms, pa.string()))
        self._features_of = extract_features
        self._any_term = Vocabulary(word_hashes.values)
        self._affected = features.values
        self._features = {
            term_to_hash[term]: term_features.tolist()
            for term, term_features in zip(terms, features)
        }
        self._others: dict[int, set[int]] = {
            term_hash: set() for term_hash in self._features
        }
        for term, replacement in (
            pair for group in identity_terms for pair in permutations(set(group), 2)
        ):
            self._others[term_to_hash[term]].add(term_to_hash[replacement])

    def sentences(self, docs: DataFrame) -> DataFrame:
        """Return the distinct lowercased sentences in ``docs`` that contain an identity term, as ``text``."""
        has_term = partial(
            apply_arrow_kernel,
            docs.sparkSession,
            partial(_contains_any_word, self._any_term),
            "boolean",
        )
        sentences_df = project(
            docs.where(has_term()),
            [],
            text=f"explode(split(lower(text), {sql_literal(SENTENCE_END)}))",
        )
        return sentences_df.where(has_term()).distinct()

    def changes(self, sentences: pa.Array) -> Iterator[list[tuple[int, int, int]]]:
        """For each swap in each sentence, yield the affected features as ``(feature, old_count, new_count)``."""
        features = self._features_of(sentences)
        affected_features = features.where(np.isin(features.values, self._affected))
        for sentence_features, term_indices in zip(
            affected_features, self._any_term.present(_hash_words(sentences))
        ):
            counts = Counter(sentence_features.tolist())
            for term_hash in self._any_term.hashes[term_indices].tolist():
                removed = self._features[term_hash]
                occurrences = min(counts[feature] for feature in removed)
                for added in map(self._features.get, self._others[term_hash]):
                    yield [
                        (
                            feature,
                            counts[feature],
                            counts[feature]
                            + (-occurrences if feature in removed else occurrences),
                        )
                        for feature in set(removed).symmetric_difference(added)
                    ]


def _hash_words(texts: pa.Array) -> RaggedArray:
    return WordSpans.alphanumeric(pc.utf8_lower(texts)).hashes


def _contains_any_word(words: Vocabulary, texts: pa.Array) -> pa.Array:
    return pa.array(words.present(_hash_words(texts)).sizes > 0)
