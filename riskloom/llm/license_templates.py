"""Validate a predicted licence family against the text of a paragraph.

A licence counts as declared if the paragraph contains one of its clauses, its name as a heading, or its
name in a sentence that grants it. A passing or negated mention does not confirm the prediction.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

from riskloom.llm.license_texts import (
    NEGATION_CUES_AFTER,
    NEGATION_CUES_BEFORE,
    GRANT_CUES_AFTER,
    GRANT_CUES_BEFORE,
    LICENSES,
    ALL_RIGHTS_RESERVED,
)

CLAUSE = "clause"
HEADING = "heading"
GRANT = "grant"
FORMULA = "formula"
MENTION = "mention"

# Context window around a licence name, within its sentence, that is searched for grant and negation cues.
WORDS_BEFORE, WORDS_AFTER = 7, 4

# Maximum number of words in a heading besides the licence name, such as a date.
MAX_EXTRA_HEADING_WORDS = 4

_SENTENCE_END = re.compile(r"(?<!\bv)[.!?;]\s")


class LicenseMatch(NamedTuple):
    """A licence match, with its evidence type and the fraction of the template found in the paragraph."""

    family: str
    identifier: str
    evidence: str
    similarity: float


def _tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))


def _normalize_phrase(text: str) -> str:
    return " ".join(_tokenize(text))


def _has_cue(words: list[str], cues: tuple[str, ...]) -> bool:
    padded = f" {' '.join(words)} "
    return any(f" {cue} " in padded for cue in cues)


class LicenseTemplateMatcher:
    """Match known licence clauses by word bigram overlap, and licence names as exact phrases."""

    def __init__(self) -> None:
        self._clauses = [
            (
                license_def,
                FORMULA if clause == ALL_RIGHTS_RESERVED else CLAUSE,
                set(pairwise(_tokenize(clause))),
            )
            for license_def in LICENSES
            for clause in license_def.clauses
        ]
        self._names = {
            _normalize_phrase(name): license_def
            for license_def in LICENSES
            for name in (*license_def.names, license_def.tag)
        }
        self._any_name = re.compile(
            rf"\b(?:{'|'.join(sorted(self._names, key=len, reverse=True))})\b"
        )

    def matches(self, paragraph: str) -> list[LicenseMatch]:
        """Return a scored match for every known clause, plus a match for each licence name in the paragraph."""
        words = _tokenize(paragraph)
        bigrams = set(pairwise(words))
        clause_matches = (
            LicenseMatch(
                license_def.family,
                license_def.identifier,
                evidence,
                len(template & bigrams) / len(template),
            )
            for license_def, evidence, template in self._clauses
        )
        return [*clause_matches, *self._named(paragraph, len(words))]

    def _named(self, paragraph: str, n_words: int) -> Iterator[LicenseMatch]:
        for sentence in map(_normalize_phrase, _SENTENCE_END.split(paragraph)):
            contexts = [part.split() for part in self._any_name.split(sentence)]
            for name, before, after in zip(
                self._any_name.findall(sentence), contexts, contexts[1:]
            ):
                license_def = self._names[name]
                before = before[-WORDS_BEFORE:]
                after = after[:WORDS_AFTER]
                if _has_cue(before, NEGATION_CUES_BEFORE) or _has_cue(
                    after, NEGATION_CUES_AFTER
                ):
                    evidence = MENTION
                elif _has_cue(before, GRANT_CUES_BEFORE) or _has_cue(
                    after, GRANT_CUES_AFTER
                ):
                    evidence = GRANT
                elif (
                    before in ([], ["the"])
                    and n_words - len(name.split()) <= MAX_EXTRA_HEADING_WORDS
                ):
                    evidence = HEADING
                else:
                    # SPDX tags and codes such as CC BY 4.0 declare a licence without needing a grant cue.
                    evidence = (
                        GRANT if re.fullmatch(r"spdx .*|cc.*\d", name) else MENTION
                    )
                yield LicenseMatch(
                    license_def.family, license_def.identifier, evidence, 1.0
                )
