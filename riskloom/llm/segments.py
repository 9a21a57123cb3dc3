"""Hashed word n-grams of a corpus, computed once per distinct line.

Texts are split on newlines and the lines are deduplicated before tokenisation, so a footer on a
billion pages is tokenised once and its counts are multiplied. N-grams that cross a line boundary are
added separately, using the few words at either end of each line. Implemented entirely in Spark SQL.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.syntax import constant_array, sql_literal
from riskloom.llm.documents import KEY
from riskloom.llm.tasks import TEXT_EXPR
from riskloom.operators.frames import aggregate, project, union_all, with_columns
from riskloom.session import stage

# A word is a sequence of ASCII letters, digits and non-ASCII characters, after lower-casing A to Z.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Capped because per-bucket counts and log-ratios are held on the driver.
MAX_BUCKETS = 2**20

# Salting spreads a line's occurrences over up to this many tasks, one per non-sign bit of a long bitmask.
NUM_SALT_BUCKETS = 63

LINES_EXPR = rf"split({TEXT_EXPR}, '\n')"
SALT_EXPR = f"int(pmod(xxhash64(doc_id, line_no), {NUM_SALT_BUCKETS}))"


def _line_key(line: str) -> str:
    return f"unhex(left(sha2({line}, 256), 32))"


@dataclass(frozen=True)
class HashedNgrams:
    """N-gram features of ``min_words`` to ``max_words`` words, hashed into ``buckets`` with CRC-32."""

    min_words: int = 1
    max_words: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if (
            not 1 <= self.min_words <= self.max_words
            or not 1 <= self.buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"N-grams need 1 <= min_words <= max_words, and 1 to {MAX_BUCKETS} buckets."
            )

    def inside_line(self, words: str) -> str:
        """Build SQL for the hash buckets of all n-grams in an array of words."""
        ngram_exprs = [
            (
                words
                if n == 1
                else f"transform({_sliding_windows(words, n)}, _run -> array_join(_run, ' '))"
            )
            for n in range(self.min_words, self.max_words + 1)
        ]
        return self._buckets(ngram_exprs)

    def rim(self, words: str) -> str:
        """Build SQL for a line's boundary words, i.e. those that can be part of a cross-line n-gram."""
        boundary_size = self.max_words - 1
        boundary_words = f"concat(slice({words}, 1, {boundary_size}), slice({words}, -{boundary_size}, {boundary_size}))"
        return f"if(size({words}) > {2 * boundary_size}, {boundary_words}, {words})"

    def across_lines(self, boundary_words: str) -> str:
        """Build SQL for the hash buckets of cross-line n-grams, given an array of ``(line_no, word)`` structs.

        A cross-line n-gram has too few words from any one line to span the middle words that :meth:`rim` drops.
        """
        ngram_exprs = [
            f"""transform(filter({_sliding_windows(boundary_words, n)}, _run -> _run[0].line_no < _run[{n - 1}].line_no),
                          _run -> array_join(_run.word, ' '))"""
            for n in range(max(self.min_words, 2), self.max_words + 1)
        ]
        return self._buckets(ngram_exprs)

    def _buckets(self, ngram_exprs: Sequence[str]) -> str:
        return f"transform(concat({', '.join(ngram_exprs)}), _feature -> int(crc32(binary(_feature)) % {self.buckets}))"


def _sliding_windows(array_expr: str, window_size: int) -> str:
    window_starts = (
        f"slice({array_expr}, 1, greatest(size({array_expr}) - {window_size - 1}, 0))"
    )
    return f"transform({window_starts}, (_item, _i) -> slice({array_expr}, _i + 1, {window_size}))"


class SegmentedCorpus:
    """The n-gram features of a corpus, stored as three staged DataFrames.

    - ``documents``: a ``serial`` for each input row, its ``doc_id``, ``text_hash`` and 128-bit ``line_keys``.
    - ``lines``: each distinct line's key, ``occurrences``, ``n_words`` and the ``buckets`` of its features.
    - ``seams``: the ``buckets`` of each document's cross-line n-grams; ``None`` if only unigrams are used.
    """

    def __init__(self, docs: DataFrame, features: HashedNgrams):
        self._n_buckets = features.buckets
        line_keys = f"transform({LINES_EXPR}, _line -> {_line_key('_line')})"
        self.documents = stage(
            project(
                docs,
                [],
                serial="monotonically_increasing_id()",
                **KEY,
                line_keys=line_keys,
            )
        )
        self.lines = stage(
            self._distinct_lines(
                project(docs, ["text"], doc_id=KEY["doc_id"]), features
            )
        )
        self.seams = stage(self._seams(features)) if features.max_words > 1 else None

    @staticmethod
    def _distinct_lines(docs: DataFrame, features: HashedNgrams) -> DataFrame:
        lines = docs.selectExpr(
            "doc_id", f"posexplode({LINES_EXPR}) AS (line_no, line)"
        )
        distinct_lines = aggregate(
            lines,
            ["line"],
            occurrences="count(*)",
            salts=f"bit_or(shiftleft(1L, {SALT_EXPR}))",
        )
        lower_cased = (
            f"translate(line, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
        )
        return project(
            with_columns(
                distinct_lines,
                words=f"regexp_extract_all({lower_cased}, {sql_literal(WORD_PATTERN)}, 0)",
            ),
            ["occurrences", "salts"],
            line_key=_line_key("line"),
            n_words="size(words)",
            buckets=features.inside_line("words"),
            **({"rim": features.rim("words")} if features.max_words > 1 else {}),
        )

    def _at_each_occurrence(self, **line_exprs: str) -> DataFrame:
        """Evaluate ``line_exprs`` per distinct line and join the results to each occurrence (``serial``, ``line_no``).

        The join is salted, and each line is replicated only for the salts that its occurrences use.
        """
        occurrences = self.documents.selectExpr(
            "serial", "doc_id", "posexplode(line_keys) AS (line_no, line_key)"
        )
        set_bits = f"filter(sequence(0, {NUM_SALT_BUCKETS - 1}), _bit -> getbit(salts, _bit) = 1)"
        used_salts = f"explode(if(bit_count(salts) = 1, array(bit_count(salts - 1)), {set_bits}))"
        salted_lines = with_columns(
            project(self.lines, ["line_key", "salts"], **line_exprs), salt=used_salts
        ).drop("salts")
        return with_columns(occurrences, salt=SALT_EXPR).join(
            salted_lines, ["line_key", "salt"]
        )

    def _seams(self, features: HashedNgrams) -> DataFrame:
        sorted_lines = "sort_array(collect_list(struct(line_no, rim)))"
        word_structs = "transform(_line.rim, _word -> named_struct('line_no', _line.line_no, 'word', _word))"
        occurrences = self._at_each_occurrence(rim="rim").where("size(rim) > 0")
        boundary_words = aggregate(
            occurrences,
            ["serial"],
            rims=f"flatten(transform({sorted_lines}, _line -> {word_structs}))",
        )
        return project(
            boundary_words, ["serial"], buckets=features.across_lines("rims")
        )

    def bucket_counts(self) -> list[int]:
        """Return the corpus-wide feature count for each bucket."""
        bucket_dfs = [self.lines.select("buckets", "occurrences")]
        if self.seams is not None:
            bucket_dfs.append(project(self.seams, ["buckets"], occurrences="1L"))
        features = project(
            union_all(bucket_dfs), ["occurrences"], bucket="explode(buckets)"
        )
        counts = dict(aggregate(features, ["bucket"], n="sum(occurrences)").collect())
        return [counts.get(bucket, 0) for bucket in range(self._n_buckets)]

    def document_totals(self, bucket_values: Sequence[int]) -> DataFrame:
        """Compute each document's ``n_words``, ``n_features`` and the ``total`` of its features' bucket values."""
        lookup_array = constant_array(bucket_values, "int")
        metric_exprs = {
            "n_features": "size(buckets)",
            "total": f"aggregate(buckets, 0L, (_sum, _b) -> _sum + {lookup_array}[_b])",
        }
        subtotal_dfs = [
            self._at_each_occurrence(n_words="n_words", **metric_exprs).select(
                "serial", "n_words", *metric_exprs
            )
        ]
        if self.seams is not None:
            subtotal_dfs.append(project(self.seams, ["serial"], **metric_exprs))
        totals = aggregate(
            union_all(subtotal_dfs),
            ["serial"],
            **{name: f"sum({name})" for name in ("n_words", *metric_exprs)},
        )
        return self.documents.drop("line_keys").join(totals, "serial")
