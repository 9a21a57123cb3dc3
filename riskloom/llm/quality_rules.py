"""Rule-based quality filtering for documents and their source hosts.

A host that mostly serves low-quality documents is rejected entirely. Its failure rate is first shrunk towards
the mean across hosts, under a beta prior fitted to the corpus, so a small host is not rejected for a few bad pages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.syntax import sql_literal
from riskloom.llm.documents import KEY
from riskloom.llm.key_filter import BloomFilter
from riskloom.llm.tasks import apply_arrow_kernel, record, with_struct_fields
from riskloom.llm.words import WordSpans, byte_class, in_repeated_window
from riskloom.operators.frames import aggregate, project, with_columns
from riskloom.operators.joins import lookup_join
from riskloom.session import stage

METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
SYMBOL = byte_class("#*$%&|<>")
REPEAT_WINDOW = 3

# Captures the host from a URL or bare hostname, without a leading "www.".
HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"

# Minimum and maximum weight of the prior, as a pseudo-count of documents per host.
PRIOR_WEIGHT_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two are base rules that reject a document; any failure counts against its host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_lines_per_word: float = 0.05
    mean_word_length: tuple[float, float] = (2.0, 12.0)
    max_host_failure_rate: float = 0.5

    @property
    def base_failed(self) -> str:
        return f"n_words < {self.min_words} OR 100 * n_repeat_words > {self.max_repeat_percent} * n_words"

    @property
    def any_failed(self) -> str:
        min_length, max_length = self.mean_word_length
        return (
            f"{self.base_failed} OR n_symbols > {self.max_symbols_per_word} * n_words"
            f" OR n_dup_lines > {self.max_dup_lines_per_word} * n_words"
            f" OR word_chars NOT BETWEEN {min_length} * n_words AND {max_length} * n_words"
        )


def measure(docs: DataFrame) -> DataFrame:
    """Add the text metrics used by the rules. Words are split on ASCII whitespace.

    The metrics are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters
    in ``#*$%&|<>``; ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and
    ``n_repeat_words``, the words in trigrams that occur more than once in the text.
    """
    return with_struct_fields(
        docs,
        apply_arrow_kernel(docs.sparkSession, _compute_text_metrics, METRICS_SCHEMA),
    )


def _compute_text_metrics(texts: pa.Array) -> pa.StructArray:
    words = WordSpans.between_spaces(texts)
    text = words.text
    continuation_bytes = text.where(text.values & 0xC0 == 0x80).sizes
    lines_per_doc = (
        list(filter(bytes.strip, row.tobytes().split(b"\n"))) for row in text
    )
    return record(
        n_words=words.starts.sizes,
        word_chars=words.starts.holding(words.lengths).reduce(np.add)
        - continuation_bytes,
        n_symbols=text.where(SYMBOL.take(text.values)).sizes,
        n_dup_lines=np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_doc], np.int64
        ),
        n_repeat_words=words.starts.count(
            in_repeated_window(words.hashes, REPEAT_WINDOW)
        ),
    )


def evaluate_hosts(flagged_docs: DataFrame, max_failure_rate: float) -> DataFrame:
    """Evaluate each non-null ``host`` using the ``rule_failed`` flags of its documents.

    Returns ``host``, ``host_documents``, ``host_failures``, the posterior mean ``host_failure_rate``
    and ``host_rejected``. The prior matches the mean and variance of the per-host rates, excluding
    sampling variance. Hosts are weighted equally, so a very large host cannot dominate the prior.
    """
    docs_with_host = flagged_docs.where("isnotnull(host)")
    host_stats = stage(
        aggregate(
            docs_with_host,
            ["host"],
            host_documents="count(*)",
            host_failures="count_if(rule_failed)",
        )
    )
    rate = "host_failures / host_documents"
    mean, variance, mean_inverse_count = host_stats.selectExpr(
        f"avg({rate})", f"var_pop({rate})", "avg(1 / host_documents)"
    ).first()
    prior_weight = _estimate_prior_weight(mean, variance, mean_inverse_count)
    smoothed_rate = f"(host_failures + {sql_literal((mean or 0.0) * prior_weight)}) / (host_documents + {sql_literal(prior_weight)})"
    return with_columns(
        host_stats,
        host_failure_rate=smoothed_rate,
        host_rejected=f"{smoothed_rate} > {sql_literal(max_failure_rate)}",
    )


def _estimate_prior_weight(
    mean: float | None, variance: float | None, mean_inverse_count: float | None
) -> float:
    """Estimate the beta prior's alpha + beta by the method of moments for a beta-binomial model."""
    min_weight, max_weight = PRIOR_WEIGHT_BOUNDS
    if not variance or mean_inverse_count == 1:
        return max_weight
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_count) / (
        1 - mean_inverse_count
    )
    return (
        min(max(1 / correlation - 1, min_weight), max_weight)
        if correlation > 0
        else max_weight
    )


def apply_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_column: str = "source"
) -> DataFrame:
    """Check every document and its host against the rules. ``host_column`` holds a hostname or URL.

    Returns one row per input row: ``doc_id``, ``host``, the metrics from :func:`measure`,
    ``base_failed``, ``rule_failed``, the columns from :func:`evaluate_hosts`, and ``kept``, which is true
    when the base rules pass and the host is not rejected.

    Null or empty texts have no words and fail. Texts are not truncated. A value equal to a threshold passes.
    Only the base rules can reject a document without a host. Duplicate rows are each counted, null ids
    are preserved, other columns are ignored, and empty input returns no rows.
    """
    flagged_docs = _with_rule_flags(docs, rules, host_column, doc_id="doc_id")
    return _with_kept_flag(
        flagged_docs, evaluate_hosts(flagged_docs, rules.max_host_failure_rate)
    )


def filter_by_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_column: str = "source"
) -> DataFrame:
    """Return the rows that :func:`apply_rules` flags as ``kept``, with their columns unchanged.

    Text is scanned twice and never materialised. The second scan rechecks only texts that match a Bloom filter
    of the failed ones. This eliminates false positives and avoids shuffling text to join it with its flags.
    """
    flagged_docs = _with_rule_flags(
        docs, rules, host_column, text_hash=KEY["text_hash"]
    )
    failed_docs = flagged_docs.where("base_failed")
    keyed_docs = project(
        docs,
        [],
        row="struct(*)",
        host=_host_expr(host_column),
        text_hash=KEY["text_hash"],
    )
    with_bloom_flag = BloomFilter.of(
        failed_docs, ["text_hash"], failed_docs.count()
    ).mark(keyed_docs, "suspect")
    with_metrics = measure(
        with_columns(with_bloom_flag, text="if(suspect, row.text, NULL)")
    )
    rechecked_docs = project(
        with_metrics, ["row", "host"], base_failed=f"suspect AND ({rules.base_failed})"
    )
    return (
        _with_kept_flag(
            rechecked_docs, evaluate_hosts(flagged_docs, rules.max_host_failure_rate)
        )
        .where("kept")
        .select("row.*")
    )


def _host_expr(column: str) -> str:
    return f"nullif(trim(regexp_extract(lower(`{column}`), {sql_literal(HOST_PATTERN)})), '')"


def _with_rule_flags(
    docs: DataFrame, rules: QualityRules, host_column: str, **extra_columns: str
) -> DataFrame:
    with_metrics = measure(
        project(docs, ["text"], **extra_columns, host=_host_expr(host_column))
    ).drop("text")
    return stage(
        with_columns(
            with_metrics, base_failed=rules.base_failed, rule_failed=rules.any_failed
        )
    )


def _with_kept_flag(flagged_docs: DataFrame, hosts: DataFrame) -> DataFrame:
    return with_columns(
        lookup_join(flagged_docs, hosts, ["host"]),
        kept="NOT base_failed AND host_rejected IS NOT TRUE",
    )
