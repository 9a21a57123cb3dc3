"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Both corpora are modelled as bags of hashed n-grams. A document's weight is the mean log-ratio of its
features' probabilities in the target and source corpora. Adding Gumbel noise and taking the top-k scores
samples without replacement in proportion to these ratios. Logarithms are stored as fixed-point integers
(thousandths of a nat), so sums are exact and the sample does not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.llm.documents import KEY, filter_kept_documents
from riskloom.llm.segments import HashedNgrams, SegmentedCorpus
from riskloom.operators.frames import project, with_columns
from riskloom.operators.ordered import running_totals
from riskloom.session import stage

UNITS_PER_NAT = 1000


def compute_bucket_log_ratios(
    target_counts: Sequence[int], source_counts: Sequence[int]
) -> list[int]:
    """Return each bucket's fixed-point log-ratio of target to source probability, with add-one smoothing."""
    target_total = float(sum(target_counts) + len(target_counts))
    source_total = float(sum(source_counts) + len(source_counts))
    return [
        math.floor(
            UNITS_PER_NAT
            * math.log(
                (target_count + 1) * source_total / ((source_count + 1) * target_total)
            )
        )
        for target_count, source_count in zip(target_counts, source_counts, strict=True)
    ]


def compute_importance_weights(
    docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
) -> DataFrame:
    """Compute ``n_words``, ``n_features`` and ``weight`` (the floored mean feature log-ratio) for each row.

    The result also has ``doc_id``, ``text_hash`` and a unique ``serial``. ``target`` only needs a ``text`` column.
    Documents with no features get a weight of 0.
    """
    source_corpus = SegmentedCorpus(docs, features)
    target_corpus = SegmentedCorpus(project(target, ["text"], doc_id="0L"), features)
    totals = source_corpus.document_totals(
        compute_bucket_log_ratios(
            target_corpus.bucket_counts(), source_corpus.bucket_counts()
        )
    )
    floored_mean = (
        "if(n_features = 0, 0L, (total - pmod(total, n_features)) div n_features)"
    )
    return with_columns(totals, weight=floored_mean).drop("total")


@dataclass(frozen=True)
class ImportanceResampler:
    """Samples ``percent`` of the documents with at least ``min_words`` words, rounding the sample size down."""

    features: HashedNgrams = HashedNgrams()
    percent: int = 10
    min_words: int = 20
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError("percent must lie between 0 and 100.")

    def rank(self, docs: DataFrame, target: DataFrame) -> DataFrame:
        """Weight and score ``docs`` against ``target``, and rank the sampled rows starting from 1.

        Returns one row per input row: ``doc_id``, ``text_hash``, ``n_words``, ``n_features``, ``weight``,
        ``score`` and ``rank``, which is null for unsampled rows. The noise is derived from the seed and the id.

        Null or empty texts have no features and a weight of 0, and long texts are not truncated. Ties are broken
        by ascending id, nulls last; a null id is hashed as an empty string for the noise. Duplicate rows are
        counted separately and get consecutive ranks. An empty target gives a uniform bucket distribution. Other
        columns are ignored, and empty input returns no rows.
        """
        hash_expr = f"bigint(conv(left(sha2(concat('{self.seed}:', coalesce(string(doc_id), '')), 256), 8), 16, 10))"
        gumbel_noise = (
            f"floor(-{UNITS_PER_NAT} * ln(-ln(({hash_expr} + 0.5D) / {2**32}D)))"
        )
        scored = stage(
            with_columns(
                compute_importance_weights(docs, target, self.features),
                score=f"weight + {gumbel_noise}",
            )
        )

        is_eligible = f"n_words >= {self.min_words}"
        sort_keys = ["-score", "isnull(doc_id)", *KEY, "serial"]
        ranked = running_totals(
            scored.where(is_eligible), [], sort_keys, {"place": "1L"}
        )
        output_columns = [*KEY, "n_words", "n_features", "weight", "score"]
        rank_expr = f"if(100 * place_running <= {self.percent} * place_total, place_running, NULL)"
        ineligible = project(
            scored.where(f"NOT {is_eligible}"), output_columns, rank="bigint(NULL)"
        )
        return project(ranked, output_columns, rank=rank_expr).union(ineligible)

    def draw(self, docs: DataFrame, target: DataFrame) -> DataFrame:
        """Return the rows sampled by :meth:`rank` with all their columns, deduplicated by id and text."""
        return filter_kept_documents(
            docs, with_columns(self.rank(docs, target), kept="isnotnull(rank)")
        )
