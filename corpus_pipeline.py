"""Corpus pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages
except the last return a subset of ``docs`` with its columns unchanged. Every stage accepts empty input,
processes long texts without truncation, and ignores extra columns regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.exact_dedup import drop_exact_duplicates
from riskloom.llm.near_dedup import drop_near_duplicates
from riskloom.llm.quality_classifier import QualityClassifier
from riskloom.llm.quality_rules import filter_by_rules
from riskloom.llm.queries import sequence_manifest, training_sequences
from riskloom.queries.inputs import load
from riskloom.session import new_temp_path, staging_scope
from riskloom.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, plus all documents from sources that mostly fail the rules."""
    return filter_by_rules(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on ``docs`` and drop texts that are classified as low quality or have no words."""
    return QualityClassifier.fit(docs).keep(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts sharing 80% of their 5-word shingles, keeping the smallest id. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and pack its segments into 2,048-token sequences. Null text yields only the end token."""
    return sequence_manifest(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage writes ``<stage>.parquet`` to ``output_dir``, which must not already contain it and defaults to
    a new directory in shared storage. A stage's intermediate tables are deleted when it finishes.
    The final output is a manifest of segment positions; the packed token ids go to ``sequences.parquet``.
    """
    output_dir = output_dir or new_temp_path(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        with staging_scope(spark):
            stage_fn(spark, docs, sf_dir).write.parquet(
                table_path(output_dir, stage_name)
            )
        docs = load(spark, output_dir, stage_name)
    cleaned_df = load(spark, output_dir, STAGES[-2][0])
    training_sequences(cleaned_df, docs).write.parquet(
        table_path(output_dir, "sequences")
    )
    return docs
