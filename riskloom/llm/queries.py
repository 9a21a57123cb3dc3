"""Queries that run each operator on the full ``documents`` table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import packing, unigram
from riskloom.llm.byte_pairs import BytePairTokenizer
from riskloom.llm.exact_dedup import find_exact_duplicates
from riskloom.llm.language_id import LanguageBloomFilters
from riskloom.llm.lexical_search import Bm25, LexicalIndex
from riskloom.llm.license_scan import LicenseScanner
from riskloom.llm.line_dedup import dedup_lines
from riskloom.llm.minmax import JaccardSimilarity
from riskloom.llm.near_dedup import find_near_duplicates
from riskloom.llm.quality_classifier import QualityClassifier
from riskloom.llm.quality_rules import apply_rules
from riskloom.llm.resampling import ImportanceResampler
from riskloom.llm.segments import HashedNgrams
from riskloom.llm.token_counts import TokenCounter, count_tokens
from riskloom.llm.toxicity import ToxicityClassifier
from riskloom.operators.frames import project, with_columns
from riskloom.operators.joins import null_safe_join
from riskloom.queries.inputs import load

# Holds out a quarter of the documents from supervised training for use as a test set.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 4 <=> 2"

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document in its exact-duplicate group."""
    duplicates = find_exact_duplicates(load(spark, data_dir, "documents"))
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that decoding reproduces its text."""
    tokenizer = unigram.UnigramTokenizer.from_file(
        _resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    docs = project(
        load(spark, data_dir, "documents"),
        ["doc_id", "text"],
        digest="sha2(coalesce(text, ''), 256)",
    )
    decoded = unigram.decode(unigram.encode(docs, tokenizer), tokenizer)
    return project(
        decoded,
        ["doc_id", "ids"],
        n_tokens="bigint(size(ids))",
        decoded_sha256="sha2(text, 256)",
        round_trip="sha2(text, 256) = digest",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being clean and its ``kept`` flag, from a weakly supervised classifier."""
    docs = load(spark, data_dir, "documents")
    return QualityClassifier.fit(docs).score(docs).select("doc_id", "score", "kept")


def _tokenize_with_checksums(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer = BytePairTokenizer(
        _resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return with_columns(pieces, ids_crc32="crc32(ids)")


def sequence_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    return packing.pack_pieces(
        _tokenize_with_checksums(docs, tokenizer_dir).drop("ids"), SEQUENCE_TOKENS
    )


def training_sequences(
    docs: DataFrame, manifest: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assemble the token ids of each sequence from the :func:`sequence_manifest` of these documents."""
    join_keys = ["doc_id", "piece", "start", "length", "ids_crc32"]
    pieces = _tokenize_with_checksums(docs, tokenizer_dir).dropDuplicates(join_keys)
    return packing.assemble_sequences(null_safe_join(manifest, pieces, join_keys))


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the manifest."""
    return sequence_manifest(load(spark, data_dir, "documents"), tokenizer_dir)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = project(
        load(spark, data_dir, "documents"),
        ["doc_id", "text", "lang"],
        held_out=HOLDOUT_PREDICATE,
    )
    filters = LanguageBloomFilters.fit(docs.where("NOT held_out"))
    return filters.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that duplicate an earlier line in the corpus, allowing a one-word difference."""
    return dedup_lines(load(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, rule flags, host failure rate and ``kept`` flag."""
    return apply_rules(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule_failed",
        "host_failure_rate",
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with three-word shingle Jaccard similarity >= 85%."""
    components = find_near_duplicates(
        load(spark, data_dir, "documents"),
        JaccardSimilarity(shingle_words=3, min_percent=85),
    )
    return components.select("doc_id", "n_shingles", "component_id", "kept")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and their locations."""
    docs = load(spark, data_dir, "documents")
    return (
        LicenseScanner.fit(docs)
        .scan(docs)
        .select("doc_id", "license_family", "licenses", "findings")
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic with a classifier fitted on the training split."""
    docs = project(
        load(spark, data_dir, "documents"),
        ["doc_id", "text"],
        held_out=HOLDOUT_PREDICATE,
    )
    classifier = ToxicityClassifier.fit(
        docs.where("NOT held_out"), load(spark, data_dir, "labels")
    )
    return classifier.score(docs).select("doc_id", "held_out", "score", "predicted")


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by how closely its words match the benchmark's, and rank the sampled 10%."""
    resampler = ImportanceResampler(
        HashedNgrams(min_words=1, max_words=1, buckets=10_000),
        percent=10,
        min_words=20,
        seed=2024,
    )
    ranked = resampler.rank(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    index = LexicalIndex.build(load(spark, data_dir, "documents"))
    return index.search(
        load(spark, data_dir, "benchmark"),
        k=50,
        scoring=Bm25(k1_tenths=20, b_percent=50),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed a 512-token context window."""
    counter = TokenCounter.from_file(
        _resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    counts = count_tokens(load(spark, data_dir, "documents"), counter, limit=512)
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")
