"""Exact BM25 search over a document-partitioned inverted index.

Each task indexes its own documents in shards of bounded size, so indexing needs no shuffle and no
term, however frequent, has a long posting list. A search selects the posting lists of the query
terms, sums their document frequencies over the whole corpus, finds each shard's top documents using
range maxima, and merges the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, explode

from riskloom.llm.ragged import RaggedArray, sizes_to_offsets
from riskloom.llm.range_maxima import (
    ImpactLists,
    best_first_search,
    prune_intervals,
    rank_intervals,
)
from riskloom.llm.tasks import (
    BATCH_BYTES,
    TEXT_EXPR,
    apply_arrow_kernel,
    map_slices,
    iter_slices,
)
from riskloom.llm.words import LETTER_OR_DIGIT, to_terminated_bytes
from riskloom.operators.frames import (
    aggregate,
    project,
    create_literal_df,
    union_all,
    with_columns,
)
from riskloom.operators.ordered import running_totals, top_k
from riskloom.session import stage

# One row per shard and term. ``places`` holds shard-local document indices, and ``counts`` their term frequencies.
POSTINGS = """shard long, term string, n_documents int, n_occurrences long,
    places array<int>, counts array<int>, doc_ids array<long>"""

# Sentinel term for a shard's header row, whose counts are the document lengths. Only this row has ``doc_ids``.
ANY_TERM = ""

# Queries are broadcast in blocks of about this size. A query's size is its number of terms plus requested results.
BLOCK_SIZE = 2**20

# Within a task, queries are searched in batches of this many terms in total.
TERMS_AT_ONCE = 2**12

# Each query's per-shard candidates are merged in this many buckets before the final merge.
MERGE_LANES = 64


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores and ties are exact. k1 is given in tenths, and b in percent."""

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent."
            )

    @staticmethod
    def weight(holders: int, n_documents: int) -> int:
        """Return the inverse document frequency, in thousandths, of a term that occurs in ``holders`` documents."""
        return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders + 1)))

    def damping(self, length: int, n_documents: int, n_terms: int) -> int:
        """Return the length norm: the term frequency, in thousandths, at which a term scores half its weight."""
        return self.k1_tenths * (
            100 - self.b_percent + self.b_percent * length * n_documents // n_terms
        )

    @staticmethod
    def impacts(
        weights: np.ndarray, counts: np.ndarray, length_norms: np.ndarray
    ) -> np.ndarray:
        """Return each posting's contribution to its document's score."""
        return weights * (10**9 * counts // (1000 * counts + length_norms))


def extract_terms(texts: pa.Array) -> pa.ListArray:
    """Tokenise each text into runs of ASCII letters, digits and non-ASCII characters, with ASCII lower-casing."""
    text = to_terminated_bytes(pc.ascii_lower(texts))
    is_term_byte = LETTER_OR_DIGIT[text.values]
    starts, ends = np.flatnonzero(np.diff(is_term_byte, prepend=False)).reshape(-1, 2).T
    terms = (
        RaggedArray(text.values[is_term_byte], sizes_to_offsets(ends - starts))
        .to_binary()
        .view(pa.string())
    )
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(starts, text.bounds), pa.int32()), terms
    )


def _build_posting_lists(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build the posting lists of one shard. The shard id is the serial number of its first document."""
    terms = extract_terms(docs["text"])
    lengths = terms.value_lengths().to_numpy()
    doc_ids = docs["doc_id"].filter(lengths > 0)
    lengths = lengths[lengths > 0]
    encoded = terms.values.dictionary_encode()
    doc_indices = np.arange(len(lengths))
    occurrences = encoded.indices.to_numpy().astype(
        np.int64
    ) << 32 | doc_indices.repeat(lengths)
    postings, counts = np.unique(occurrences, return_counts=True)
    sizes = np.concatenate(
        [[len(lengths)], np.bincount(postings >> 32)], dtype=np.int32
    )
    counts = RaggedArray(
        np.concatenate([lengths, counts], dtype=np.int32), sizes_to_offsets(sizes)
    )
    all_ids = pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids)
    return pa.record_batch(
        {
            "shard": pa.repeat(docs["serial"][0], len(sizes)),
            "term": pa.concat_arrays([pa.array([ANY_TERM]), encoded.dictionary]),
            "n_documents": sizes,
            "n_occurrences": counts.reduce(np.add),
            "places": counts.holding(
                np.concatenate([doc_indices, postings & 2**32 - 1], dtype=np.int32)
            ).to_lists(),
            "counts": counts.to_lists(),
            "doc_ids": pa.concat_arrays(
                [all_ids, pa.nulls(len(sizes) - 1, all_ids.type)]
            ),
        }
    )


def _group_batches_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches of posting lists into one table per shard. The input must be sorted by shard."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["shard"]).run_ends.to_pylist()]
        )
    )
    return (
        pa.Table.from_batches(parts)
        for _, parts in groupby(runs, lambda run: run["shard"][0].as_py())
    )


@dataclass(frozen=True)
class _QueryBlockSearcher:
    """A block of queries, encoded as indices into ``vocabulary``, with corpus-wide statistics for scoring."""

    item_ids: pa.Array
    queries: pa.ListArray
    vocabulary: pa.Array
    weights: np.ndarray
    n_documents: int
    n_terms: int
    scoring: Bm25
    k: int

    def through(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search one task's shards, pruning documents that cannot reach the top-k scores of earlier shards."""
        top_scores = np.zeros((len(self.queries), self.k), np.int64)
        for shard in _group_batches_by_shard(batches):
            header = shard.filter(pc.equal(shard["term"], ANY_TERM))
            postings = shard.filter(pc.not_equal(shard["term"], ANY_TERM)).sort_by(
                [("n_documents", "descending")]
            )
            doc_ids = header["doc_ids"][0].values
            id_ranks = pc.rank(doc_ids, tiebreaker="first").to_numpy()
            impact_lists = self._impact_lists(postings, header["counts"][0].as_py())
            term_to_list = (
                pc.index_in(self.vocabulary, postings["term"].combine_chunks())
                .fill_null(-1)
                .to_numpy()
            )
            for chunk in iter_slices(self.queries, TERMS_AT_ONCE):
                query_terms = RaggedArray.of_lists(self.queries[chunk])
                list_ids = term_to_list[query_terms.values]
                hits = prune_intervals(
                    best_first_search(
                        impact_lists,
                        query_terms.holding(list_ids).where(list_ids >= 0),
                        top_scores[chunk],
                    ),
                    top_scores[chunk],
                )
                hits, ranks = rank_intervals(hits, id_ranks[hits["start"]])
                top_hits = hits[ranks < self.k]
                yield pa.record_batch(
                    {
                        "shard": pa.repeat(header["shard"][0], len(top_hits)),
                        "item_id": self.item_ids[chunk].take(top_hits["query"]),
                        "doc_id": doc_ids.take(top_hits["start"]),
                        "score": top_hits["bound"],
                    }
                )

    def _impact_lists(self, postings: pa.Table, lengths: list[int]) -> ImpactLists:
        doc_indices, counts = (
            RaggedArray.of_lists(postings[name]) for name in ("places", "counts")
        )
        weights = self.weights[
            pc.index_in(postings["term"], self.vocabulary).to_numpy()
        ].repeat(doc_indices.sizes)
        length_norms = np.array(
            [self.scoring.damping(n, self.n_documents, self.n_terms) for n in lengths],
            np.int64,
        )
        impacts = self.scoring.impacts(
            weights, counts.values.astype(np.int64), length_norms[doc_indices.values]
        )
        return ImpactLists(doc_indices, impacts, len(lengths))


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index over all terms in the corpus, independent of the queries and scoring parameters."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, shard_bytes: int = BATCH_BYTES) -> LexicalIndex:
        """Index every text in full. Each shard holds at most ``shard_bytes`` of text, or one longer document."""
        if not 0 < shard_bytes <= BATCH_BYTES:
            raise ValueError(f"shard_bytes must lie between 1 and {BATCH_BYTES}.")
        numbered = project(
            docs,
            [],
            serial="monotonically_increasing_id()",
            doc_id="bigint(doc_id)",
            text=TEXT_EXPR,
        )
        return cls(
            stage(map_slices(numbered, _build_posting_lists, POSTINGS, shard_bytes))
        )

    def save(self, path: str) -> None:
        """Write the index to a new Parquet table."""
        self.postings.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LexicalIndex:
        return cls(spark.read.schema(POSTINGS).parquet(path))

    def search(self, items: DataFrame, k: int, scoring: Bm25 = Bm25()) -> DataFrame:
        """Return the top ``k`` documents for each item's ``text``: ``item_id``, ``rank``, ``doc_id``, ``score``.

        Each distinct term of an item counts once, and only documents that score above 0 are returned.
        Ties are broken by ascending id, nulls last. A null or empty text has no terms: such documents are
        not counted, and such items return no results. Long texts are not truncated, but an item with more
        than ``BLOCK_SIZE`` distinct terms raises ``ValueError``. Duplicate documents are counted and ranked
        separately. Items with the same id, including null, are merged into one query with all their terms.
        Other columns are ignored, and an empty table on either side returns no rows.
        """
        if k < 1:
            raise ValueError("k must be positive.")
        schema = f"shard long, item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
        candidates = [
            stage(self._finds(block, k, scoring, schema))
            for block in _iter_query_blocks(items, k)
        ]
        bucketed = with_columns(
            union_all(
                candidates or [create_literal_df(items.sparkSession, [], schema)]
            ),
            lane=f"pmod(xxhash64(shard), {MERGE_LANES})",
        )
        order = ["score DESC", "doc_id NULLS LAST"]
        top_per_bucket = top_k(bucketed, order, k, "lane_rank", ["item_id", "lane"])
        return top_k(top_per_bucket, order, k, "rank", ["item_id"]).select(
            "item_id", "rank", "doc_id", "score"
        )

    def _finds(self, block: pa.Table, k: int, scoring: Bm25, schema: str) -> DataFrame:
        """Return up to ``k`` candidates per shard for each query in a block, a superset of its global top ``k``."""
        spark = self.postings.sparkSession
        terms = block["terms"].combine_chunks()
        encoded = terms.flatten().dictionary_encode()
        vocabulary = encoded.dictionary.to_pylist()
        query_terms = broadcast(
            create_literal_df(spark, zip([ANY_TERM, *vocabulary]), "term string")
        )
        postings = self.postings.join(query_terms, "term", "left_semi")

        term_stats = aggregate(
            postings, ["term"], holders="sum(n_documents)", total="sum(n_occurrences)"
        ).collect()
        doc_freqs = {row.term: row.holders for row in term_stats}
        n_documents = doc_freqs.get(ANY_TERM, 0)
        searcher = _QueryBlockSearcher(
            item_ids=block["item_id"].combine_chunks(),
            queries=RaggedArray(
                encoded.indices.to_numpy(),
                sizes_to_offsets(terms.value_lengths().to_numpy()),
            ).to_lists(),
            vocabulary=encoded.dictionary,
            weights=np.array(
                [
                    scoring.weight(doc_freqs.get(term, 0), n_documents)
                    for term in vocabulary
                ],
                np.int64,
            ),
            n_documents=n_documents,
            n_terms=sum(row.total for row in term_stats if row.term == ANY_TERM),
            scoring=scoring,
            k=k,
        )
        broadcast_searcher = spark.sparkContext.broadcast(searcher)
        by_shard = (
            postings.drop("n_occurrences")
            .repartition("shard")
            .sortWithinPartitions("shard")
        )
        return by_shard.mapInArrow(
            lambda batches: broadcast_searcher.value.through(batches), schema
        )


def _iter_query_blocks(items: DataFrame, k: int) -> Iterator[pa.Table]:
    """Collect each query's ``item_id`` and distinct ``terms`` to the driver, one size-bounded block at a time."""
    terms = apply_arrow_kernel(items.sparkSession, extract_terms, "array<string>")
    item_terms = stage(items.select("item_id", explode(terms).alias("term")).distinct())
    if (
        not aggregate(item_terms, ["item_id"], n="count(*)")
        .where(f"n > {BLOCK_SIZE}")
        .isEmpty()
    ):
        raise ValueError(f"An item has more than {BLOCK_SIZE} distinct terms.")
    queries = stage(aggregate(item_terms, ["item_id"], terms="collect_list(term)"))
    with_running_size = running_totals(
        queries, [], ["item_id"], {"size": f"bigint(size(terms)) + {k}"}
    )
    blocks = stage(
        project(
            with_running_size, queries.columns, block=f"size_running div {BLOCK_SIZE}"
        )
    )
    for [block_id] in blocks.select("block").distinct().collect():
        yield blocks.where(f"block = {block_id}").toArrow()
