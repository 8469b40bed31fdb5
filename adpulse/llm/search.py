"""Ranked search: the documents that fit each query best, by term weights.

A document is a vector of impacts, one for each query term in it, and its score
is their sum over a query's terms.  As in LEMP, vectors are put in buckets by
length.  The longest ones are scored first; their scores are limits that a document
must reach.  By the Cauchy-Schwarz inequality a whole bucket of short vectors may
fall below a query's limit.  In the others a bound for each document is computed from
its coordinates for the query's rarest terms and the length of the rest.  Only what
may still reach the limit is scored, in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.session import stored

#: Letters, digits and non-ASCII characters make up terms.
TERMS_ONLY = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
#: Terms of queries that are searched at once; every task holds their weights.
TERMS_AT_ONCE = 200_000
#: Vectors in a bucket.
BUCKET = 4096
#: Of a query's terms, so many of the rarest have their coordinates looked at before the exact score.
FOCUS = 4


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERMS_ONLY).split()


@dataclass
class Queries:
    """Queries as sets of term numbers."""

    items: list[int] = field(default_factory=list)
    wanted: list[list[int]] = field(default_factory=list)
    vocabulary: dict[bytes, int] = field(default_factory=dict)
    size: int = 0

    def add(self, item: int, words: set[bytes]) -> None:
        self.items.append(item)
        self.wanted.append([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in sorted(words)])
        self.size += len(words)


def _blocks(queries: DataFrame, item: str, text: str) -> Iterator[Queries]:
    """The queries in blocks of bounded size; they come one by one from the cluster."""
    block = Queries()
    for number, content in queries.select(item, F.col(text).cast("binary")).toLocalIterator():
        if words := set(terms(bytes(content or b""))):
            block.add(number, words)
        if block.size > TERMS_AT_ONCE:
            yield block
            block = Queries()
    if block.items:
        yield block


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Rows (doc_id, length, term, times): a text's number of terms, and how often it holds those of the vocabulary."""
    kind = pa.struct([("length", pa.int64()), ("term", pa.list_(pa.int32())), ("times", pa.list_(pa.int64()))])

    @F.arrow_udf("length long, term array<int>, times array<long>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for value in batch:
                words = terms(value.as_buffer().to_pybytes()) if value.is_valid else []
                often = Counter(filter(vocabulary.__contains__, words))
                rows.append({"length": len(words), "term": [vocabulary[w] for w in often], "times": list(often.values())})
            yield pa.array(rows, kind)

    return docs.select("doc_id", counted("text").alias("counts")).select("doc_id", "counts.*")


@dataclass(frozen=True)
class Corpus:
    """What scores depend on besides a document itself."""

    documents: int
    terms: int
    weights: np.ndarray  # of each term of the vocabulary

    @staticmethod
    def of(counts: DataFrame, vocabulary: int) -> Corpus:
        documents, total = counts.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        held = np.zeros(vocabulary)
        for term, rows in counts.select(F.explode("term").alias("term")).groupBy("term").agg(F.count("*")).toLocalIterator():
            held[term] = rows
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held]
        return Corpus(documents, total, np.array(weights, np.int64))

    def impacts(self, length: np.ndarray, times: np.ndarray, term: np.ndarray) -> np.ndarray:
        """The share of each term in its document's score; ``length`` is repeated for each term."""
        damping = 10 + 90 * length * self.documents // max(self.terms, 1)
        return self.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * damping))


def _flat(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column, and how many each row has."""
    column = batch.column(name)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False), sizes


def _vectors(counts: DataFrame, corpus: Corpus) -> DataFrame:
    """Rows (doc_id, norm, term, impact) for the documents that hold any term of weight."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term, sizes = _flat(batch, "term")
            times, _ = _flat(batch, "times")
            length = np.repeat(batch["length"].to_numpy(zero_copy_only=False), sizes)
            impact = corpus.impacts(length, times, term)
            row = np.repeat(np.arange(len(sizes)), sizes)
            norm = np.sqrt(np.bincount(row, impact.astype(float) ** 2, len(sizes)))
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(v)) for v in (term, impact)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(norm), *lists], ["doc_id", "norm", "term", "impact"])

    return counts.where("size(term) > 0").mapInArrow(weighed, f"doc_id {dict(counts.dtypes)['doc_id']}, norm double, term array<int>, impact array<long>").where("norm > 0")


class Bucket:
    """Vectors of similar length, with the documents that hold each term."""

    def __init__(self, norm: np.ndarray, term: np.ndarray, impact: np.ndarray, sizes: np.ndarray):
        self.norm = norm
        row = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(term, kind="stable")
        self.row, self.impact = row[order], impact[order]
        self.terms, first = np.unique(term[order], return_index=True)
        self.first = np.append(first, len(term))

    def postings(self, term: int) -> slice:
        at = int(np.searchsorted(self.terms, term))
        found = at < len(self.terms) and self.terms[at] == term
        return slice(self.first[at], self.first[at + 1]) if found else slice(0, 0)

    def search(self, wanted: Sequence[int], limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows whose score is positive and at least ``limit``, and their scores; ``wanted`` has the rarest terms first."""
        none = np.empty(0, np.int64)
        if math.sqrt(len(wanted)) * self.norm.max() * (1 + 1e-9) < limit:
            return none, none
        score = np.zeros(len(self.norm), np.int64)
        length = self.norm**2
        for term in wanted[:FOCUS]:
            found = self.postings(term)
            score[self.row[found]] += self.impact[found]
            length[self.row[found]] -= self.impact[found].astype(float) ** 2
        rest = wanted[FOCUS:]
        # The factor makes up for rounding; the squares are exact to about 15 digits.
        bound = score + np.sqrt(len(rest) * np.maximum(length + 1e-9 * self.norm**2, 0)) * (1 + 1e-9)
        alive = bound >= limit
        if not alive.any():
            return none, none
        for term in rest:
            found = self.postings(term)
            score[self.row[found]] += self.impact[found]
        rows = np.flatnonzero(alive & (score > 0) & (score >= limit))
        return rows, score[rows]


def _best(vectors: DataFrame, queries: Queries, corpus: Corpus, limits: Sequence[int], most: int) -> DataFrame:
    """Rows (query, doc_id, score): the best documents of each bucket, none that ``most`` others of its task surpass."""
    rarest_first = [sorted(w, key=lambda t: -corpus.weights[t]) for w in queries.wanted]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [np.empty(0, np.int64)] * len(rarest_first)
        least = list(limits)
        for batch in batches:
            for at in range(0, len(batch), BUCKET):
                part = batch.slice(at, BUCKET)
                (term, sizes), (impact, _) = _flat(part, "term"), _flat(part, "impact")
                bucket = Bucket(part["norm"].to_numpy(zero_copy_only=False), term, impact, sizes)
                query, rows, scores = [], [], []
                for number, wanted in enumerate(rarest_first):
                    found, score = bucket.search(wanted, least[number])
                    if not len(found):
                        continue
                    top[number] = np.sort(np.concatenate([top[number], score]))[-most:]
                    if len(top[number]) == most:
                        least[number] = max(least[number], int(top[number][0]))
                    good = score >= least[number]
                    query.append(np.full(good.sum(), number))
                    rows.append(found[good])
                    scores.append(score[good])
                if query:
                    ids = part["doc_id"].take(pa.array(np.concatenate(rows)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(query), pa.int32()), ids, pa.array(np.concatenate(scores))], ["query", "doc_id", "score"]
                    )

    return vectors.mapInArrow(searched, f"query int, doc_id {dict(vectors.dtypes)['doc_id']}, score long")


def _ranked(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _search(docs: DataFrame, queries: Queries, most: int) -> DataFrame:
    counts = stored(_counted(docs, queries.vocabulary), "search-terms")
    corpus = Corpus.of(counts, len(queries.vocabulary))
    vectors = _vectors(counts, corpus).repartitionByRange(F.desc("norm"), F.xxhash64("doc_id")).sortWithinPartitions(F.desc("norm"))
    vectors = stored(vectors, "search-vectors")
    longest = vectors.orderBy(F.desc("norm")).limit(BUCKET)
    limits = [0] * len(queries.items)
    first = _ranked(_best(longest, queries, corpus, limits, most), most).where(F.col("rank") == most)
    for query, score in first.select("query", "score").toLocalIterator():  # one number for each query
        limits[query] = score
    ranked = _ranked(_best(vectors, queries, corpus, limits, most), most)
    items = docs.sparkSession.createDataFrame(list(enumerate(queries.items)), "query int, item long")
    return ranked.join(F.broadcast(items), "query").select("item", "rank", "doc_id", "score")  # as many rows as queries in a block


def best_documents(
    docs: DataFrame, queries: DataFrame, most: int = 10, key: str = "doc_id", text: str = "text", item: str = "item_id", query: str = "text"
) -> DataFrame:
    """Rows (item_id, rank, doc_id, score): for each row of ``queries`` its ``most`` highest-scoring documents.

    Equal scores rank by key, null keys last; documents that share no term of weight
    with a query are left out, so a query may have fewer rows or none.  Null and
    empty texts hold no terms.  Repeated rows are documents of their own; a repeated
    query has its results repeated.  Queries are a stated set: they are searched in
    blocks of bounded size, and each block meets all documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    kind = dict(docs.dtypes)["doc_id"]
    result = spark.createDataFrame([], f"item_id long, rank int, doc_id {kind}, score long")
    for block in _blocks(queries, item, query):
        result = result.union(stored(_search(docs, block, most), "search-results"))
    return result
