"""Ranked search for words, stopped early by best positions.

A document scores, for every term of a query, the term's weight times its impact
there: more for more occurrences, less in a long document. Weights and lengths
come from statistics of all documents, and all of it is integer arithmetic.

Documents are searched in shards. A shard lists, for each term, its documents by falling
impact. A query reads the lists of its terms in step. Each document met is looked up
in all other lists, which gives its full score and its position in every list. A list's best
position is the end of the stretch from its top in which every position has been met, by
reading or by lookup. No document yet unmet scores more than the impacts at the best
positions allow, so a shard is done once that is strictly below the worst result so far.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.llm.texts import chunks, offsets_of, strings, stretches
from epipanel.session import run_dir, write_table

# Bytes of query texts that are searched for at a time; more are searched for in turn.
QUERY_BYTES = 4 << 20

# A shard is full once its documents hold this many terms of the queries.
SHARD_TERMS = 1 << 20

# Rows read from each list at first. Every further turn reads twice as many.
FIRST_READ = 64

_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")

# Texts of more bytes are read term by term instead of being cut at once.
_LONG = 1 << 20


def terms(text: str) -> Counter[bytes]:
    """How often each term occurs: ASCII letters, digits and all beyond ASCII in a row, with A-Z as a-z, in UTF-8."""
    data = text.encode().lower()  # of bytes, only A-Z change
    return Counter(_TERM.findall(data) if len(data) < _LONG else map(re.Match.group, _TERM.finditer(data)))


class Shard:
    """Some documents: the impact list of every term, and each document's places in the lists."""

    def __init__(self, docs: np.ndarray, sizes: np.ndarray, term: np.ndarray, impact: np.ndarray, vocabulary: int):
        self.docs, self.term, self.impact = docs, term, impact
        self.sizes, self.starts = sizes, offsets_of(sizes)
        order = np.lexsort((-impact, term))
        self.listed = np.repeat(np.arange(len(docs)), sizes)[order]  # documents, one list after the other
        self.falling = impact[order]
        self.lists = np.searchsorted(term[order], np.arange(vocabulary + 1))
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.weight = np.zeros(vocabulary, np.int64)

    def look_up(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Full scores of documents, and their places in the lists of the weighted terms."""
        entries = stretches(self.starts[docs], self.sizes[docs])
        score = self.weight[self.term[entries]] * self.impact[entries]
        return np.add.reduceat(score, offsets_of(self.sizes[docs])[:-1]), self.place[entries[score > 0]]

    def search(self, query: np.ndarray, weight: np.ndarray, wanted: int, worst: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that may be among the best; ``worst`` is the last place so far, 1 at least."""
        begin, end = self.lists[query], self.lists[query + 1]
        self.weight[query] = weight
        met, seen = np.zeros(len(self.term), bool), np.zeros(len(self.docs), bool)
        best, read, turn = begin.copy(), begin, FIRST_READ
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while True:
            going = best < end
            if (self.falling[best[going]] * weight[going]).sum() < worst:
                break
            upto = np.minimum(read + turn, end)
            new = np.unique(self.listed[stretches(read, upto - read)])
            new = new[~seen[new]]
            if len(new):
                seen[new] = True
                score, places = self.look_up(new)
                met[places] = True
                docs, scores = np.append(docs, new), np.append(scores, score)
                if len(docs) >= wanted:
                    worst = max(worst, np.partition(scores, -wanted)[-wanted])
            for i in np.flatnonzero(going):
                rest = met[upto[i] : end[i]]
                stretch = rest.argmin() if len(rest) else 0
                best[i] = end[i] if rest[stretch : stretch + 1].all() else upto[i] + stretch
            read, turn = upto, 2 * turn
        self.weight[query] = 0
        good = scores >= worst
        return self.docs[docs[good]], scores[good]


def search(documents: DataFrame, queries: DataFrame, wanted: int = 20) -> DataFrame:
    """The documents that match the words of each query best.

    Reads ``doc_id`` (an integer) and ``text`` of the documents, ``item_id`` and ``text`` of the
    queries, and ignores other columns. Returns ``item_id``, ``rank`` (from 1, best first, ties
    to the smaller ``doc_id``), ``doc_id`` and ``score``: at most ``wanted`` rows a query, all with a
    score above 0. Results are exact.

    N is the number of documents with any term, L the length of all documents in terms. A term in df
    documents weighs ``floor(1000 ln((2N + 2) / (2df + 1)))``. Where it occurs tf times in a
    document of n terms, its impact is ``1e9 tf div (1000 tf + 12m)`` with ``m = 75 + 25nN div L``. A
    term that a query repeats counts as often.

    A null text has no terms. Documents without an id count for N, L and df, but are not
    found; rows that share an id are documents of their own. Of queries with the same id,
    null included, the one with the smallest text counts. A query must fit into memory;
    there may be any number of them.
    """
    once = queries.select("item_id", F.coalesce("text", F.lit("")).alias("text")).groupBy("item_id").agg(F.min("text").alias("text"))
    once = write_table(once, run_dir(documents.sparkSession, "search_queries"))
    size = once.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // QUERY_BYTES + 1
    found, kind = None, once.schema["item_id"].dataType.simpleString()
    for part in range(parts):
        some = _search(documents, once.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toArrow(), kind, wanted)
        found = some if found is None else found.unionByName(some)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted).select("item_id", "rank", "doc_id", "score")


def _search(documents: DataFrame, queries: pa.Table, kind: str, wanted: int) -> DataFrame:
    """The best documents of every task for each query."""
    spark = documents.sparkSession
    counted = [terms(text) for text in queries.column("text").to_pylist()]
    number = {term: i for i, term in enumerate(sorted(set().union(*counted)))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Length of every document, and the queries' terms in it."""
        for batch in chunks(batches):
            lengths, held = [], []
            for text in strings(batch.column("text")):
                counts = terms(text)
                lengths.append(counts.total())
                held.append([(number[term], n) for term, n in counts.items() if term in number])
            columns = [[[pair[i] for pair in pairs] for pairs in held] for i in (0, 1)]
            columns = [pa.array(c, pa.list_(pa.int32())) for c in columns]
            yield pa.record_batch([batch.column("doc_id"), pa.array(lengths, pa.int64()), *columns], ["doc_id", "length", "terms", "times"])

    counts = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, length long, terms array<int>, times array<int>")
    index = write_table(counts, run_dir(spark, "term_counts"))
    size = index.agg(F.count_if(F.col("length") > 0).alias("documents"), F.sum("length").alias("length")).first()
    weight = np.zeros(len(number), np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weight[row.term] = math.floor(1000 * math.log((2 * size.documents + 2) / (2 * row["count"] + 1)))
    wanted_terms = [np.array([number[term] for term in counts], np.int64) for counts in counted]
    weights = [weight[t] * np.fromiter(counts.values(), np.int64, len(counts)) for t, counts in zip(wanted_terms, counted, strict=True)]

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
        held, total = [], 0
        for batch in batches:
            held.append(batch)
            total += len(batch.column("terms").flatten())
            if total >= SHARD_TERMS:
                yield shard(pa.Table.from_batches(held))
                held, total = [], 0
        if total:
            yield shard(pa.Table.from_batches(held))

    def shard(rows: pa.Table) -> Shard:
        doc, length = (rows.column(c).to_numpy() for c in ("doc_id", "length"))
        term, times = (rows.column(c).combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        sizes = np.diff(rows.column("terms").combine_chunks().offsets.to_numpy()).astype(np.int64)
        m = np.repeat(75 + 25 * length * size.documents // size.length, sizes)
        return Shard(doc, sizes, term, 1_000_000_000 * times // (1000 * times + 12 * m), len(number))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in wanted_terms]
        for part in shards(batches):
            for i, (query, weight) in enumerate(zip(wanted_terms, weights, strict=True)):
                worst = int(best[i][1][-1]) if len(best[i][1]) == wanted else 1
                docs, scores = (np.append(old, new) for old, new in zip(best[i], part.search(query, weight, wanted, worst), strict=True))
                top = np.lexsort((docs, -scores))[:wanted]
                best[i] = docs[top], scores[top]
        for i, (docs, scores) in enumerate(best):
            if len(docs):
                own = queries.column("item_id").take(pa.array([i] * len(docs))).combine_chunks()
                yield pa.record_batch([own, pa.array(docs), pa.array(scores)], ["item_id", "doc_id", "score"])

    return index.where("doc_id is not null and size(terms) > 0").mapInArrow(rank, f"item_id {kind}, doc_id long, score long")
