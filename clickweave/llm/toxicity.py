"""Toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over the words whose presence depends on the label.
The labelled examples lie in an inverted index, cut into blocks: for each word
and block the index knows the largest weight. A query adds these up to a bound
for each block, scores the blocks from the highest bound down, and stops when no
block left can reach its nearest examples so far; the result is exact. The
examples found vote, the nearer the heavier, and name the evidence.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, functions as F

from clickweave.llm.arrow import kept_in_worker, split_words, text_slices, with_arrow_columns
from clickweave.llm.labelled import label_share, labelled_texts
from clickweave.session import cut_lineage

BLOCK = 64


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Runs of letters in lower case: row bounds, a code per word, distinct words."""
    return split_words(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM]+", " "))


def copy_mark(text: str, shingle: int = 5) -> int:
    """The smallest hash among a text's word shingles, which near copies mostly share."""
    words = text.encode().lower().split()
    return min((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle])) for i in range(max(1, len(words) - shingle + 1))))


def term_counts(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count for every term that occurs in a text, by row."""
    bounds, codes, words = words_of(texts)
    term = pc.index_in(words, value_set=terms).fill_null(-1).to_numpy()[codes].astype(np.int64)
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    pairs, counts = np.unique((row * len(terms) + term)[term >= 0], return_counts=True)
    return (pairs // len(terms), pairs % len(terms), counts) if len(terms) else (pairs, pairs, counts)


@dataclass
class ExampleIndex:
    """Labelled examples as unit vectors, by term: examples, weights, and for each
    block where its part begins and its largest weight."""
    terms: pa.Array
    rarity: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    votes: np.ndarray
    examples: np.ndarray
    weights: np.ndarray
    begin: np.ndarray
    most: np.ndarray
    plain_score: float
    plain_ids: np.ndarray

    def vector(self, term: np.ndarray, count: np.ndarray) -> np.ndarray:
        weight = (1 + np.log(count)) * self.rarity[term]
        return weight / np.sqrt((weight ** 2).sum())

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the k nearest examples; of equals the first ones."""
        bound = weight @ self.most[term]
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(found) == k and bound[block] < cosines[-1] - 1e-9:
                break
            scores = np.zeros(BLOCK)
            for t, w in zip(term, weight):
                part = slice(self.begin[t, block], self.begin[t, block + 1])
                scores[self.examples[part] - block * BLOCK] += w * self.weights[part]
            hit = np.flatnonzero(scores)
            found, cosines = np.append(found, hit + block * BLOCK), np.append(cosines, scores[hit])
            order = np.lexsort((found, -np.round(cosines, 9)))[:k]
            found, cosines = found[order], cosines[order]
        return found, cosines

    def score(self, term: np.ndarray, count: np.ndarray, k: int) -> tuple[float, np.ndarray]:
        """Share of votes for label 1, and the doc_ids of the examples that voted."""
        found, cosines = self.nearest(term, self.vector(term, count), k)
        vote = self.votes[found] / (1.02 - np.minimum(cosines, 1))
        # One distant vote for the overall share keeps scores off 0 and 1.
        return float((vote @ self.labels[found] + self.plain_score) / (vote.sum() + 1)), self.ids[found]


def build_index(ids: list[int], labels: np.ndarray, vectors: list[dict[int, int]], terms: pa.Array, share: float) -> ExampleIndex:
    """The index over examples given as counts by term. Votes are weighted so that
    label 1 has its ``share`` of all labelled rows, whatever the sample's mix."""
    n = len(ids)
    document_count = np.bincount([t for v in vectors for t in v], minlength=len(terms))
    rarity = 1 + np.log((n + 1) / (document_count + 1))
    ones = labels.mean() if n and 0 < labels.mean() < 1 else share
    votes = np.where(labels == 1, share / ones, (1 - share) / (1 - ones))
    plain = np.array([not v for v in vectors], bool)
    # Examples with the same rarest word lie together, which keeps most bounds low.
    order = sorted(np.flatnonzero(~plain), key=lambda i: (max(vectors[i], key=lambda t: (rarity[t], t)), ids[i]))
    index = ExampleIndex(terms, rarity, np.array([ids[i] for i in order], np.int64), labels[order], votes[order],
                         np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), np.zeros((0, 0)),
                         float((votes[plain] @ labels[plain] + share) / (votes[plain].sum() + 1)),
                         np.sort(np.array(ids, np.int64)[plain]))
    blocks = -(-len(order) // BLOCK)
    rows = [(t, e, w) for e, i in enumerate(order)
            for t, w in zip(vectors[i], index.vector(np.array(list(vectors[i])), np.array(list(vectors[i].values()))))]
    rows.sort()
    term, example, weight = (np.array(x) for x in zip(*rows)) if rows else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    cell = term * blocks + example // BLOCK
    index.examples, index.weights = example, weight
    index.begin = np.searchsorted(cell, np.arange(len(terms))[:, None] * blocks + np.arange(blocks + 1))
    index.most = np.zeros(len(terms) * blocks)
    np.maximum.at(index.most, cell, weight)
    index.most = index.most.reshape(len(terms), blocks)
    return index


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 4000,
                   least_dependence: float = 40.0) -> ExampleIndex:
    """Builds the index from labels.toxic (0 or 1; other values are left out).

    At most per_class documents of each label are examples, taken in hash
    order. Terms are all words whose presence depends on the label with a
    chi-squared value of least_dependence or more; other words say nothing of the
    label and would hide those that do. To find them, near copies mostly count once,
    or their common words would pass for signs of the label. Words are counted on the
    cluster; the driver gets the terms and the examples' counts of them, which the
    number of examples bounds.
    """
    marked = with_arrow_columns(labelled_texts(docs, labels, "toxic", per_class), "copy bigint", "text",
                                lambda: lambda texts: [np.array([copy_mark(t) for t in texts.to_pylist()], np.uint64).view(np.int64)])
    sample = cut_lineage(marked, "toxicity-examples")
    different = sample.groupBy("copy", "label").agg(F.min_by("text", "doc_id").alias("text"))

    def presence(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                bounds, codes, words = words_of(part["text"].fill_null(""))
                row = np.repeat(np.arange(part.num_rows), np.diff(bounds))
                once = np.unique(row * len(words) + codes)
                toxic = part["label"].to_numpy()[once // len(words)] if len(once) else once
                code = once % max(len(words), 1)
                yield pa.RecordBatch.from_arrays(
                    [words, pa.array(np.bincount(code, minlength=len(words))),
                     pa.array(np.bincount(code, toxic, len(words)).astype(np.int64))], names=["word", "n", "ones"])

    size = {r.label: r["count"] for r in different.groupBy("label").count().collect()}
    n1, n = float(size.get(1, 0)), float(sum(size.values()))
    a, b = F.col("ones"), F.col("n") - F.col("ones")
    dependence = n * F.pow(a * (n - n1) - b * n1, 2) / (F.col("n") * (n - F.col("n")) * n1 * (n - n1))
    counted = (different.select("text", F.col("label").cast("bigint").alias("label"))
                     .mapInArrow(presence, "word string, n bigint, ones bigint").where("word != ''")
                     .groupBy("word").agg(F.sum("n").alias("n"), F.sum("ones").alias("ones")))
    terms = pa.array([], pa.string())
    if 0 < n1 < n:
        telling = counted.where(F.col("n") < n).withColumn("d", dependence).where(F.col("d") >= least_dependence)
        terms = pa.array([r.word for r in telling.select("word").orderBy("word").collect()], pa.string())

    def vectors():
        def compute(texts: pa.Array) -> list:
            row, term, count = term_counts(texts, terms)
            at = np.searchsorted(row, np.arange(len(texts) + 1))
            return [pa.array([term[i:j].tolist() for i, j in zip(at, at[1:])], pa.list_(pa.int64())),
                    pa.array([count[i:j].tolist() for i, j in zip(at, at[1:])], pa.list_(pa.int64()))]
        return compute

    rows = with_arrow_columns(sample, "term array<bigint>, count array<bigint>", "text", vectors,
                              keep=["doc_id", "label"]).collect()
    rows.sort(key=lambda r: r["doc_id"])
    return build_index([r["doc_id"] for r in rows], np.array([r["label"] for r in rows], np.int64),
                       [dict(zip(r["term"], r["count"])) for r in rows], terms, label_share(labels, "toxic"))


def score_toxicity(docs: DataFrame, index: ExampleIndex, neighbours: int = 25, keep: list[str] | None = None) -> DataFrame:
    """docs with ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``evidence``,
    the doc_ids of up to five nearest examples, the nearest first.

    Whole texts are read. A text without any telling word, such as a null or
    empty one, is nearest to the examples without any and gets their share.
    Columns of docs with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast({f.name: getattr(index, f.name) for f in fields(index)})

    def start():
        index = kept_in_worker(shared, lambda values: ExampleIndex(**values))

        def compute(texts: pa.Array) -> list:
            row, term, count = term_counts(texts, index.terms)
            scores = np.full(len(texts), index.plain_score)
            evidence = [index.plain_ids[:5]] * len(texts)
            rows, first = np.unique(row, return_index=True)
            for r, i, j in zip(rows, first, np.append(first[1:], len(row))):
                scores[r], found = index.score(term[i:j], count[i:j], neighbours)
                evidence[r] = found[:5]
            return [scores, (scores >= 0.5).astype(np.int32), pa.array(evidence, pa.list_(pa.int64()))]
        return compute

    return with_arrow_columns(docs, "score double, predicted int, evidence array<bigint>", "text", start, keep)
