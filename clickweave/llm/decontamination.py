"""Benchmark passages in documents, found by winnowing.

A benchmark item is matched by windows of ten consecutive words. Every window
is known by its fingerprint: the smallest hash among its five-word grams, which
neighbouring windows mostly share. Documents are cut into the same windows, and
since equal windows have equal fingerprints, every shared span of ten words or
more shows up as an equal fingerprint. A bitmap of the benchmark's fingerprints
drops almost all of a document's; the rest are joined with the benchmark's and
extended: a match counts only if all ten words are equal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clickweave.llm.arrow import with_arrow_columns
from clickweave.session import cut_lineage

GRAM = 5
# Bits of the bitmap of benchmark fingerprints, whatever their number.
BITMAP_BITS = 1 << 26
# Bytes whose word hashes are computed at a time.
HASH_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15 | 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
# Word characters: digits, letters and everything beyond ASCII.
_IN_WORD = np.array([48 <= c <= 57 or 97 <= c <= 122 or c >= 128 for c in _LOWER])


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % (1 << 64), np.uint64)
    if n:
        steps[0] = 1
    return np.multiply.accumulate(steps)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Words:
    """The words of an array of texts: bounds per text, byte positions and hashes."""

    def __init__(self, texts: pa.Array):
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
        edges = offsets.astype(np.int64) - offsets[0]
        self.text = _LOWER[raw]
        inside = np.concatenate([[False], _IN_WORD[raw], [False]])
        cut = np.zeros(len(raw) + 1, bool)
        cut[edges] = True
        self.starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        self.bounds = np.searchsorted(self.starts, edges)
        self.hashes = np.zeros(len(self.starts), np.uint64)
        inverse = pow(_BASE, -1, 1 << 64)
        first = 0
        while first < len(self.starts):
            last = max(first + 1, int(np.searchsorted(self.ends, self.starts[first] + HASH_BYTES, side="right")))
            begin, end = self.starts[first], self.ends[last - 1]
            sums = np.cumsum((self.text[begin:end] + np.uint64(1)) * _powers(_BASE, end - begin), dtype=np.uint64)
            sums = np.concatenate([[np.uint64(0)], sums])
            a, b = self.starts[first:last] - begin, self.ends[first:last] - begin
            self.hashes[first:last] = _mixed((sums[b] - sums[a]) * _powers(inverse, end - begin)[a])
            first = last

    def grams(self, n: int) -> np.ndarray:
        """A hash for each n consecutive words, by the first word's position."""
        total = np.zeros(max(0, len(self.hashes) - n + 1), np.uint64)
        for i in range(n):
            total = total * np.uint64(_BASE) + self.hashes[i:i + len(total)]
        return _mixed(total + np.uint64(n))

    def windows(self, length: int, full: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of every window of length words within a text.

        A window shorter than a full one, as short items have, is one gram."""
        gram = min(GRAM, length) if length == full else length
        grams = self.grams(gram)
        count = max(0, len(self.hashes) - length + 1)
        prints = grams[:count]
        for i in range(1, length - gram + 1):
            prints = np.minimum(prints, grams[i:i + count])
        room = np.repeat(self.bounds[1:], np.diff(self.bounds))[:count] - np.arange(count) >= length
        return np.flatnonzero(room), prints[room]

    def phrase(self, first: int, length: int) -> str:
        return " ".join(self.text[self.starts[i]:self.ends[i]].tobytes().decode() for i in range(first, first + length))


def item_windows(items: DataFrame, window: int = 10) -> DataFrame:
    """fingerprint, length, phrase and item_id of every window of the items.

    An item of fewer words than a window is one window; one without words, or
    without an id, gives none.
    """
    def cut(batches):
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()):
                words = Words(pa.array([text or ""]))
                length = min(window, len(words.starts))
                if length:
                    rows += [(int(p), length, words.phrase(s, length), item)
                             for s, p in zip(*(x.tolist() for x in words.windows(length, window)))]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(columns[0], np.uint64).view(np.int64)), pa.array(columns[1], pa.int32()),
                 pa.array(columns[2], pa.string()), pa.array(columns[3], pa.string())],
                names=["fingerprint", "length", "phrase", "item_id"])

    return (items.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("string").alias("item_id"), "text")
                 .mapInArrow(cut, "fingerprint bigint, length int, phrase string, item_id string"))


def _bitmap(windows: DataFrame) -> np.ndarray:
    """The fingerprints' low bits as a bitmap of fixed size, gathered in 4 KB parts."""
    bit = F.col("fingerprint").bitwiseAND(F.lit(BITMAP_BITS - 1)) + 1  # these functions count from 1
    parts = (windows.select(F.bitmap_bucket_number(bit).alias("part"), F.bitmap_bit_position(bit).alias("at"))
                    .groupBy("part").agg(F.bitmap_construct_agg("at").alias("bits")).collect())
    bits = np.zeros(BITMAP_BITS // 8, np.uint8)
    for p in parts:
        at = (p.part - 1) * 4096
        bits[at:at + len(p.bits)] |= np.frombuffer(bytes(p.bits), np.uint8)
    return bits


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """What each document shares with the items: doc_id, n_words, n_hit, item_ids and contaminated.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case. n_hit counts the document's words that lie in any occurrence of
    an item's window, item_ids lists the items with such windows in order.
    Null and empty texts have no words. Rows equal in doc_id and text are
    returned once; without any item every document is clean.
    """
    windows = cut_lineage(item_windows(items, window), "item-windows")
    lengths = [r.length for r in windows.select("length").distinct().collect()]
    shared = docs.sparkSession.sparkContext.broadcast(_bitmap(windows))

    def start():
        bits = shared.value

        def compute(texts: pa.Array) -> list:
            words = Words(texts)
            found: list[dict] = [{} for _ in range(len(texts))]
            for length in lengths:
                first, prints = words.windows(length, window)
                new = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]])[:len(prints)])
                low = (prints[new] & np.uint64(BITMAP_BITS - 1)).astype(np.int64)
                known = (bits[low >> 3] >> (low & 7).astype(np.uint8)) & 1
                runs = np.diff(np.append(new, len(prints)))
                hit = np.repeat(known.astype(bool), runs)
                rows = np.searchsorted(words.bounds, first[hit], side="right") - 1
                for row, at, value in zip(rows.tolist(), first[hit].tolist(), prints[hit].view(np.int64).tolist()):
                    key = (value, words.phrase(at, length))
                    found[row].setdefault(key, []).append(at - int(words.bounds[row]))
            hits = [[{"fingerprint": k[0], "phrase": k[1], "at": at} for k, at in f.items()] for f in found]
            return [np.diff(words.bounds), pa.array(hits, hit_type)]
        return compute

    hit_type = pa.list_(pa.struct([("fingerprint", pa.int64()), ("phrase", pa.string()), ("at", pa.list_(pa.int32()))]))
    read = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    cut = with_arrow_columns(read, "n_words bigint, hits array<struct<fingerprint: bigint, phrase: string, at: array<int>>>",
                             "text", start, keep=["doc_id", "text_id"])
    # A document without hits keeps one row, whose made-up fingerprint spreads such rows over the join.
    rows = cut.select("doc_id", "text_id", "n_words", F.explode_outer("hits").alias("hit")).select(
        "doc_id", "text_id", "n_words", F.coalesce("hit.fingerprint", F.xxhash64("doc_id", "text_id")).alias("fingerprint"),
        F.coalesce("hit.phrase", F.lit("")).alias("phrase"), "hit.at")
    known = windows.groupBy("fingerprint", "phrase").agg(F.first("length").alias("length"),
                                                         F.collect_set("item_id").alias("items"))
    matched = rows.join(known, ["fingerprint", "phrase"], "left")
    covered = F.flatten(F.transform("at", lambda p: F.sequence(p, p + F.col("length") - 1)))
    return (matched.groupBy("doc_id", "text_id", "n_words")
                   .agg(F.collect_list(F.when(F.col("items").isNotNull(), covered)).alias("words"),
                        F.collect_list("items").alias("items"))
                   .select("doc_id", "n_words", F.size(F.array_distinct(F.flatten("words"))).cast("bigint").alias("n_hit"),
                           F.array_sort(F.array_distinct(F.flatten("items"))).alias("item_ids"))
                   .withColumn("contaminated", F.col("n_hit") > 0))
