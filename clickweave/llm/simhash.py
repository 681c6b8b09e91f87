"""Near-duplicate documents by SimHash fingerprints, found with BK-trees.

A fingerprint is the bitwise majority of the hashes of a document's word
shingles; near copies differ in few bits. Each distinct fingerprint is sent to
shards that are certain to hold all others within the radius: cut into blocks,
two fingerprints that differ in r bits agree on all but r blocks, so each
choice of the other blocks names a shard. A task arranges a shard as a BK-tree,
where the child of a node is keyed by its Hamming distance to it, and follows
only edges whose key lies within the radius of the query's distance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from clickweave.llm.arrow import ranges, with_arrow_columns
from clickweave.llm.cells import deal_into_cells, whole_cells
from clickweave.llm.components import connected_components, local_components
from clickweave.session import cut_lineage

BITS = 64
SEED = 42
# Hashes whose bits are counted at a time.
HASHES = 1 << 16
# Node visits of a tree search held at a time.
VISITS = 1 << 21


def fingerprint(text: str, shingle: int) -> int:
    """The unsigned fingerprint of a text; 0 without words.

    Words lie between ASCII white space, with A-Z in lower case. A text of
    fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), ">u8")
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), HASHES):
        part = hashes[i:i + HASHES]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, keep: list[str] | None = None) -> DataFrame:
    """docs with ``fingerprint`` as a signed bigint. Null texts count as empty."""
    def start():
        return lambda texts: [np.array([fingerprint(t, shingle) for t in texts.to_pylist()], np.uint64).view(np.int64)]
    return with_arrow_columns(docs, "fingerprint bigint", "text", start, keep)


def shard_masks(rows: int, radius: int) -> list[int]:
    """The bits that name a fingerprint's shards, one mask for each shard.

    More blocks are used the more fingerprints there are, so that a shard of
    evenly spread ones keeps about 64.
    """
    blocks = radius + 1
    while BITS * (blocks - radius) / blocks < np.log2(max(rows, 1)) - 6 and blocks < BITS:
        blocks += 1
    edges = np.linspace(0, BITS, blocks + 1).astype(int)
    block = [((1 << int(hi - lo)) - 1) << int(lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(block, blocks - radius)]


def bk_trees(values: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """BK-trees over values, one for each root, as edges ordered by parent and distance.

    roots gives each value the position of its tree's root. Returns the edges'
    codes, parent * 65 + distance, and the child of each.
    """
    left = np.flatnonzero(roots != np.arange(len(values)))
    at = roots[left]
    codes, children = [], []
    while len(left):
        code = at * (BITS + 1) + np.bitwise_count(values[left] ^ values[at])
        edge, first, where = np.unique(code, return_index=True, return_inverse=True)
        codes.append(edge)
        children.append(left[first])
        at = left[first][where]
        stay = at != left
        left, at = left[stay], at[stay]
    if not codes:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes, children = np.concatenate(codes), np.concatenate(children)
    order = np.argsort(codes)
    return codes[order], children[order]


def tree_components(values: np.ndarray, cells: np.ndarray, radius: int) -> np.ndarray:
    """For each value the first position of those it is linked with, directly or
    not, by steps of at most radius bits within its cell. cells is in order."""
    n = len(values)
    first = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    sizes = np.diff(np.r_[first, n])
    roots = np.repeat(first, sizes)
    codes, children = bk_trees(values, roots)
    found = np.arange(n)
    worst = np.cumsum(np.repeat(sizes, sizes))
    start = 0
    while start < n:
        stop = max(start + 1, int(np.searchsorted(worst, (worst[start - 1] if start else 0) + VISITS, side="right")))
        query = np.arange(start, stop)
        node = roots[start:stop]
        while len(query):
            away = np.bitwise_count(values[query] ^ values[node]).astype(np.int64)
            near = away <= radius
            found = local_components(n, query[near], node[near], found)
            low = np.searchsorted(codes, node * (BITS + 1) + np.maximum(away - radius, 0))
            high = np.searchsorted(codes, node * (BITS + 1) + np.minimum(away + radius, BITS), side="right")
            query, node = np.repeat(query, high - low), children[ranges(low, high - low)]
        start = stop
    return found


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links a-b that join all fingerprints within radius bits of each other.

    prints has distinct values of ``fingerprint``. Not every close pair is
    listed: each shard gives one link for each value beyond the first of a
    component, so a large group of near copies stays small.
    """
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in shard_masks(prints.count(), radius)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    dealt = deal_into_cells(prints.select("fingerprint", F.explode(keys).alias("key")), "key", "fingerprint")

    def link(batches):
        for table in whole_cells(batches):
            values = table["fingerprint"].to_numpy()
            found = tree_components(values.view(np.uint64), table["cell"].to_numpy(), radius)
            linked = found != np.arange(len(values))
            yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[found[linked]])], names=["a", "b"])

    return dealt.select("fingerprint", "cell").mapInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """doc_id, fingerprint (bigint) and component_id of every document.

    Documents are linked if their fingerprints differ in at most radius bits;
    component_id is the smallest doc_id that links lead to. Exact copies and
    texts without words (fingerprint 0) are linked like any others. Repeated
    rows are returned as often as they came; a null doc_id is never the
    component_id of others that have one.
    """
    prints = cut_lineage(fingerprints(docs, shingle, keep=["doc_id"]), "fingerprints")
    firsts = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(near_links(firsts.select("fingerprint"), radius))
    of_print = firsts.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = of_print.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(of_print.select("fingerprint", "root").join(smallest, "root").drop("root"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
