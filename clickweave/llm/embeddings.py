"""Near-duplicate vectors by cross-polytope hashing.

A fast random rotation (signs and a Hadamard transform, three times) turns every
vector; its hash is the axis it then lies nearest to. Close vectors mostly share
it. Several tables of such hashes are filled, and in each a vector is entered
under its runner-up axes too. Only a short sketch of it is sent to each bucket:
on which sides of random planes it lies. Where sketches are alike, the vectors
follow and are compared exactly, so a link is never wrong; a pair missed by all
tables is lost.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from clickweave.llm.cells import deal_into_cells, whole_cells
from clickweave.llm.components import connected_components, local_components
from clickweave.session import cut_lineage

SEED = 7
# Linked pairs examined at a time in one task.
PAIRS = 1 << 16
# Random planes of a sketch.
PLANES = 256


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rows of a power-of-two length, turned by as many rounds as signs has rows."""
    for row in signs:
        x = x * row
        half = 1
        while half < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
            half *= 2
    return x


def buckets(x: np.ndarray, tables: int, hashes: int, probes: int) -> np.ndarray:
    """For each row its bucket numbers: for each table, all choices among the
    ``probes`` nearest axes of each of its hashes."""
    width = 1 << max(1, int(x.shape[1] - 1).bit_length())
    padded = np.zeros((len(x), width))
    padded[:, :x.shape[1]] = x
    signs = np.random.default_rng(SEED).choice([-1.0, 1.0], (tables, hashes, 3, width))
    out = []
    for table in range(tables):
        nearest = []
        for h in range(hashes):
            turned = rotate(padded, signs[table, h])
            axis = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :probes]
            nearest.append(2 * axis + (np.take_along_axis(turned, axis, 1) < 0))
        for choice in product(range(min(probes, width)), repeat=hashes):
            number = np.full(len(x), table, np.int64)
            for h, pick in enumerate(choice):
                number = number * 2 * width + nearest[h][:, pick]
            out.append(number)
    return np.stack(out, axis=1)


def sketches(x: np.ndarray) -> np.ndarray:
    """For each row the sides of random planes that it lies on, eight to a byte."""
    planes = np.random.default_rng(SEED).standard_normal((x.shape[1], PLANES))
    return np.packbits(x @ planes > 0, axis=1)


def most_apart(least: float) -> float:
    """Planes that may part two vectors of at least this cosine: eight standard
    deviations above the mean, which one pair in a billion exceeds for a cosine of 0.98."""
    share = np.arccos(np.clip(least, -1, 1)) / np.pi
    return PLANES * share + 8 * np.sqrt(PLANES * share * (1 - share))


def usable(vector: str, label: str) -> Column:
    """Whether a row can be linked: a label, and a finite vector other than zero."""
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce(F.col(label).isNotNull() & ~bad & F.exists(vector, lambda v: v != 0), F.lit(False))


def _cells(table: pa.Table):
    """The cells of a table that hold more than one row."""
    cells = table["cell"].to_numpy()
    edges = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1], True])
    for start, stop in zip(edges, edges[1:]):
        if stop - start > 1:
            yield table.slice(start, stop - start)


def _alike(table: pa.Table, apart: float):
    """The rows of whole cells whose sketch is like another one of their cell."""
    for part in _cells(table):
        size = len(part)
        packed = np.frombuffer(b"".join(part["sketch"].to_pylist()), np.uint8).reshape(size, -1)
        sides = np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1
        step = max(1, (1 << 22) // size)
        # Each row is like itself.
        like = np.concatenate([(sides[i:i + step] @ sides.T >= PLANES - 2 * apart).sum(axis=1) > 1
                               for i in range(0, size, step)])
        if like.any():
            yield from part.select(["first_id", "bucket"]).filter(pa.array(like)).to_batches()


def _cell_links(table: pa.Table, least: float):
    """Per linked row of whole cells: itself, the first row it is linked with, and how many vectors it gained."""
    for part in _cells(table):
        size = len(part)
        x = part["vector"].combine_chunks().flatten().to_numpy().reshape(size, -1).astype(np.float64)
        x /= np.sqrt((x ** 2).sum(axis=1, keepdims=True))
        keys = part["keys"].combine_chunks().flatten().to_numpy().reshape(size, -1)
        ids, copies, bucket = (part[c].to_numpy() for c in ("first_id", "copies", "bucket"))
        shard, within = part["shard"].to_numpy(), part["within"].to_numpy()
        gained, root = np.zeros(size, np.int64), np.arange(size)
        for i in range(0, size, step := max(1, (1 << 22) // size)):
            a, b = np.nonzero(x[i:i + step] @ x.T >= least)
            a = a + i
            # In a cell of two shards only pairs across them are new.
            fresh = (a < b) & (ids[a] != ids[b]) & (within[a] | (shard[a] != shard[b]))
            a, b = a[fresh], b[fresh]
            for j in range(0, len(a), PAIRS):
                p, q = a[j:j + PAIRS], b[j:j + PAIRS]
                # A pair may meet in several buckets; the smallest common one counts it.
                shared = np.where((keys[p][:, :, None] == keys[q][:, None]).any(axis=2), keys[p], np.iinfo(np.int64).max)
                counts = shared.min(axis=1) == bucket[p]
                p, q = p[counts], q[counts]
                np.add.at(gained, p, copies[q])
                np.add.at(gained, q, copies[p])
                root = local_components(size, p, q, root)
        linked = gained > 0
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]]), pa.array(gained[linked])],
                                         names=["a", "b", "gained"])


def near_vectors(vectors: DataFrame, least: float = 0.98, tables: int = 6, probes: int = 2,
                 bucket_rows: int = 4096) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of vec_id, embedding and label.

    Vectors of equal label and length are linked if their cosine is at least
    ``least``. n_links counts the other vectors linked directly, component_id is
    the smallest vec_id that links lead to, kept marks its row. Rows without a
    label, and vectors that are null, zero or hold null, NaN or infinite
    components, link with nothing. Equal vectors are compared once for all. The
    number of hashes per table grows with the number of different vectors, so
    that a bucket of evenly spread ones holds at most ``bucket_rows``.
    """
    marked = vectors.select("vec_id", "label", "embedding", F.when(usable("embedding", "label"), F.struct(
        "label", F.xxhash64("embedding").alias("x"), F.xxhash64(F.lit(1), "embedding").alias("y"))).alias("same"))
    classes = cut_lineage(marked.where("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("embedding").alias("vector")), "distinct-vectors")
    count, width = classes.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(2))).first()
    hashes = max(1, int(np.ceil(np.log(max(count, 1) / bucket_rows) / np.log(2 * max(width, 2)))))

    def enter(batches):
        for batch in batches:
            sizes = np.diff(batch["vector"].offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                x = part["vector"].flatten().to_numpy().reshape(-1, size).astype(np.float64)
                x /= np.sqrt((x ** 2).sum(axis=1, keepdims=True))
                numbers, sides = buckets(x, tables, hashes, probes), sketches(x)
                rows = np.arange(len(x) + 1, dtype=np.int32)
                packed = pa.Array.from_buffers(pa.binary(), len(x), [None, pa.py_buffer(rows * sides.shape[1]), pa.py_buffer(sides)])
                yield pa.RecordBatch.from_arrays(
                    [part["kind"], part["first_id"], packed, pa.ListArray.from_arrays(rows * numbers.shape[1], numbers.ravel())],
                    names=["kind", "first_id", "sketch", "buckets"])

    # Only vectors of one label and length are compared.
    kind = F.xxhash64("same.label", F.size("vector")).alias("kind")
    entered = cut_lineage(classes.select(kind, "first_id", "vector").mapInArrow(
        enter, "kind bigint, first_id bigint, sketch binary, buckets array<bigint>"), "vector-sketches")

    def sift(batches):
        for table in whole_cells(batches):
            yield from _alike(table, most_apart(least))

    key = F.xxhash64("kind", "bucket")
    sketched = entered.select("kind", "first_id", "sketch", F.explode("buckets").alias("bucket")).withColumn("key", key).drop("kind")
    alike = deal_into_cells(sketched, "key", "first_id").mapInArrow(sift, "first_id bigint, bucket bigint")
    # Lists of one length: a shorter one repeats its first bucket.
    most = F.lit(tables * probes ** hashes)
    met = cut_lineage(alike.groupBy("first_id").agg(F.collect_set("bucket").alias("met")), "vector-buckets").select(
        "first_id", "met", F.concat("met", F.array_repeat(F.col("met")[0], most - F.size("met"))).alias("keys"))
    rows = classes.select(kind, "first_id", "copies", "vector").join(met, "first_id").select(
        "kind", "first_id", "copies", "vector", "keys", F.explode("met").alias("bucket")).withColumn("key", key).drop("kind")

    def link(batches):
        for table in whole_cells(batches):
            yield from _cell_links(table, least)

    links = cut_lineage(deal_into_cells(rows, "key", "first_id").mapInArrow(link, "a bigint, b bigint, gained bigint"), "vector-links")
    roots = connected_components(links.select("a", "b")).withColumnRenamed("node", "first_id")
    gained = links.groupBy(F.col("a").alias("first_id")).agg(F.sum("gained").alias("gained"))
    found = classes.join(gained, "first_id", "left").join(roots, "first_id", "left").select(
        "same", (F.col("copies") - 1 + F.coalesce("gained", F.lit(0))).alias("links"), F.coalesce("root", "first_id").alias("root"))
    # Rows that cannot be linked join by a hash of their own id, which spreads them.
    rows = marked.select("vec_id", "same.label", F.coalesce("same.x", F.xxhash64("vec_id")).alias("x"), "same.y")
    joined = rows.join(found.select("same.*", "links", "root"), ["label", "x", "y"], "left")
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                         F.coalesce("root", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
