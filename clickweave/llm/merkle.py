"""A manifest of a dataset as a Merkle tree, and versions of it for altered rows.

Every row is a leaf. A source's leaves, in order of doc_id, are hashed in runs of
three until one node is left, its subroot; the subroots, in order of source, give
the root in the same way. Trees are cut into aligned blocks of 3 ** 7 leaves: a
task builds whole blocks, whose tops are the leaves of the next level, so that a
source of any size is spread over the cluster.

The tree is persistent. A version with one altered leaf copies only the leaf's
ancestors within its block and shares every other node; above the block it goes on
along the siblings of the levels above, which reach each block once.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from clickweave.session import cut_lineage

FANOUT = 3
# Levels of a block, and the leaves it has room for.
DEPTH = 7
BLOCK = FANOUT ** DEPTH
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_NODE = "tree string, pos bigint, n bigint, digest string"
_PATH = "tree string, pos bigint, left array<string>, right array<string>, subroot string, root string"
_PROOF = ("doc_id bigint, leaf string, subroot string, root string, left array<string>, right array<string>, "
          "proof_sha256 string, folded_root string, verified boolean")


def leaf_digest(columns: tuple[str, ...] = LEAF_COLUMNS) -> Column:
    """SHA-256 of a row's values, each with its length in bytes in front; a null is a hyphen."""
    values = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def joined(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def levels_of(n: int) -> int:
    """Levels above the leaves of a block in a tree of n leaves."""
    levels = 0
    while n > 1 and levels < DEPTH:
        n, levels = -(-n // FANOUT), levels + 1
    return levels


def grow(leaves: list[str], levels: int) -> list[list[str]]:
    """The nodes of a block by level, leaves first and its top last."""
    nodes = [leaves]
    for _ in range(levels):
        below = nodes[-1]
        nodes.append([joined(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return nodes


def siblings(nodes: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """What stands left and right of a leaf and of its ancestors in their runs, level by level."""
    left, right = [], []
    for level in nodes[:-1]:
        start = at - at % FANOUT
        left.append("".join(level[start:at]))
        right.append("".join(level[at + 1:start + FANOUT]))
        at //= FANOUT
    return left, right


def fold(digest: str, left: list[str], right: list[str]) -> list[str]:
    """The new ancestors of an altered node, top last: all that its version copies."""
    copied = [digest]
    for before, after in zip(left, right):
        copied.append(joined([before, copied[-1], after]))
    return copied


@dataclass(frozen=True)
class Manifest:
    """leaves: tree, pos, n, digest and doc_id of every row. tops: the way from every
    block of leaves up to the root."""
    leaves: DataFrame
    tops: DataFrame


def _numbered(rows: DataFrame, order: str) -> DataFrame:
    """rows with pos, their place in their tree by ``order``, and n, the tree's size.

    Rows are sorted over the cluster and written with their place in their part;
    only one row per tree and part is needed to turn that into places in the tree.
    """
    parts = cut_lineage(rows.repartitionByRange("tree", order).sortWithinPartitions("tree", order, "digest")
                            .withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()), "ordered-leaves")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
                   .select("tree", "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("_n").over(tree).alias("n")))
    return parts.join(starts, ["tree", "_part"]).withColumn("pos", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


def _block() -> Column:
    return F.floor(F.col("pos") / BLOCK).alias("block")


def _block_tops(nodes: DataFrame) -> DataFrame:
    def top(key: tuple, block: pa.Table) -> pa.Table:
        n = block["n"][0].as_py()
        nodes = grow(block.sort_by("pos")["digest"].to_pylist(), levels_of(n))
        return pa.table({"tree": [key[0].as_py()], "pos": [key[1].as_py()], "n": [-(-n // BLOCK)], "digest": nodes[-1]})

    return nodes.select("tree", "pos", "n", "digest").groupBy("tree", _block()).applyInArrow(top, _NODE)


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, the tops of their blocks, the tops of blocks of these, until every tree has one node."""
    levels = [leaves]
    while (levels[-1].agg(F.max("n")).first()[0] or 1) > 1:
        levels.append(cut_lineage(_block_tops(levels[-1]), "block-tops"))
    return levels


def _ways_down(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The way to the root from every node, given that from the top of every block."""
    def ways(block: pa.Table, top: pa.Table) -> pa.Table:
        block, top = block.sort_by("pos"), top.to_pylist()[0]
        built = grow(block["digest"].to_pylist(), levels_of(block["n"][0].as_py()))
        found = [siblings(built, i) for i in range(block.num_rows)]
        return pa.table({"tree": block["tree"], "pos": block["pos"],
                         "left": pa.array([x + top["left"] for x, _ in found], pa.list_(pa.string())),
                         "right": pa.array([x + top["right"] for _, x in found], pa.list_(pa.string())),
                         "subroot": pa.array([top["subroot"]] * len(found), pa.string()), "root": [top["root"]] * len(found)})

    return (nodes.select("tree", "pos", "n", "digest").groupBy("tree", _block())
                 .cogroup(above.groupBy("tree", "pos")).applyInArrow(ways, _PATH))


def build_manifest(docs: DataFrame) -> Manifest:
    """The tree over all rows of ``docs``, which need the columns LEAF_COLUMNS.

    A null source is a source of its own, the first. Rows with equal doc_id are
    ordered by their digest. Other columns are not read. An empty table has no
    leaves and no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree")
    leaves = _numbered(cut_lineage(docs.select(tree, "doc_id", leaf_digest().alias("digest")), "leaves"), "doc_id")
    by_source = _levels(leaves)
    subroots = by_source[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest")
    subroots = cut_lineage(_numbered(subroots, "source_tree"), "subroots")
    over_all = _levels(subroots)
    none = F.array().cast("array<string>")
    ways = over_all[-1].select("tree", "pos", none.alias("left"), none.alias("right"),
                               F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(over_all[:-1]):
        ways = cut_lineage(_ways_down(nodes, ways), "ways")
    ways = ways.join(subroots.select("pos", "source_tree", "digest"), "pos").select(
        F.col("source_tree").alias("tree"), F.lit(0).cast("bigint").alias("pos"), "left", "right", F.col("digest").alias("subroot"), "root")
    for nodes in reversed(by_source[1:-1]):
        ways = cut_lineage(_ways_down(nodes, ways), "ways")
    return Manifest(leaves, ways)


def check_rows(manifest: Manifest, found: DataFrame | None = None, with_path: bool = False) -> DataFrame:
    """Every row's proof, and whether the row as ``found`` now still leads to the root.

    ``found`` has rows of the same columns; a row that is missing there counts as
    unaltered, and of rows with equal doc_id the smallest digest counts. Returns
    doc_id; leaf, subroot and root of the manifest; proof_sha256, the digest of all
    siblings from the leaf to the root; folded_root, the root of the version with
    this row as found; verified, whether the two roots are equal. With
    ``with_path`` also left and right, the siblings on each side by level.
    """
    leaves = manifest.leaves.select("tree", "pos", "n", "digest", "doc_id", F.lit(None).cast("string").alias("now"))
    if found is not None:
        now = found.select("doc_id", leaf_digest().alias("now")).groupBy("doc_id").agg(F.min("now").alias("now"))
        leaves = leaves.drop("now").join(now, "doc_id", "left")

    def check(block: pa.Table, top: pa.Table) -> pa.Table:
        block, top = block.sort_by("pos"), top.to_pylist()[0]
        leaves = block["digest"].to_pylist()
        built = grow(leaves, levels_of(block["n"][0].as_py()))
        known, out = {}, {"left": [], "right": [], "proof_sha256": [], "folded_root": []}
        for i, now in enumerate(block["now"].to_pylist()):
            left, right = siblings(built, i)
            version = fold(now or leaves[i], left, right)[-1]
            if version not in known:
                known[version] = fold(version, top["left"], top["right"])[-1]
            left, right = left + top["left"], right + top["right"]
            out["proof_sha256"].append(joined([x for pair in zip(left, right) for x in pair]))
            out["folded_root"].append(known[version])
            out["left"].append(left if with_path else None)
            out["right"].append(right if with_path else None)
        paths = {c: pa.array(out[c], pa.list_(pa.string())) for c in ("left", "right")}
        return pa.table({"doc_id": block["doc_id"], "leaf": leaves, "subroot": [top["subroot"]] * len(leaves), "root": [top["root"]] * len(leaves),
                         **paths, "proof_sha256": out["proof_sha256"], "folded_root": out["folded_root"],
                         "verified": [x == top["root"] for x in out["folded_root"]]})

    checked = (leaves.select("tree", "pos", "n", "digest", "doc_id", "now").groupBy("tree", _block())
                     .cogroup(manifest.tops.groupBy("tree", "pos")).applyInArrow(check, _PROOF))
    return checked if with_path else checked.drop("left", "right")
