"""The manifest's trees against a plain build of the whole tree."""

import hashlib

import pytest

import clickweave.llm.merkle as merkle
from clickweave.llm.merkle import build_manifest, check_rows

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, digest string"


def h(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5])


def tree(leaves):
    """The root, and each leaf's siblings from bottom to top with its place among them."""
    places, nodes, paths = list(range(len(leaves))), list(leaves), [[] for _ in leaves]
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run = nodes[at // 3 * 3:at // 3 * 3 + 3]
            paths[i].append((run[:at % 3], run[at % 3 + 1:]))
            places[i] = at // 3
        nodes = [h(nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def plain_check(rows, found):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0], leaf(r))) for s in sources]
    built = [tree([leaf(r) for r in group]) for group in members]
    root, upper = tree([subroot for subroot, _ in built])
    out = []
    for group, (subroot, paths), above in zip(members, built, upper):
        for row, path in zip(group, paths):
            now = leaf(found.get(row[0], row))
            for left, right in path + above:
                now = h([*left, now, *right])
            proof = h(x for left, right in path + above for x in left + right)
            out.append((row[0], leaf(row), subroot, root, proof, now, now == root))
    return sorted(out)


def rows_of(sizes):
    """Made-up documents, ``sizes`` of each source, with nulls and other scripts."""
    rows = []
    for source, size in sizes.items():
        for i in range(size):
            rows.append((len(rows) * 7 % 1009 + 1009 * (len(rows) // 1009), source, None if i % 5 == 0 else "en", i, None if i % 11 == 3 else f"größe {i}\nend", "x"))
    return rows


@pytest.mark.parametrize("depth", [1, 2, 7])
@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 4, "": 1, "a": 60, "é": 10, "b": 3}, {f"s{i}": 1 + i % 2 for i in range(11)}])
def test_proofs_and_versions_equal_a_plain_tree(spark, monkeypatch, sizes, depth):
    monkeypatch.setattr(merkle, "DEPTH", depth)
    monkeypatch.setattr(merkle, "BLOCK", 3 ** depth)
    rows = rows_of(sizes)
    altered = [(*r[:4], r[4] and r[4].replace("\n", ""), "y") for r in rows[::2]]
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA))
    found = check_rows(manifest, spark.createDataFrame(altered, SCHEMA))
    expected = plain_check(rows, {r[0]: r for r in altered})
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert {r[-1] for r in expected} <= {True, False} and all(r.verified for r in check_rows(manifest).collect())


def test_repeated_ids_and_empty_tables(spark):
    rows = [(5, "a", None, 1, "x", None), (5, "a", None, 1, "x", None), (5, "a", "en", 2, "y", None)]
    assert sorted(tuple(r) for r in check_rows(build_manifest(spark.createDataFrame(rows, SCHEMA))).collect()) == plain_check(rows, {})
    assert check_rows(build_manifest(spark.createDataFrame([], SCHEMA))).collect() == []


def test_path_leads_to_the_root(spark):
    row = check_rows(build_manifest(spark.createDataFrame(rows_of({"a": 5, "b": 2}), SCHEMA)), with_path=True).first()
    assert merkle.fold(row.leaf, row.left, row.right)[-1] == row.root
