"""Near-duplicate documents and vectors, components, and benchmark passages,
each against a plain search. All rows are made up for the tests."""

import random
import re

import numpy as np
import pytest

import clickweave.llm.cells as cells
from clickweave.llm.components import connected_components, local_components
from clickweave.llm.decontamination import benchmark_hits
from clickweave.llm.embeddings import near_vectors
from clickweave.llm.simhash import fingerprint, near_duplicates, shard_masks, tree_components

WORDS = [f"w{i}" for i in range(400)]


def smallest_reachable(ids, pairs):
    """The smallest id each id is linked with, by repeated relabelling."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(60)]
    star = [(500, 501 + i) for i in range(200)]
    loose = [(rng.randint(1000, 1400), rng.randint(1000, 1400)) for _ in range(200)]
    pairs = [p for p in chain + star + loose if p[0] != p[1]]
    rows = pairs + pairs[:5] + [(7, 7), (None, 3), (3, None)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(rows, "a bigint, b bigint")).collect()}
    assert found == smallest_reachable({i for p in pairs for i in p}, pairs)
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    import xxhash
    text = "One two\tTHREE four\nfive five"
    shingles = [b"one two three", b"two three four", b"three four five", b"four five five"]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 4)
    assert fingerprint(text, 3) == expected
    assert fingerprint("Hi  you", 3) == xxhash.xxh64_intdigest(b"hi you", 42)
    assert fingerprint(" \n", 3) == 0


def test_shards_hold_every_close_pair():
    for rows in (10, 10 ** 9):
        masks = shard_masks(rows, 3)
        rng = random.Random(rows)
        for _ in range(200):
            flips = sum(1 << b for b in rng.sample(range(64), 3))
            assert any(flips & m == 0 for m in masks)


def test_tree_search_equals_all_pairs():
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 20, dtype=np.uint64)
    values = np.unique(np.concatenate([centres ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b))
                                       for a, b in rng.integers(0, 64, (60, 2))]))
    shards = np.sort(rng.integers(0, 4, len(values)))
    close = (np.bitwise_count(values[:, None] ^ values) <= 3) & (shards[:, None] == shards)
    assert tree_components(values, shards, 3).tolist() == local_components(len(values), *np.nonzero(close)).tolist()


@pytest.mark.parametrize("shard_rows", [8192, 5])
def test_near_duplicate_documents(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(cells.deal_into_cells, "__defaults__", (shard_rows,))
    rng = random.Random(9)
    texts = [" ".join(rng.choices(WORDS, k=300)) for _ in range(30)]
    texts += [t + " " + rng.choice(WORDS) for t in texts[:10] for _ in range(4)] + texts[:5] + [None, "", " \n", "x" * 300_000]
    rows = [(i + 10, t, "clash") for i, t in enumerate(texts)]
    prints = {i: fingerprint(t or "", 3) for i, t, _ in rows}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")).collect()
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(prints, pairs)
    assert all(r.fingerprint % (1 << 64) == prints[r.doc_id] for r in found)


def test_near_duplicates_of_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


@pytest.mark.parametrize("shard_rows", [8192, 7])
def test_near_vectors_equal_all_pairs(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(cells.deal_into_cells, "__defaults__", (shard_rows,))
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 24))
    rows = [(i, (centres[i % 12] + 0.02 * rng.normal(size=24)).tolist(), int(i % 24 < 12)) for i in range(120)]
    rows += [(200 + i, rows[3][1], rows[3][2]) for i in range(15)]
    rows += [(300, None, 1), (301, [0.0] * 24, 1), (302, rows[0][1], None), (303, [float("nan")] * 24, 1),
             (304, [None] * 24, 1), (305, [float("inf")] + [1.0] * 23, 1), (306, [1.0] * 5, 1), (307, [], 1)]
    good = [r for r in rows if r[0] < 300]
    x = np.array([np.array(r[1], np.float32).astype(float) for r in good])
    x /= np.sqrt((x ** 2).sum(axis=1, keepdims=True))
    label = np.array([r[2] for r in good])
    a, b = np.nonzero((x @ x.T >= 0.98) & (label[:, None] == label))
    pairs = [(good[i][0], good[j][0]) for i, j in zip(a, b) if i != j]
    roots = smallest_reachable([r[0] for r in rows], pairs)
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    found = {r.vec_id: r for r in near_vectors(df).collect()}
    counts = {r[0]: sum(p[0] == r[0] for p in pairs) for r in rows}
    assert len(found) == len(rows)
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in found.items()} == {
        i: (counts[i], roots[i], roots[i] == i) for i in counts}


@pytest.mark.parametrize("width, bucket_rows, hashes", [(32, 8, 2), (16, 1, 3)])
def test_near_vectors_of_large_tables_are_found(spark, width, bucket_rows, hashes):
    """With several hashes per table, at least nine pairs in ten just above the bound are linked."""
    rng = np.random.default_rng(5)
    size = 1500
    assert np.ceil(np.log(2 * size / bucket_rows) / np.log(2 * width)) == hashes
    a = rng.normal(size=(size, width))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    aside = rng.normal(size=(size, width))
    aside -= (aside * a).sum(axis=1, keepdims=True) * a
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    b = 0.981 * a + np.sqrt(1 - 0.981 ** 2) * aside
    rows = [(i, x.tolist(), 1) for i, x in enumerate(np.concatenate([a, b]))]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    found = near_vectors(df, bucket_rows=bucket_rows).where("not kept").collect()
    x = np.array([r[1] for r in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    assert all(x[r.vec_id] @ x[r.component_id] >= 0.98 for r in found)
    assert len(found) >= 0.9 * size


def test_near_vectors_of_no_rows(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count() == 0


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_benchmark_hits_equal_a_plain_search(spark):
    rng = random.Random(6)
    items = [(i, " ".join(rng.choices(WORDS, k=k))) for i, k in enumerate([3, 9, 10, 11, 40, 60, 1])]
    items += [(7, items[4][1]), (8, None), (9, "?!"), (None, items[5][1]), (4, items[4][1]), (10, "é Ü 日本 x")]
    docs = []
    for i in range(60):
        text = rng.choices(WORDS, k=rng.randint(0, 200))
        if i % 3 == 0:
            piece = words(rng.choice(items[:8])[1])
            at = rng.randint(0, max(0, len(piece) - 12))
            text[5:5] = piece[at:at + rng.randint(8, 30)] * rng.randint(1, 3)
        docs.append((i, ", ".join(text).upper() if i % 2 else " ".join(text), "clash"))
    docs += [(100, None, None), (101, "", "a"), (102, "Früh é-Ü 日本;X", "a"), (102, "Früh é-Ü 日本;X", "a")]
    windows = {}
    for item, text in items:
        w = words(text)
        size = min(10, len(w))
        for k in range(len(w) - size + 1 if size and item is not None else 0):
            windows.setdefault(tuple(w[k:k + size]), set()).add(str(item))
    expected = {}
    for doc, text, _ in docs:
        w, hit, of = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for k in range(len(w) - size + 1):
                if (ids := windows.get(tuple(w[k:k + size]))):
                    hit.update(range(k, k + size))
                    of |= ids
        expected[doc] = (len(w), len(hit), sorted(of), bool(hit))
    found = benchmark_hits(spark.createDataFrame(docs, "doc_id bigint, text string, n_words string"),
                           spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert len(found) == len(expected)
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in found} == expected


def test_benchmark_hits_without_items(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string")
    row = benchmark_hits(docs, spark.createDataFrame([], "item_id bigint, text string")).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (3, 0, [], False)
