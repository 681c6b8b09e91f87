"""Two-step patterns against fixed cases and against a brute-force pair search."""

import random

import pytest
from pyspark.sql import functions as F

from clickweave.model import CLICK_SCHEMA
from clickweave.operators import patterns
from clickweave.operators.skew import pair_join
from fixtures import GOLDEN, brute_next, brute_pairs, clicks

LOGIN, LOGOUT = ("login", None), ("logout", None)
ADD, CARD = ("button", "AddCredit"), ("button", "RequestCard")


def triples(df):
    return sorted([r.first_seq, r.second_seq, r.gap_ms // 1000] for r in df.collect())


def pairs(df):
    return sorted((r.a_seq, r.b_seq) for r in df.collect())


def test_select_matches_structs(spark):
    pairs_df = patterns.followed_by(clicks(spark), LOGIN, LOGOUT, ["user_id"], within_ms=5000)
    row = patterns.select_matches(pairs_df).where(F.col("login.seq") == 10).first()
    assert row.logout.seq == 11 and row.gap_ms == 0 and row.login.kind == "login"


def random_rows(seed, n=120, users=3, span=30000):
    rng = random.Random(seed)
    kinds = [("login", None), ("logout", None), ("button", "AddCredit"), ("button", "RequestCard")]
    rows = []
    for seq in range(n):
        kind, elem = rng.choice(kinds)
        # Coarse times make ties and exact 5,000 ms gaps common.
        rows.append((seq * 3 + rng.randint(0, 2), f"u{rng.randint(1, users)}", kind, elem,
                     rng.randint(0, span // 500) * 500 + rng.choice([0, 0, 1, 999])))
    seqs = set()
    return [r for r in rows if not (r[0] in seqs or seqs.add(r[0]))]


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("per_user", [True, False])
def test_patterns_equal_brute_force(spark, seed, per_user):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, CLICK_SCHEMA)
    part = ["user_id"] if per_user else []
    for first, second in ((LOGIN, LOGOUT), (ADD, CARD)):
        expect_all = brute_pairs(rows, first, second, per_user)
        # rows_per_split=2 salts every key, exercising the split path.
        got = pairs(patterns.followed_by(df, first, second, part, rows_per_split=2))
        assert got == expect_all
        assert pairs(patterns.followed_by(df, first, second, part, within_ms=5000)) == \
            brute_pairs(rows, first, second, per_user, within=5000)
        for block, per_block in ((700, 1_000_000), (60_000, 1_000_000), (60_000, 5)):
            # per_block=5 narrows the blocks of every busy key.
            assert pairs(patterns.followed_by(df, first, second, part, selection="next", block_ms=block,
                                              rows_per_block=per_block)) == brute_next(rows, first, second, per_user)
        assert pairs(patterns.followed_by(df, first, second, part, within_ms=5000, selection="next")) == \
            brute_next(rows, first, second, per_user, within=5000)


@pytest.mark.parametrize("seed", [4, 5])
def test_pair_counts_equal_brute_force(spark, seed):
    rows = random_rows(seed, n=200)
    df = spark.createDataFrame(rows, CLICK_SCHEMA)
    for within in (None, 5000, 1):
        for block, per_block in ((500, 1_000_000), (60_000, 1_000_000), (600_000, 4)):
            got = {r.user_id: r.n_pairs for r in
                   patterns.count_followed_pairs(df, LOGIN, LOGOUT, ["user_id"], within, block, per_block).collect()}
            expect = {}
            for a, b in brute_pairs(rows, LOGIN, LOGOUT, True, within):
                user = next(r[1] for r in rows if r[0] == a)
                expect[user] = expect.get(user, 0) + 1
            assert {u: n for u, n in got.items() if n} == expect


def test_bad_bound_rejected(spark):
    with pytest.raises(ValueError):
        patterns.followed_by(clicks(spark), LOGIN, LOGOUT, within_ms=0)


def test_repeated_rows_dropped_on_the_join_shuffle(spark):
    # Whole copies of some clicks, as a retried write leaves them.
    df = spark.createDataFrame(GOLDEN + [GOLDEN[0], GOLDEN[5], GOLDEN[5], GOLDEN[11]], CLICK_SCHEMA)
    for part in (["user_id"], []):
        got = pairs(patterns.followed_by(df, LOGIN, LOGOUT, part, within_ms=5000, drop_repeats=True))
        assert got == brute_pairs(GOLDEN, LOGIN, LOGOUT, bool(part), within=5000)
        got = pairs(patterns.followed_by(df, ADD, CARD, part, drop_repeats=True))
        assert got == brute_pairs(GOLDEN, ADD, CARD, bool(part))


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_pair_join_bounds_the_pairs_of_a_task(spark, keys):
    """One dominant key: every pair is found once, in cells of limited size."""
    a = spark.range(300).select(F.lit("u").alias("k"), F.col("id").alias("x"))
    b = spark.range(200).select(F.lit("u").alias("k"), F.col("id").alias("y"))
    joined = pair_join(a, b, keys, F.lit(True), "x", "y", side_rows=50)
    assert joined.select("x", "y").distinct().count() == joined.count() == 60_000
    cells = joined.groupBy("a._cell_a", "a._cell_b").count()
    assert cells.count() == 24 and cells.agg(F.max("count")).first()[0] < 3 * 50 * 50


def test_copies_of_a_pair_join_are_not_broadcast(spark):
    """Small inputs of a join with much output stay on the tasks that they were dealt to."""
    a = spark.range(300).select(F.lit("u").alias("k"), F.col("id").alias("x"))
    b = spark.range(200).select(F.lit("u").alias("k"), F.col("id").alias("y"))
    joined = pair_join(a, b, ["k"], F.lit(True), "x", "y", side_rows=50, partitions=4)
    assert joined._jdf.queryExecution().sparkPlan().toString().startswith("ShuffledHashJoin")
    assert joined.count() == 60_000


def test_block_width_follows_the_fullest_second(spark):
    """A burst after one early event is cut by its own density."""
    burst = spark.range(10_000).select(F.lit("u").alias("user_id"), (F.col("id") + 10 ** 12).alias("ts_ms"))
    early = spark.createDataFrame([("u", 0), ("v", 5)], "user_id string, ts_ms long")
    events = patterns.block_width(burst.union(early), ["user_id"], "ts_ms", 600_000, 2000)
    assert {(r.user_id, r._width) for r in events.distinct().collect()} == {("u", 2000), ("v", 600_000)}
