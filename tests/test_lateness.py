"""Watermark delays and returning users against fixed cases."""

from clickweave.operators.lateness import watermark_risks, with_behind
from clickweave.operators.sessions import DAY_MS, user_retention
from fixtures import clicks

# seq, user_id, kind, elem, ts_ms: events made up for the test
ROWS = [
    (0, "u1", "login", None, 1000),
    (1, "u2", "button", "AddCredit", 5000),
    (2, "u1", "logout", None, 3000),             # 2000 behind
    (3, "u2", "button", "AddCredit", 4900),      # 100 behind
    (4, "u2", "button", "RequestCard", 6000),
    (5, "u3", "login", None, 6000),              # equal times are in order
    (6, "u3", "logout", None, 6001),
]


def behind(spark):
    return with_behind(clicks(spark, ROWS).selectExpr("*", "0 AS partition", "seq AS offset"), offset_block=2)


def test_exactly_the_delay_is_on_time(spark):
    assert [r.behind_ms for r in behind(spark).orderBy("seq").collect()] == [0, 0, 2000, 100, 0, 0, 0]
    got = watermark_risks(behind(spark), [2000, 99, 100, 99, 1999]).orderBy("delay_ms").collect()
    assert [tuple(r) for r in got] == [(99, 2, 1, 1), (100, 1, 1, 0), (1999, 1, 1, 0), (2000, 0, 0, 0)]


def test_no_events_give_zeros(spark):
    assert [tuple(r) for r in watermark_risks(behind(spark).limit(0), [5]).collect()] == [(5, 0, 0, 0)]


def test_users_are_followed_from_their_first_day(spark):
    days = [("a", -1), ("a", 0), ("a", 2), ("b", -1), ("b", -1), ("c", 2)]
    rows = [(i, user, "login", None, day * DAY_MS + 5) for i, (user, day) in enumerate(days)]
    got = user_retention(clicks(spark, rows)).orderBy("first_day_ms", "days_later").collect()
    assert [tuple(r) for r in got] == [(-DAY_MS, 0, 2, 2), (-DAY_MS, 1, 2, 1), (-DAY_MS, 2, 2, 0), (-DAY_MS, 3, 2, 1),
                                       (2 * DAY_MS, 0, 1, 1)]
    assert user_retention(clicks(spark, [])).count() == 0
