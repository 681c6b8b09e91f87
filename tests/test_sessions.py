"""User sessions against fixed cases, with time blocks of several widths."""

import pytest

from clickweave.operators.sessions import credit_funnel, user_sessions
from fixtures import clicks

# seq, user_id, kind, elem, ts_ms: events made up for the test
ROWS = [
    (0, "u1", "button", "AddCredit", 10),       # before any login
    (1, "u1", "login", None, 100),
    (2, "u1", "button", "RequestCard", 200),    # card before credit: no intent
    (3, "u1", "button", "AddCredit", 300),
    (4, "u1", "login", None, 400),              # cuts the session off
    (5, "u1", "button", "AddCredit", 500),
    (6, "u1", "button", "RequestCard", 500),
    (7, "u1", "logout", None, 90_000_000),      # on the next day
    (8, "u1", "button", "AddCredit", 90_000_001),
    (9, "u1", "logout", None, 90_000_002),      # no login before it
    (10, "u2", "login", None, 86_400_000),
]


@pytest.mark.parametrize("block_ms,rows", [(1, 10 ** 6), (150, 10 ** 6), (600_000, 10 ** 6), (600_000, 2)])
def test_sessions(spark, block_ms, rows):
    got = user_sessions(clicks(spark, ROWS), block_ms, rows).orderBy("login_seq").collect()
    assert [tuple(r) for r in got] == [
        (1, "u1", 100, 300, 200, "login", 1, 1, False),
        (4, "u1", 400, 90_000_000, 89_999_600, "logout", 1, 1, True),
        (10, "u2", 86_400_000, 86_400_000, 0, "open", 0, 0, False),
    ]


def test_funnel_counts_sessions_on_the_day_of_their_login(spark):
    got = credit_funnel(user_sessions(clicks(spark, ROWS))).orderBy("day_ms").collect()
    assert [tuple(r) for r in got] == [(0, 2, 1, 2, 1), (86_400_000, 1, 1, 0, 0)]
