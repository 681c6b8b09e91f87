"""Small click streams built by the tests, with ties, boundaries and late rows."""

from clickweave.model import CLICK_SCHEMA

# seq, user_id, kind, elem, ts_ms
GOLDEN = [
    (0, "u1", "login", None, 1000),
    (1, "u1", "button", "AddCredit", 1500),
    (2, "u1", "login", None, 2000),
    (3, "u2", "button", "RequestCard", 2500),
    (4, "u2", "logout", None, 3000),
    (5, "u1", "logout", None, 5999),
    (6, "u1", "logout", None, 6000),
    (7, "u1", "button", "RequestCard", 7000),
    (8, "u2", "button", "AddCredit", 8000),
    (9, "u3", "logout", None, 20000),
    (10, "u3", "login", None, 20000),
    (11, "u3", "logout", None, 20000),
    (12, "u1", "button", "RequestCard", 900000),
]

LATE = [
    (0, "u1", "login", None, 1000),
    (1, "u2", "login", None, 3000),
    (2, "u3", "login", None, 2000),
]


def clicks(spark, rows=GOLDEN):
    return spark.createDataFrame(rows, CLICK_SCHEMA)


def brute_pairs(rows, first, second, per_user=True, within=None):
    """Every (a, b) pair by a direct double loop."""
    out = []
    for a in rows:
        if (a[2], a[3] if first[1] else None) != (first[0], first[1]):
            continue
        for b in rows:
            if (b[2], b[3] if second[1] else None) != (second[0], second[1]):
                continue
            if per_user and a[1] != b[1]:
                continue
            if not (b[4] > a[4] or (b[4] == a[4] and b[0] > a[0])):
                continue
            if within is not None and b[4] - a[4] >= within:
                continue
            out.append((a[0], b[0]))
    return sorted(out)


def brute_next(rows, first, second, per_user=True, within=None):
    out = []
    for a, b in brute_pairs(rows, first, second, per_user):
        out.append((a, b))
    best = {}
    by_seq = {r[0]: r for r in rows}
    for a, b in out:
        key = (by_seq[b][4], b)
        if a not in best or key < best[a][0]:
            best[a] = (key, b)
    res = []
    for a, (key, b) in best.items():
        if within is None or by_seq[b][4] - by_seq[a][4] < within:
            res.append((a, b))
    return sorted(res)
