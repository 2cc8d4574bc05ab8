"""Passenger moves and hangar leases, compared with a replay of the feed one change at a time."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from concourse.plans import reads
from airport_tables import data_dir, duck

FEED = """SELECT DISTINCT seq, change_time, op, row_key, ref_key FROM change_log
          WHERE table_name = '{}' AND seq IS NOT NULL ORDER BY seq"""


def _replay(stored, feed, known):
    """Yields each change with the references its rows had before and have after it."""
    held = defaultdict(list)
    for key, ref in stored:
        held[key].append(ref)
    for seq, time, op, key, ref in feed:
        old = list(held[key])
        valid = op == "delete" or ref is None or ref in known
        if valid and op == "insert" and not old:
            held[key] = [ref]
        elif valid and op == "update":
            held[key] = [ref] * len(old)
        elif op == "delete":
            held[key] = []
        yield seq, time, op, key, ref, valid, old, held[key]


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_passenger_flight_moves(spark, scale):
    path = data_dir(scale)
    con = duck(path)
    departure = dict(con.sql("SELECT primary_flight_num, general_flight_num FROM flight_details").fetchall())
    stored = con.sql("SELECT customer_id_number, primary_flight_num FROM customers").fetchall()
    want = []
    for seq, time, op, key, ref, valid, old, _ in _replay(stored, con.sql(FEED.format("customers")).fetchall(), departure):
        if op == "update":
            left = Counter(departure.get(flight) for flight in old) if valid else {}
            want += [(seq, time, key, d, departure.get(ref), n) for d, n in left.items()] \
                or [(seq, time, key, None, None, 0)]
    assert _sorted(reads.passenger_flight_moves(spark, path).collect()) == _sorted(want)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_hangar_lease_history(spark, scale):
    path = data_dir(scale)
    con = duck(path)
    codes = {code for code, in con.sql("SELECT name_abbr FROM airline").fetchall()}
    stored = con.sql("SELECT hangar_id, airline_name_abbr FROM hangars").fetchall()
    feed = [(seq, time, op, int(key), ref) for seq, time, op, key, ref in con.sql(FEED.format("hangars")).fetchall()]
    running = {key: (key, ref, None, None) for key, ref in stored if ref is not None}
    want = []
    for seq, time, _, key, _, _, old, new in _replay(stored, feed, codes):
        if old != new:
            if key in running:
                want.append((*running.pop(key), seq, time))
            if new and new[0] is not None:
                running[key] = key, new[0], seq, time
    want += [(*lease, None, None) for lease in running.values()]
    assert _sorted(reads.hangar_lease_history(spark, path).collect()) == _sorted(want)


def test_odd_rows_have_a_history(spark):
    """Repeated and missing keys neither fail nor lose an update."""
    path = data_dir("odd")
    updates = duck(path).sql("SELECT COUNT(DISTINCT seq) FROM change_log WHERE table_name = 'customers' AND op = 'update'")
    moves = reads.passenger_flight_moves(spark, path)
    assert moves.select("seq").where("seq IS NOT NULL").distinct().count() == updates.fetchall()[0][0]
    assert reads.hangar_lease_history(spark, path).where("airline_name_abbr IS NULL").count() == 0
