"""Slot-by-slot batch replay in plain Python, used to check the Spark replay.

It applies the batch rules literally: for each slot in time order, open a
row for each new key (look-back of two days from any existing row), then
close every open row of the keys named by the slot's close messages.
"""

from __future__ import annotations

import datetime as dt


def replay(keys, closes, initial=()):
    """keys: (session_date, process_hour, load_id, merchant, terminal, batch_no).
    closes: (session_date, process_hour, merchant, terminal, batch_no).
    Returns a list of [session_date, close_date, merchant, terminal, batch_no, state].
    """
    rows = [list(r) for r in initial]
    slots = sorted({(k[0], k[1]) for k in keys} | {(c[0], c[1]) for c in closes})
    keys_by_slot, closes_by_slot = {}, {}
    for k in keys:
        keys_by_slot.setdefault((k[0], k[1]), set()).add(k[2:])
    for c in closes:
        closes_by_slot.setdefault((c[0], c[1]), set()).add(c[2:])
    for slot in slots:
        day = slot[0]
        inserted_full = set()
        for load_id, m, t, b in sorted(keys_by_slot.get(slot, ()), key=repr):
            key = (m, t, b)
            if None in key:
                rows.append([day, None, m, t, b, "0"])
                continue
            if key in inserted_full:
                continue
            recent = any(
                r[2:5] == [m, t, b] and r[0] >= day - dt.timedelta(days=2) for r in rows
            )
            if not recent:
                rows.append([day, None, m, t, b, "0"])
                inserted_full.add(key)
        for m, t, b in closes_by_slot.get(slot, ()):
            if None in (m, t, b):
                continue  # a NULL part never equals anything
            for r in rows:
                if r[2:5] == [m, t, b] and r[5] == "0" and r[1] is None:
                    r[1] = day
                    r[5] = "1"
    return rows
