"""Straightforward Python versions of operators that have no SQL statement,
used as the expected answers in tests."""

from __future__ import annotations

import re

_INT = re.compile(r"^[+-]?[0-9]+\Z")


def _is_int(v):
    return v is not None and _INT.match(v.strip(" ")) is not None


def _bump(v, null_as_zero):
    if _is_int(v):
        return str(int(v.strip(" ")) + 1)
    if null_as_zero and (v is None or v.strip(" ") == ""):
        return "1"
    return v


def replay(base_rows, events):
    """Applies events [(event_id, event_ts, op, name, value)] in (event_ts, event_id)
    order, each event_id once, to rows [name, value, description]."""
    rows = [list(r) for r in base_rows]
    seen = set()
    for eid, ts, op, name, value in sorted(events, key=lambda e: (e[1], e[0])):
        if eid in seen or name is None:
            continue
        seen.add(eid)
        key = name.upper()
        hits = [r for r in rows if r[0] is not None and r[0].upper() == key]
        if op == "RESET":
            rows = [r for r in rows if not (r[0] is not None and r[0].upper() == key)]
        elif op == "SET":
            if hits:
                for r in hits:
                    r[1] = value
            else:
                rows.append([key, value, None])
        elif op in ("DONE", "ERROR"):
            if hits:
                for r in hits:
                    r[1] = _bump(r[1], op == "ERROR")
            else:
                rows.append([key, "1", None])
    return [tuple(r) for r in rows]


def bucket(cum, total, n):
    if total == 0:
        return 0
    num = (100 * cum - 1) * n
    q = abs(num) // (100 * total)
    return max(-q if num < 0 else q, 0)


def plan(pairs, n):
    """[(part_num, lo, hi, weight)] for (key, weight) pairs; NULL keys left out."""
    units = {}
    for k, w in pairs:
        if k is not None:
            units[k] = units.get(k, 0) + (w or 0)
    total = sum(units.values())
    groups = {}
    cum = 0
    for k in sorted(units):
        cum += units[k]
        g = bucket(cum, total, n)
        lo, hi, w = groups.get(g, (k, k, 0))
        groups[g] = (min(lo, k), max(hi, k), w + units[k])
    return [(i, *groups[g]) for i, g in enumerate(sorted(groups), start=1)]
