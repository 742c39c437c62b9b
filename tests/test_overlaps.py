import random

from spanload.operators.overlaps import DAY, interval_overlaps


def test_overlaps_equal_comparing_all_pairs(spark):
    rnd = random.Random(2)
    rows = [(None, 1, 5), ("a", None, None), ("b", 3, 3)]
    for group, unit in (("a", 1), ("a", DAY // 3), ("c", 1)):
        for _ in range(25):
            start = rnd.randrange(40) * unit
            rows.append((group, start, start + rnd.choice([0, 0, 1, 3, 9]) * unit))
    rows = [(i, *r) for i, r in enumerate(rows)]
    got = interval_overlaps(spark.createDataFrame(rows, "id int, g string, s long, e long"), "g", "s", "e").collect()
    assert len(got) == len(rows)
    for r in got:
        near = [(s, e) for i, g, s, e in rows if i != r.id and None not in (g, s, r.s) and g == r.g and s <= r.e and e >= r.s]
        covered, at = 0, r.s
        for s, e in sorted(near):
            covered += max(0, min(e, r.e) - max(s, at))
            at = max(at, min(e, r.e))
        assert (r.others, r.covered) == (len(near), covered), r
