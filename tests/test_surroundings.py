"""Prevailing codes and sales territories on made-up places, against plain versions."""

import math
import random
from collections import Counter, defaultdict

from zipcontours.operators.surroundings import address_positions, place_in_blocks, rows_in_reach, surrounding_codes
from zipcontours.operators.territories import join_small_areas


def metres(a, b):
    (x, y), (v, w) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((w - y) / 2) ** 2 + math.cos(y) * math.cos(w) * math.sin((v - x) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def plain_surroundings(rows):
    codes = defaultdict(Counter)
    for insee, lon, lat, code in rows:
        if None not in (lon, lat, code):
            codes[insee, lon, lat][code] += 1
    own = {p: min(c, key=lambda k: (-c[k], k)) for p, c in codes.items()}
    out = set()
    for p, code in own.items():
        near = sorted((metres(p[1:], q[1:]), own[q]) for q in own if q != p and q[0] == p[0])
        near = [(d, c) for d, c in near if d <= 2000 and (len(near) < 8 or d <= near[7][0] + 0.001)]
        votes = Counter([code, *(c for _, c in near)])
        best = min(votes, key=lambda c: (-votes[c], c != code, c))
        out.add((*p, code, best, len(near), sum(c == code for _, c in near), best != code))
    return out


def test_surrounding_codes_equal_a_plain_version(spark):
    rng = random.Random(3)
    rows = []
    for insee, lon, lat, spread, n in [("01001", 5.0, 46.0, 0.0004, 150), ("01001", 5.01, 46.0, 0.02, 60),
                                       ("97411", 55.4, -20.9, 0.05, 40), ("99999", 180.0, 10.0, 0.001, 12)]:
        for _ in range(n):
            x = lon + rng.uniform(-spread, spread)
            rows.append((insee, x - 360 if x > 180 else x, lat + rng.uniform(-spread, spread), rng.choice(["01000", "01000", "02000"])))
    rows += [("01002", 6 + 0.001 * x, 45 + 0.001 * y, f"0{1 + (x * y) % 3}000") for x in range(6) for y in range(6)]  # many ties
    rows += [rows[0]] * 3 + [("01003", 1.0, 45.0, "03000"), ("01003", None, 45.0, "03000"), ("01003", 1.0, 45.1, None)]
    table = spark.createDataFrame(rows, "code_insee string, lon double, lat double, code_postal string")
    got = [tuple(r) for r in surrounding_codes(table).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_surroundings(rows)
    assert any(r[-1] for r in got)
    assert surrounding_codes(table.limit(0)).count() == 0


def test_crowded_places_do_not_multiply_the_work(spark):
    """Twelve thousand positions within 30 m, some strays around them, and odd rows: few rows meet, and all count."""
    rng = random.Random(4)
    crowd = [("01001", 5 + rng.uniform(0, 4e-4), 46 + rng.uniform(0, 3e-4), rng.choice(["01000", "02000"])) for _ in range(12_000)]
    strays = [("01001", 5 + rng.uniform(-0.02, 0.02), 46 + rng.uniform(-0.02, 0.02), "03000") for _ in range(40)]
    odd = [(None, 5.0, 46.0, "01000"), (None, 5.0001, 46.0, "02000"), ("01001", float("inf"), 46.0, "01000"), ("01001", 0.0, 0.0, "01000")]
    table = spark.createDataFrame(crowd + strays + odd, "code_insee string, lon double, lat double, code_postal string")
    got = {tuple(r[:3]): tuple(r[3:]) for r in surrounding_codes(table).collect()}
    assert len(got) == len({r[:3] for r in crowd + strays + odd})
    assert all(got[r[:3]] == (r[3], r[3], 0, 0, False) for r in odd)
    for p in rng.sample(crowd, 20) + strays:
        near = sorted((metres(p[1:3], q[1:3]), q[3]) for q in crowd + strays if q != p)
        near = [c for d, c in near if d <= min(2000, near[7][0] + 0.001)]
        assert got[p[:3]][2:4] == (len(near), near.count(p[3]))
    positions = address_positions(table.where("code_insee is not null and lon < 180"))
    assert rows_in_reach(place_in_blocks(positions, 8), 8, 2000.0).count() < 20 * len(got)


def plain_territories(sizes, borders, least):
    part = {c: c for c in sizes}
    while True:
        total, length = Counter(), defaultdict(float)
        for c, t in part.items():
            total[t] += sizes[c]
        for a, b, n in borders:
            if part[a] != part[b]:
                length[part[a], part[b]] += n
                length[part[b], part[a]] += n
        picks = []
        for t in [t for t in total if total[t] < least]:
            near = {b: n for (a, b), n in length.items() if a == t}
            if near:
                picks.append((t, min(b for b, n in near.items() if n >= max(near.values()) - 1e-9)))
        if not picks:
            return {(c, t, sizes[c], total[t]) for c, t in part.items()}
        for a, b in picks:
            old = {part[a], part[b]}
            part = {c: min(old) if t in old else t for c, t in part.items()}


def test_territories_equal_a_plain_version(spark):
    rng = random.Random(5)
    codes = [f"{n:05}" for n in rng.sample(range(1000, 99999), 60)]
    sizes = {c: rng.choice([0, 100, 400, 900, 2500]) for c in codes}
    pairs = {tuple(sorted(rng.sample(codes[:55], 2))) for _ in range(90)}  # the last five have no neighbour
    borders = [(a, b, rng.choice([0.5, 1.0, 1.5])) for a, b in pairs]
    got = join_small_areas(spark.createDataFrame([*sizes.items()], "code_postal string, n_addresses long"),
                           spark.createDataFrame(borders, "code_a string, code_b string, shared_deg double"), 2000)
    assert {tuple(r) for r in got.collect()} == plain_territories(sizes, borders, 2000)
