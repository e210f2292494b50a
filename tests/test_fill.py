"""Codes spread over a grid of made-up zones, against a plain version of the same rounds."""

import random
from collections import defaultdict

import pytest

from zipcontours.functions.geometry import st_bbox, st_geomfromwkt
from zipcontours.operators.fill import spread_codes

SIDE = 0.01


def grid(rng, n):
    """Unit cells joined to strips of one to three, about half of them without code."""
    cells, zones = {}, {}
    for y in range(n):
        x = 0
        while x < n:
            width = min(rng.randint(1, 3), n - x)
            zone = f"{y:02}{x:02}"
            zones[zone] = ((x, y, width), rng.choice([None, None, None, "01000", "02000", "03000"]))
            cells |= {(x + i, y): zone for i in range(width)}
            x += width
    zones["far"] = ((n + 9, n + 9, 1), None)
    cells[n + 9, n + 9] = "far"
    return cells, zones


def outline(x, y, width):
    points = [*((x + i, y) for i in range(width + 1)), *((x + i, y + 1) for i in range(width, -1, -1)), (x, y)]
    return "POLYGON ((" + ", ".join(f"{a * SIDE!r} {b * SIDE!r}" for a, b in points) + "))"


def plain(cells, zones):
    border = defaultdict(int)
    for (x, y), zone in cells.items():
        for other in (cells.get((x + 1, y)), cells.get((x, y + 1))):
            if other and other != zone:
                border[zone, other] += 1
                border[other, zone] += 1
    codes, out, n = {z: c for z, (_, c) in zones.items() if c}, {}, 0
    while True:
        n += 1
        new = {}
        for zone in zones.keys() - codes.keys():
            sums = defaultdict(int)
            for (a, b), length in border.items():
                if a == zone and b in codes:
                    sums[codes[b]] += length
            if sums:
                length, code = min((-v, k) for k, v in sums.items())
                new[zone] = (code, n, -length)
        if not new:
            return out | {z: (None, None, None) for z in zones.keys() - codes.keys()}
        out |= new
        codes |= {z: c for z, (c, _, _) in new.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_rounds_equal_a_plain_version(spark, seed):
    cells, zones = grid(random.Random(seed), 7)
    rows = [(z, code, outline(*place)) for z, (place, code) in zones.items()]
    table = spark.createDataFrame(rows, "code_iris string, code_postal string, wkt string").withColumn("shape", st_geomfromwkt("wkt"))
    got = {r.code_iris: r for r in spread_codes(table.withColumn("bbox", st_bbox("shape"))).collect()}
    want = plain(cells, zones)
    assert {z: (r.code_postal, r["round"]) for z, r in got.items()} == {z: w[:2] for z, w in want.items()}
    assert all(r.border_deg is None or r.border_deg == pytest.approx(want[z][2] * SIDE) for z, r in got.items())
