"""Redrawn roads against a plain replay over all pairs of lines."""

import math
import random

import pytest

from mapdelta.model import DEFAULT_MOVE_LIMIT, MOVE_LIMITS
from mapdelta.operators.replacements import replaced_roads
from mapdelta.plans import jobs

SCHEMA = "id long, highway string, linestring array<struct<x: double, y: double>>"


def to_segment(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    size = dx * dx + dy * dy
    t = min(max(((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / size, 0), 1) if size else 0
    return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


def gap(old, new):
    east = 111320 * math.cos(math.radians(old[0][1]))
    a, b = ([(x * east, y * 111320) for x, y in line] for line in (old, new))
    return max(min(to_segment(p, *s) for s in zip(other, other[1:], strict=False))
               for own, other in ((a, b), (b, a)) for p in own)


def replay(missing, added):
    out = {}
    for i, highway, line in missing:
        if line is None:
            continue
        gaps = [(gap(line, other), new, cls) for new, cls, other in added if other]
        least = min(gaps, default=(math.inf,))[0]
        out[i] = (highway, None, None, None)
        if least <= MOVE_LIMITS.get(highway, DEFAULT_MOVE_LIMIT):
            new, cls, d = min((new, cls, d) for d, new, cls in gaps if d <= least + 0.001)
            out[i] = (highway, new, cls, pytest.approx(0 if d < 0.001 else d, abs=1e-4))
    return out


def found(rows):
    return {r.id: (r.highway, r.new_id, r.new_highway, r.gap_m) for r in rows.collect()}


@pytest.mark.parametrize("latitude", [0.0, 52.0, -78.0])
def test_replacements_equal_all_pairs(spark, latitude):
    rng = random.Random(int(latitude))
    missing, added = [(1, "primary", None)], [(500, "service", None)]
    for i in range(2, 40):
        x, y = rng.uniform(-0.01, 0.01), latitude + rng.uniform(-0.01, 0.01)
        line = [(x + n * rng.uniform(0, 0.002), y + n * rng.uniform(0, 0.001)) for n in range(rng.choice([2, 3, 5]))]
        missing.append((i, rng.choice(["motorway", "primary", "service"]), line))
        for copy in range(rng.choice([0, 1, 2])):
            shift = rng.choice([0, 0.0002, 0.0004, 0.0006, 0.0008])
            other = [(px + shift, py + rng.choice([0, shift / 4])) for px, py in line][:: rng.choice([1, -1])]
            added.append((1000 - 2 * i - copy, "tertiary", other))
    want = replay(missing, added)
    assert len({v[1] for v in want.values()}) > 5
    assert found(replaced_roads(spark.createDataFrame(missing, SCHEMA), spark.createDataFrame(added, SCHEMA))) == want


def test_replacements_of_whole_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    old, new = ({r.id: r for r in jobs.navigable_roads(spark, folder).filter(f"snapshot = '{s}'").collect()} for s in ("old", "new"))

    def lines(own, other):
        return [(i, r.fc, r.linestring and [tuple(p) for p in r.linestring]) for i, r in own.items() if i not in other]

    assert found(jobs.replaced_roads(spark, folder)) == replay(lines(old, new), lines(new, old))
