"""Column functions: geodesic distance, LIKE patterns, map de-duplication."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mapdelta.functions.geodesic import vincenty, with_geodesic_distance
from mapdelta.functions.geometry import segment_distance
from mapdelta.functions.rows import distinct_rows
from mapdelta.functions.tags import like


@pytest.mark.parametrize("a,b,metres", [
    ((0.0, 0.0), (1.0, 0.0), 111319.491),
    ((0.0, 0.0), (0.0, 1.0), 110574.389),
    ((179.9999, 0.0), (-179.9999, 0.0), 22.264),
    ((10.0, 45.0), (10.0, 45.0), 0.0),
])
def test_geodesic_check_values(spark, a, b, metres):
    df = spark.createDataFrame([(*a, *b)], "x1 double, y1 double, x2 double, y2 double")
    got = with_geodesic_distance(df, "x1", "y1", "x2", "y2", "d").first()["d"]
    assert got == pytest.approx(metres, abs=1e-3)


def test_geodesic_against_mid_latitude_formula(spark):
    # For short moves the ellipsoid's radii of curvature give the distance to micrometres.
    a, f = 6378137.0, 1 / 298.257223563
    e2 = f * (2 - f)
    rng = random.Random(7)
    rows = []
    for _ in range(50):
        x, y = rng.uniform(-179, 179), rng.uniform(-80, 80)
        rows.append((x, y, x + rng.uniform(-0.001, 0.001), y + rng.uniform(-0.001, 0.001)))
    df = spark.createDataFrame(rows, "x1 double, y1 double, x2 double, y2 double")
    got = [r["d"] for r in with_geodesic_distance(df, "x1", "y1", "x2", "y2", "d").collect()]
    for (x1, y1, x2, y2), d in zip(rows, got):
        phi = math.radians((y1 + y2) / 2)
        w = math.sqrt(1 - e2 * math.sin(phi) ** 2)
        m, n = a * (1 - e2) / w ** 3, a / w
        approx = math.hypot(m * math.radians(y2 - y1), n * math.cos(phi) * math.radians(x2 - x1))
        assert d == pytest.approx(approx, abs=1e-4)


@pytest.mark.parametrize("value,pattern,expected", [
    ("City", "Ci%", True),
    ("City", "C_ty", True),
    ("City", "city", False),
    ("Ci%", "Ci\\%", True),
    ("Cix", "Ci\\%", False),
    ("ab", "a\\b", True),           # a needless escape makes b literal
    ("x\\", "x\\", True),            # a trailing backslash is literal
    ("a\\b", "a\\\\b", True),       # an escaped backslash
    ("a.c", "a_c", True),
    (None, "x", None),
    ("x", None, None),
])
def test_like_with_column_patterns(spark, value, pattern, expected):
    df = spark.createDataFrame([(value, pattern)], "v string, p string")
    assert df.select(like(F.col("v"), F.col("p"))).first()[0] == expected


def test_maps_in_other_entry_order_are_identical_rows(spark):
    df = spark.createDataFrame(
        [(1, {"a": "1", "b": None}), (1, {"b": None, "a": "1"}), (1, {"a": "1"}), (2, {})],
        "id long, tags map<string,string>",
    )
    assert distinct_rows(df).count() == 3


def _brute_segment_distance(a, b, c, d):
    def point_seg(p, s, e):
        dx, dy = e[0] - s[0], e[1] - s[1]
        l2 = dx * dx + dy * dy
        t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((p[0] - s[0]) * dx + (p[1] - s[1]) * dy) / l2))
        return math.hypot(p[0] - s[0] - t * dx, p[1] - s[1] - t * dy)
    # dense sampling of both segments bounds the true least distance from above
    best = min(point_seg(p, c, d) for p in (a, b))
    best = min(best, min(point_seg(p, a, b) for p in (c, d)))
    for i in range(201):
        t = i / 200
        p = (a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1]))
        best = min(best, point_seg(p, c, d))
    return best


def test_segment_distance_against_sampling(spark):
    rng = random.Random(11)
    rows = [tuple(rng.uniform(0, 1) for _ in range(8)) for _ in range(200)]
    rows.append((0, 0, 1, 1, 0, 1, 1, 0))          # an X crossing with far end points
    rows.append((0, 0, 0, 0, 1, 1, 1, 1))          # two zero-length segments
    rows.append((0, 0, 2, 0, 1, 0, 3, 0))          # collinear overlap
    rows.append((0.1, 0.3, 0.7, 0.9, 0.3, 0.5, 0.3, 2.0))  # an end point on the other segment
    df = spark.createDataFrame([tuple(float(v) for v in r) for r in rows],
                               "ax double, ay double, bx double, by double, cx double, cy double, dx double, dy double")
    cols = [F.col(c) for c in df.columns]
    got = [r[0] for r in df.select(segment_distance(*cols)).collect()]
    assert got[-1] == 0.0 and got[-2] == 0.0 and got[-4] == 0.0
    for r, d in zip(rows, got):
        brute = _brute_segment_distance(r[0:2], r[2:4], r[4:6], r[6:8])
        assert d <= brute + 1e-12
        assert d >= brute - 0.01  # sampling step bound


def _like_reference(value: str, pattern: str) -> bool:
    """Backslash-escaped LIKE by hand: % any run, _ one character, \\x literal x."""
    import re

    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            out.append(re.escape(pattern[i + 1]) if i + 1 < len(pattern) else re.escape("\\"))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.fullmatch("".join(out), value, re.DOTALL) is not None


def test_like_against_hand_written_matcher(spark):
    rng = random.Random(17)
    alphabet = "ab%_\\"
    pairs = [("".join(rng.choice("ab%_\\") for _ in range(rng.randint(0, 5))),
              "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 5)))) for _ in range(400)]
    df = spark.createDataFrame(pairs, "v string, p string")
    got = [r[0] for r in df.select(like(F.col("v"), F.col("p"))).collect()]
    for (v, p), g in zip(pairs, got):
        assert g == _like_reference(v, p), (v, p)


def test_nearly_antipodal_distances_are_the_shortest_way_over_a_midpoint():
    for x, y1, y2 in ((179.7, 0.0, 0.5), (179.9, -30.0, 30.1), (180.0, 0.0, 0.0), (179.5, 10.0, -10.2), (-179.8, 0.2, 0.0)):
        middle = np.linspace(-90, 90, 200_001)
        n = np.ones_like(middle)
        over = vincenty(0 * n, y1 * n, x / 2 * n, middle) + vincenty(x / 2 * n, middle, x * n, y2 * n)
        got = vincenty(*(np.array([v]) for v in (0.0, y1, x, y2)))[0]
        assert abs(got - over.min()) < 0.05, (x, y1, y2)
