"""Geodesic distance on the WGS 84 ellipsoid.

Vincenty's inverse formula (Survey Review 23(176), 1975) iterated until the
longitude difference on the auxiliary sphere changes by at most 1e-12 rad.
The iteration runs vectorised over each Arrow batch with numpy: an iterative
solver written as column expressions needs one projection per step, and the
planning cost of that chain outweighs the arithmetic.  Callers apply it only
to pairs whose positions differ (moved nodes), a small share of the rows.
Coincident points give 0; a line along the equator is handled by the
``cos²α = 0`` guard.  The iteration does not settle for nearly antipodal pairs;
those are solved by bisection on the azimuth at the first point instead.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS 84 semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)

CONVERGENCE = 1e-12
MAX_STEPS = 200


def vincenty(x1: np.ndarray, y1: np.ndarray, x2: np.ndarray, y2: np.ndarray) -> np.ndarray:
    """Metres between (x1, y1) and (x2, y2), longitude/latitude in degrees."""
    f = WGS84_F
    turn = x2 - x1
    big_l = np.radians(np.where(np.abs(turn) > 180, turn - np.copysign(360, turn), turn))
    u1 = np.arctan((1 - f) * np.tan(np.radians(y1)))
    u2 = np.arctan((1 - f) * np.tan(np.radians(y2)))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = big_l.copy()
    active = np.ones(lam.shape, dtype=bool)
    ss = np.zeros_like(lam)
    cs = np.ones_like(lam)
    sigma = np.zeros_like(lam)
    csa = np.ones_like(lam)
    c2m = np.zeros_like(lam)
    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(MAX_STEPS):
            if not active.any():
                break
            i = np.flatnonzero(active)
            sl, cl = np.sin(lam[i]), np.cos(lam[i])
            s_ = np.sqrt((cu2[i] * sl) ** 2 + (cu1[i] * su2[i] - su1[i] * cu2[i] * cl) ** 2)
            c_ = su1[i] * su2[i] + cu1[i] * cu2[i] * cl
            g_ = np.arctan2(s_, c_)
            sa = np.where(s_ == 0, 0.0, cu1[i] * cu2[i] * sl / s_)
            ca = 1 - sa * sa
            m_ = np.where(ca == 0, 0.0, c_ - 2 * su1[i] * su2[i] / ca)
            cc = f / 16 * ca * (4 + f * (4 - 3 * ca))
            nxt = big_l[i] + (1 - cc) * f * sa * (g_ + cc * s_ * (m_ + cc * c_ * (-1 + 2 * m_ * m_)))
            ss[i], cs[i], sigma[i], csa[i], c2m[i] = s_, c_, g_, ca, m_
            done = (s_ == 0) | (np.abs(nxt - lam[i]) <= CONVERGENCE)
            lam[i] = nxt
            active[i[done]] = False
        far = np.flatnonzero(active | (np.abs(lam) > np.pi))
        sigma[far], csa[far], c2m[far] = _far_side(u1[far], u2[far], np.abs(big_l[far]))
        ss[far], cs[far] = np.sin(sigma[far]), np.cos(sigma[far])
        u_sq = csa * (WGS84_A**2 - WGS84_B**2) / WGS84_B**2
        big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        delta = big_b * ss * (
            c2m + big_b / 4 * (cs * (-1 + 2 * c2m * c2m) - big_b / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m))
        )
        dist = WGS84_B * big_a * (sigma - delta)
    same = (x1 == x2) & (y1 == y2)
    return np.where(same | (sigma == 0), 0.0, dist)


def _far_side(u1: np.ndarray, u2: np.ndarray, big_l: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``sigma, cos²α, cos 2σm`` of nearly antipodal pairs, by reduced latitudes and longitude difference.

    With the first point the one further from the equator, and south of it, the
    longitude a geodesic reaches at the second point's latitude grows with its
    azimuth, so halving the range of azimuths always finds the one that fits.
    """
    f = WGS84_F
    swap = np.abs(u1) < np.abs(u2)
    first, second = np.where(swap, u2, u1), np.where(swap, u1, u2)
    second = np.where(first > 0, -second, second) + 0.0
    su1, cu1, su2, cu2 = -np.abs(np.sin(first)), np.cos(first), np.sin(second), np.cos(second)
    low, high = np.zeros_like(big_l), np.full_like(big_l, np.pi)
    for _ in range(60):
        azimuth = (low + high) / 2
        sa = cu1 * np.sin(azimuth)
        ahead1 = cu1 * np.cos(azimuth)
        ahead2 = np.sqrt(np.maximum(ahead1**2 + cu2**2 - cu1**2, 0))
        s1, s2 = np.arctan2(su1, ahead1), np.arctan2(su2, ahead2)
        sigma, c2m, ca = s2 - s1, np.cos(s1 + s2), 1 - sa * sa
        lam = np.arctan2(sa * su2, ahead2) - np.arctan2(sa * su1, ahead1)
        cc = f / 16 * ca * (4 + f * (4 - 3 * ca))
        reached = lam - (1 - cc) * f * sa * (sigma + cc * np.sin(sigma) * (c2m + cc * np.cos(sigma) * (2 * c2m * c2m - 1)))
        low, high = np.where(reached < big_l, azimuth, low), np.where(reached < big_l, high, azimuth)
    return sigma, ca, c2m


def _batch_distance(x1: pd.Series, y1: pd.Series, x2: pd.Series, y2: pd.Series) -> pd.Series:
    missing = (x1.isna() | y1.isna() | x2.isna() | y2.isna()).to_numpy()
    out = vincenty(*(s.fillna(0.0).to_numpy(dtype=float) for s in (x1, y1, x2, y2)))
    return pd.Series(out).mask(missing)


@lru_cache(maxsize=1)
def _udf():
    return F.pandas_udf(_batch_distance, "double")


def geodesic_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Metres between two longitude/latitude points; NULL when a coordinate is NULL."""
    return _udf()(x1, y1, x2, y2)


def with_geodesic_distance(df, x1: str, y1: str, x2: str, y2: str, out: str):
    """Adds column ``out`` with the geodesic distance between the two points."""
    return df.withColumn(out, geodesic_distance(F.col(x1), F.col(y1), F.col(x2), F.col(y2)))
