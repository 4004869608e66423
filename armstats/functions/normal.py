"""Standard normal quantiles in NumPy, and the normal-score UDFs.

Spark has no inverse normal CDF, and reflection into the JVM is marked
non-deterministic, so normal scores are computed by Arrow-batched pandas UDFs
with the rational approximations of algorithm AS 241 (Wichura 1988), which are
exact to about 16 digits.  Tied values share a run of
consecutive ranks, so besides the score of one rank there is the sum of the
scores (and of their squares) over a run of ranks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Coefficients of AS 241, highest power first: numerator and denominator near the
# centre, in the tail, and in the far tail.
CENTRE = (
    [2509.0809287301226727, 33430.575583588128105, 67265.770927008700853, 45921.953931549871457,
     13731.693765509461125, 1971.5909503065514427, 133.14166789178437745, 3.3871328727963666080],
    [5226.4952788528545610, 28729.085735721942674, 39307.895800092710610, 21213.794301586595867,
     5394.1960214247511077, 687.18700749205790830, 42.313330701600911252, 1.0],
)
TAIL = (
    [7.74545014278341407640e-4, 0.0227238449892691845833, 0.241780725177450611770, 1.27045825245236838258,
     3.64784832476320460504, 5.76949722146069140550, 4.63033784615654529590, 1.42343711074968357734],
    [1.05075007164441684324e-9, 5.47593808499534494600e-4, 0.0151986665636164571966, 0.148103976427480074590,
     0.689767334985100004550, 1.67638483018380384940, 2.05319162663775882187, 1.0],
)
FAR_TAIL = (
    [2.01033439929228813265e-7, 2.71155556874348757815e-5, 0.00124266094738807843860, 0.0265321895265761230930,
     0.296560571828504891230, 1.78482653991729133580, 5.46378491116411436990, 6.65790464350110377720],
    [2.04426310338993978564e-15, 1.42151175831644588870e-7, 1.84631831751005468180e-5, 7.86869131145613259100e-4,
     0.0148753612908506148525, 0.136929880922735805310, 0.599832206555887937690, 1.0],
)


def _ratio(coefficients: tuple[list[float], list[float]], r: np.ndarray) -> np.ndarray:
    return np.polyval(coefficients[0], r) / np.polyval(coefficients[1], r)


def ndtri_lower(q: np.ndarray) -> np.ndarray:
    """Phi^-1(q) for 0 < q <= 0.5 (the lower half, where precision is kept)."""
    q = np.asarray(q, dtype=float)
    from_centre = q - 0.5
    z = from_centre * _ratio(CENTRE, 0.180625 - from_centre ** 2)
    tail = q < 0.075
    if tail.any():
        r = np.sqrt(-np.log(q[tail]))
        z[tail] = -np.where(r <= 5, _ratio(TAIL, r - 1.6), _ratio(FAR_TAIL, r - 5))
    return z


def ndtri(p: np.ndarray) -> np.ndarray:
    p = np.asarray(p, dtype=float)
    lower = np.minimum(p, 1.0 - p)
    z = ndtri_lower(np.where((lower > 0) & (lower <= 0.5), lower, 0.5))
    z = np.where(p > 0.5, -z, z)
    return np.where((p > 0) & (p < 1), z, np.nan)


def blom_scores(rank: np.ndarray, n: np.ndarray) -> np.ndarray:
    """m_i = Phi^-1((i - 3/8) / (n + 1/4)), exactly antisymmetric in i <-> n + 1 - i."""
    rank = np.asarray(rank, dtype=float)
    n = np.asarray(n, dtype=float)
    mirror = np.minimum(rank, n + 1.0 - rank)
    z = ndtri_lower((mirror - 0.375) / (n + 0.25))
    z = np.where(rank > n + 1.0 - rank, -z, z)
    return np.where(2.0 * rank == n + 1.0, 0.0, z)


@F.pandas_udf(T.DoubleType())
def normal_scores(rank: pd.Series, n: pd.Series) -> pd.Series:
    """Expected-normal-order-statistic approximations used by Shapiro-Wilk."""
    return pd.Series(blom_scores(rank.to_numpy(dtype=float), n.to_numpy(dtype=float)))


# Ranks expanded at once when summing scores over runs, to bound memory.
RUN_BLOCK = 1 << 22


def blom_run_sums(lo: np.ndarray, hi: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of m_i and of m_i**2 over ranks lo..hi (inclusive) of a group of n, per row."""
    lo = np.asarray(lo, dtype=np.int64)
    hi = np.asarray(hi, dtype=np.int64)
    n = np.asarray(n, dtype=float)
    lengths = hi - lo + 1
    s1 = np.zeros(len(lo))
    s2 = np.zeros(len(lo))
    single = lengths == 1
    if single.any():
        m = blom_scores(lo[single], n[single])
        s1[single] = m
        s2[single] = m * m
    runs = np.flatnonzero(lengths > 1)
    done = np.cumsum(lengths[runs])
    start = 0
    while start < len(runs):
        base = done[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(done, base + RUN_BLOCK, side="right")))
        sel = runs[start:end]
        size = lengths[sel]
        first = np.cumsum(size) - size
        ranks = np.repeat(lo[sel], size) + (np.arange(size.sum()) - np.repeat(first, size))
        m = blom_scores(ranks.astype(float), np.repeat(n[sel], size))
        s1[sel] = np.add.reduceat(m, first)
        s2[sel] = np.add.reduceat(m * m, first)
        start = end
    return s1, s2


@F.pandas_udf(T.StructType([
    T.StructField("s1", T.DoubleType()), T.StructField("s2", T.DoubleType()),
]))
def normal_score_run_sums(lo: pd.Series, hi: pd.Series, n: pd.Series) -> pd.DataFrame:
    """Sum of normal scores and of their squares over each run of ranks."""
    s1, s2 = blom_run_sums(lo.to_numpy(), hi.to_numpy(), n.to_numpy(dtype=float))
    return pd.DataFrame({"s1": s1, "s2": s2})
