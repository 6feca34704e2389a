"""Small numeric helpers: the chi-square upper tail.

Spark SQL has no chi-square distribution, so the p-value of a test is computed
by an Arrow-batched pandas UDF over the (tiny) table of test statistics.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Ship this module's code with the UDF, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _gamma_q(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x), by series or continued fraction."""
    if x <= 0.0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(10000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(log_front) * h


def chi2_sf(statistic: float, dof: int) -> float:
    """Upper tail P(X >= statistic) of a chi-square distribution with ``dof`` degrees."""
    if statistic is None or dof is None:
        return None
    if dof <= 0:
        return 1.0
    if dof == 1:
        return math.erfc(math.sqrt(max(statistic, 0.0) / 2.0))
    if dof == 2:
        return math.exp(-max(statistic, 0.0) / 2.0)
    return _gamma_q(dof / 2.0, max(statistic, 0.0) / 2.0)


@F.pandas_udf(T.DoubleType())
def _chi2_sf_udf(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([
        None if pd.isna(s) or pd.isna(k) else chi2_sf(float(s), int(k))
        for s, k in zip(statistic, dof)], dtype="float64")


def chi2_upper_tail(statistic: Column, dof: Column) -> Column:
    """p-value column of a chi-square test from its statistic and degrees of freedom."""
    return F.when(dof == 0, F.lit(1.0)).otherwise(_chi2_sf_udf(statistic, dof))
