"""Spark-native analysis of multi-arm (A/B/n) promotion experiments.

The library cleans raw observation feeds, summarises each arm, checks the
assumptions behind a one-way ANOVA (Shapiro-Wilk, Brown-Forsythe Levene),
tests for differences (ANOVA, Tukey HSD), ranks arms, measures lift and turns
the evidence into a recommendation and a plain-text report.  Every operator
is a lazy function from DataFrame to DataFrame; nothing is collected to the
driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's code inside the UDFs it defines, so Python workers run
# them without the package being installed on every executor.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
