"""Convert a classifier's margin to a calibrated probability with Platt scaling (Platt, 1999)."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.models.logistic import fit_logistic


def calibrate_probability(df: DataFrame, margin: Column, outcome: Column) -> Column:
    """Fit a logistic regression of `outcome` on the log-odds `margin` and return the probability.

    Spark counts the outcomes in margin bins of width 0.1, and the fit runs on that histogram.
    """
    histogram = df.groupBy(F.round(margin, 1)).agg(F.count("*"), F.count_if(outcome))
    margins, totals, positives = np.array(sorted(histogram.collect())).T
    features = np.column_stack([np.ones_like(margins), margins])
    # Weak regularization towards the raw margin keeps the fit finite under perfect separation.
    identity_prior = np.array([0.0, 1.0])
    intercept, slope = fit_logistic(
        features, positives, totals, identity_prior, ridge=1.0
    ).tolist()
    return 1 / (1 + F.exp(-(intercept + slope * margin)))
