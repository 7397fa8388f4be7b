"""Empirical Bayes shrinkage of group rates, with the prior strength estimated from the data."""

from pyspark.sql import Column, DataFrame

from anaquel.functions.scalars import total

# Bounds on the prior strength, in documents. The upper bound applies when group rates are similar,
# and still lets the observed rate dominate in a group with thousands of documents.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1_000.0


def overall_rate(groups: DataFrame, events: Column, trials: Column) -> float:
    """Return the pooled rate, smoothed by half an event to avoid 0 and 1; 0.5 with no trials."""
    return groups.agg((total(events) + 0.5) / (total(trials) + 1)).first()[0]


def estimate_prior_strength(
    groups: DataFrame, events: Column, trials: Column, prior_mean: Column
) -> float:
    """Estimate alpha + beta for a beta prior with mean ``prior_mean``, by the method of moments.

    Under a beta-binomial model, the variance of a group's event count is the binomial variance
    times 1 + (trials - 1) / (alpha + beta + 1). Large groups get nearly equal weights, so no single
    group dominates the estimate. Single-trial groups show no dispersion and get zero weight.
    """
    variance = prior_mean * (1 - prior_mean)
    excess_var = (events / trials - prior_mean) ** 2 - variance / trials
    weight = 1 - 1 / trials
    between_var, scale = groups.agg(
        total(weight * excess_var), total(variance * weight**2)
    ).first()
    if between_var <= 0:
        return MAX_STRENGTH
    return min(max(scale / between_var - 1, MIN_STRENGTH), MAX_STRENGTH)


def shrunk_rate(
    events: Column, trials: Column, prior_mean: Column, strength: float
) -> Column:
    """Return the posterior mean rate; smaller groups shrink further towards ``prior_mean``."""
    return (events + strength * prior_mean) / (trials + strength)
