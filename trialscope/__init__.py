"""trialscope: product analytics for free-trial event logs on Apache Spark.

The package cleans raw trial event exports, builds per-organization
features, tracks activation goals, reports engagement and conversion KPIs,
and ranks the behaviours associated with conversion (lift, Fisher exact
tests with false-discovery correction, bootstrap intervals, segments,
logistic regression and random forests).  Every operator is a lazy
``DataFrame -> DataFrame`` function; jobs in :mod:`trialscope.plans` and
:mod:`trialscope.streaming` compose them.
"""

__all__ = ["config"]
