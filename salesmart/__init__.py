"""Sales analytics on Spark for a star schema of order lines and five dimensions.

The library cleans raw landing tables, checks them against declared data-quality
rules, publishes the processed star only when the checks pass, and computes a KPI
scorecard, reports, semantic-model measures and dashboard datasets.  Every job is a
function from DataFrames to DataFrames built from Spark's own expressions, so the
same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
