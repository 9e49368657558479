"""Spark jobs for the life cycle of tabular binary classifiers.

The library prepares features, trains and scores models, measures drift, aggregates request telemetry
into rates and quantiles, and makes promotion and rollback decisions for a fleet of models.
"""

__version__ = "0.2.0"
