"""Models trained on trip data.

Spark aggregates the full training set in one or two scans. The models are fitted to those aggregates, so they do not
depend on row order or partitioning, and scoring is a projection with small lookups.
"""
