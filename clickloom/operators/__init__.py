"""Reusable DataFrame operators: ranking, joins with skew handling, salted aggregation,
sequence pairing, partition-aware folds, set operations, sampling and profiling."""
