"""Batch jobs that run operators and maintain their output tables. Each run is one atomic commit."""
