"""DataFrame patterns for handling data skew in joins, windows and aggregations."""
