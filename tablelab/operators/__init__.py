"""DataFrame operators: skew-safe joins, aggregates, windows, sampling, statistics, recommenders."""
