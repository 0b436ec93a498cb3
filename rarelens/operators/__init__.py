"""DataFrame operators: profiling, rebalancing, fitting, scoring, ranking and explaining."""
