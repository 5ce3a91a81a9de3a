"""Table operators: quality checks, profiling, relational helpers, clustering and metrics."""
