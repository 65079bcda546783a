"""DataFrame operators: profiling, cleaning, statistics, rankings and models."""
