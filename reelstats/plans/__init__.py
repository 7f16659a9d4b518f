"""Query plans: the jobs composed from operators and functions."""
