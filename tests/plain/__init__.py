"""Brute-force, pure-Python reference implementations of the jobs, independent of library code."""
