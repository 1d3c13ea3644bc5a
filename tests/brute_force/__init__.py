"""Brute-force reference implementations of jobs that SQL cannot express, using the standard library and pandas."""
