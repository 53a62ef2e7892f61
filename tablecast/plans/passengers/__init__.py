"""Profiling, cleaning, encoding and splitting of passenger tables."""
