"""Reusable query patterns that preserve parallelism under key skew."""
