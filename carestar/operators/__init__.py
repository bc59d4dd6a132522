"""Reusable DataFrame operators: numbering, first-per-group, ranks, interval lookups, checks."""
