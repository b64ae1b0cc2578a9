"""Reusable DataFrame operators: point-in-time joins, de-duplication,
posting legs, merges, and surrogate keys."""
