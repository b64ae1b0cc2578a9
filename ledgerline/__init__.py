"""Bank ledger analytics on Spark.

Loads delivered ledger extracts into validated detail tables, builds the
daily account turnover mart and the Form 101 trial balance with exact
decimal arithmetic and point-in-time currency conversion, exchanges the
report as CSV, and offers table merges, data preparation and data-quality
checks. Every job is a DataFrame plan; I/O happens only at the edges.
"""

__all__ = ["session", "specs", "warehouse"]
