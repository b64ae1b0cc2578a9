"""The jobs: loads, marts, report exchange, category counts, checks and reports."""
