"""Audit reports on source data and sync results. Audits never modify the target table."""
