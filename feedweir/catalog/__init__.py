"""Checks, scripts and audits over system catalog snapshots from multiple databases."""
