"""Audits for source data quality issues that affect the exports."""
