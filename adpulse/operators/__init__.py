"""Reusable DataFrame steps of the report and its audits."""
