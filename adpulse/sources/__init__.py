"""Readers for broker records, landed files, the campaign table and load requests."""
