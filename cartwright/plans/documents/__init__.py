"""Queries, validated writes and exports for the JSON columns."""
