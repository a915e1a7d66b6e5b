"""Data quality audits and table statistics."""
