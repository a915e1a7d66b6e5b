"""Batch and streaming Spark jobs for an online shop's customer, catalogue, order and log data."""
