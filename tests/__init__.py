"""Test suite for cartwright."""
