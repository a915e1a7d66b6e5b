"""Export and CSV readers, table publishing, and scratch space on shared storage."""
