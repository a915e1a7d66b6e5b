"""Hand-built shop datasets and other shared test helpers."""
