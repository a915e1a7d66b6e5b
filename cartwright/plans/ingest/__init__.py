"""Load exports and raw batches into the typed shop tables."""
