"""Product catalogue browsing, pagination and search."""
