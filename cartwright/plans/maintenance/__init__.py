"""Set-based updates, cascading deletes, key changes, table layout and the daily close."""
