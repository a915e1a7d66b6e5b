"""Table definitions: schemas, integrity constraints, defaults and derived columns."""
