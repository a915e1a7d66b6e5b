"""Steps shared by all batch loads: validation, deduplication, id assignment and quarantine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.model.table import Table
from cartwright.operators.frames import union_with_missing_columns
from cartwright.operators.keys import deduplicate_unique_keys, with_new_ids
from cartwright.sources.changes import TableChange, merge
from cartwright.sources.scratch import materialize


def with_validation_outcome(
    batch: DataFrame, broken_rule: Column, has_parents: Column | None = None
) -> DataFrame:
    """Add ``broken_rule`` and an ``outcome`` of ``invalid``, ``orphan`` or null (still pending)."""
    outcome = F.when(F.col("broken_rule").isNotNull(), "invalid")
    if has_parents is not None:
        outcome = outcome.when(~has_parents, "orphan")
    return batch.withColumn("broken_rule", broken_rule).withColumn("outcome", outcome)


def deduplicate_and_assign_ids(
    validated: DataFrame, intake: Table, target: Table, existing: DataFrame
) -> DataFrame:
    """Resolve pending outcomes to ``duplicate`` or ``loaded``, and assign loaded rows an ``id``."""
    (row_key,) = intake.key
    validated = materialize(validated)
    valid_rows = validated.filter(F.col("outcome").isNull())
    if not target.unique_columns:
        loaded = with_new_ids(valid_rows, [row_key], existing).withColumn(
            "outcome", F.lit("loaded")
        )
        return union_with_missing_columns(
            loaded, validated.filter(F.col("outcome").isNotNull())
        )

    deduplicated = deduplicate_unique_keys(
        valid_rows, row_key, target.unique_columns, existing
    )
    new_ids = with_new_ids(deduplicated, [row_key], existing)
    dedup_outcome = F.when(F.col("id").isNull(), "duplicate").otherwise("loaded")
    return validated.join(new_ids, row_key, "left").withColumn(
        "outcome", F.coalesce("outcome", dedup_outcome)
    )


def is_loaded() -> Column:
    """Return a predicate that is true for rows to be written to the target table."""
    return F.col("outcome") == "loaded"


def null_unless_loaded(**columns: Column) -> list[Column]:
    """Return report columns that are null for rows that were not loaded."""
    return [F.when(is_loaded(), column).alias(name) for name, column in columns.items()]


def get_quarantine_table(intake: Table) -> Table:
    """Return the quarantine table for the rejected rows of a raw input."""
    return intake.quarantine("outcome", "broken_rule")


def quarantine(intake: Table, rejected: DataFrame) -> TableChange:
    """Upsert rejected rows into the quarantine table, so a redelivered row is stored only once."""
    return merge(get_quarantine_table(intake), rejected)
