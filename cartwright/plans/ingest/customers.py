"""Load raw customer batches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.times import resolve_batch_time, parse_date
from cartwright.model.raw import CUSTOMER_INTAKE
from cartwright.model.shop import CUSTOMERS
from cartwright.plans.ingest.admission import (
    deduplicate_and_assign_ids,
    null_unless_loaded,
    is_loaded,
    with_validation_outcome,
    quarantine,
)
from cartwright.sources.changes import PlannedStep, append
from cartwright.sources.warehouse import Shop, Warehouse


def load_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Append the valid ``customer_intake`` rows whose code and e-mail are not already in use.

    Returns each row's outcome, with the new id and the stored values for loaded rows. Rejected
    rows are quarantined. Reloading a batch adds no customers.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    return warehouse.carry_out(plan_customer_load(warehouse, resolve_batch_time(now)))


def plan_customer_load(shop: Shop, now: datetime) -> PlannedStep:
    """Build the report and table changes for ``load_customers``."""
    validated = with_validation_outcome(
        shop.read(CUSTOMER_INTAKE), CUSTOMER_INTAKE.first_violation()
    )
    resolved = deduplicate_and_assign_ids(
        validated, CUSTOMER_INTAKE, CUSTOMERS, shop.read(CUSTOMERS)
    )
    typed = resolved.withColumn("birth_date", parse_date(F.col("birth_date")))
    customers = CUSTOMERS.with_defaults(typed, now)

    report_columns = {
        name: F.col(name)
        for name in ("email", "birth_date", "loyalty_points", "is_active")
    }
    return PlannedStep(
        customers.select(
            "row_id", "outcome", "id", *null_unless_loaded(**report_columns)
        ),
        [
            append(CUSTOMERS, customers.filter(is_loaded())),
            quarantine(CUSTOMER_INTAKE, resolved.filter(~is_loaded())),
        ],
    )
