"""Record model evaluation metrics computed on holdout data."""

import logging
from typing import NamedTuple

from cartwright.model.table import Table, fields
from cartwright.operators.frames import create_single_row_df
from cartwright.sources.changes import merge
from cartwright.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MODEL_METRICS = Table(
    "model_metrics",
    fields(job="string", metric="string", value="double", rows_measured="bigint"),
    key=("job", "metric"),
)


class MetricResult(NamedTuple):
    """A metric value (None if undefined) and the number of rows it was computed over."""

    value: float | None
    rows: int


def report_metric(
    warehouse: Warehouse, job: str, metric: str, result: MetricResult
) -> None:
    """Log a job's latest metric result and upsert it into ``model_metrics``."""
    logger.info("%s: %s is %s over %d rows", job, metric, *result)
    value, row_count = result
    metric_df = create_single_row_df(
        warehouse.spark, job=job, metric=metric, value=value, rows_measured=row_count
    )
    warehouse.publish([merge(MODEL_METRICS, metric_df)])
