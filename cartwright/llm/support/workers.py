"""Run Python functions over Arrow batches on the executors."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

import cartwright
from cartwright.session import apply_job_settings
from cartwright.sources.files import StorageFolder
from cartwright.sources.scratch import get_scratch_root

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
"""Lower than Spark's default, since a batch uses several times more memory as Python objects."""

OUTPUT_BATCH_ROWS = 1024

_ARCHIVE_NAME = "cartwright-workers.zip"
_ARROW_POOL = pa.default_memory_pool()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to the session's Python workers and limit the Arrow batch size."""
    apply_job_settings(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    package_dir = Path(cartwright.__file__).parent
    sc = spark.sparkContext
    # If the package is not a directory, it was loaded from an archive the workers already have.
    if package_dir.is_dir() and not any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        folder = StorageFolder(spark, get_scratch_root(spark))
        folder.create_file(_ARCHIVE_NAME, _zip_package(package_dir))
        sc.addPyFile(f"{folder.qualified_path()}/{_ARCHIVE_NAME}")


def make_batch_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` with one array per input column."""
    prepare_workers(SparkSession.active())

    def apply(*columns: pa.Array) -> pa.Array:
        result = function(*columns)
        _release_unused_memory()
        return result

    return F.arrow_udf(apply, DataType.fromDDL(return_type))


def make_scalar_udf(function: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` once per row, passing nulls as ``None``."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        values = (column.to_pylist() for column in columns)
        return pa.array(list(map(function, *values)), arrow_type)

    return make_batch_udf(apply, return_type)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Pass each partition's batches to ``function``, which yields each output batch's columns."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_unused_memory()

    return rows.mapInArrow(apply, schema)


def flat_map(
    rows: DataFrame,
    function: Callable[..., Iterable[tuple]],
    schema: str,
    read: Callable[[pa.RecordBatch], Iterable[tuple]] | None = None,
) -> DataFrame:
    """Call ``function`` with each row's values and flatten the rows it yields.

    ``read`` optionally overrides how a batch is converted to rows, for batch-level preprocessing.
    """
    read = read or _rows

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        results = (
            result
            for batch in batches
            for row in read(batch)
            for result in function(*row)
        )
        while chunk := list(islice(results, OUTPUT_BATCH_ROWS)):
            yield [list(column) for column in zip(*chunk)]

    return map_batches(rows, apply, schema)


def _release_unused_memory() -> None:
    """Release unused Arrow memory so idle workers do not retain their peak usage between tasks."""
    _ARROW_POOL.release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
