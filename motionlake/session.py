"""SparkSession creation, temporary config overrides and DataFrame helpers."""

import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_OVERRIDES_LOCK = threading.Lock()
# Maps (session ID, config key) to the original value, followed by the active overrides in order.
_OVERRIDES: dict[tuple[int, str], dict[object, object]] = {}


def open_session(app_name: str = "motionlake") -> SparkSession:
    """Get or create the CLI session. Master, memory and directories come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit.

    Contexts in different threads may overlap without waiting for each other to exit. For each
    setting, the most recently entered context that is still active takes precedence.
    """
    token = object()
    try:
        with _OVERRIDES_LOCK:
            for key, value in settings.items():
                original = {None: spark.conf.get(key, None)}
                _OVERRIDES.setdefault((id(spark), key), original)[token] = value
                spark.conf.set(key, value)
        yield
    finally:
        with _OVERRIDES_LOCK:
            for key in settings:
                _remove_override(spark, key, token)


def _remove_override(spark: SparkSession, key: str, token: object) -> None:
    values = _OVERRIDES.get((id(spark), key), {})
    if token not in values:
        return
    del values[token]
    if len(values) == 1:
        del _OVERRIDES[id(spark), key]
    if (latest := next(reversed(values.values()))) is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, latest)


def create_inline_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation, which gives the optimizer a known size and runs no tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)
