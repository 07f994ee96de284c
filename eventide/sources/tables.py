"""Reading the landed tables as batch or streaming DataFrames.

A folder holds one Parquet table per name (``<dir>/<name>.parquet``). Batch
reads select only the declared columns so the scan's ``ReadSchema`` stays
narrow; streams use the declared schema because a file stream cannot infer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.schemas import RAW_RECORDS, TABLE_SCHEMAS, check_columns
from eventide.streaming.state import is_directory


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` and check its declared columns."""
    df = spark.read.parquet(table_path(base_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        check_columns(df, schema, name)
        df = df.select(*[f.name for f in schema.fields])
    return df


def read_table_stream(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` as a file stream.

    ``base_dir`` may hold one file ``<name>.parquet`` or a folder of that name
    holding many files (for example slices landed over time).
    """
    schema = TABLE_SCHEMAS[name]
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base_dir, name)
    if is_directory(spark, path):
        return reader.load(path)
    # A single landed file: a one-file glob keeps the source from listing the folder.
    return reader.load(f"{path[:-1]}[{path[-1]}]")


def read_records_stream(
    spark: SparkSession,
    topic: str,
    starting: str = "earliest",
    fmt: str = "kafka",
    options: dict[str, str] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Raw records (``key, value, topic, partition, offset, timestamp``) as a stream.

    ``fmt="kafka"`` subscribes to ``topic`` on the brokers in ``options``
    (``kafka.bootstrap.servers`` and friends), starting from the ``earliest``
    record (page views, published leaderboards) or the ``latest`` (live
    ticks). ``fmt="parquet"`` reads landed record files from ``folder`` in the
    same layout, every file from the start.
    """
    if fmt == "kafka":
        reader = (
            spark.readStream.format("kafka").option("subscribe", topic).option("startingOffsets", starting)
        )
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return reader.load().select(*[f.name for f in RAW_RECORDS.fields])
    if folder is None:
        raise ValueError("a folder is needed to stream landed record files")
    return spark.readStream.schema(RAW_RECORDS).format(fmt).load(folder)
