"""Reading input tables and writing result tables.

All readers take the folder holding the tables as an argument and apply the
declared schemas of :mod:`aspectra.sources.schemas`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aspectra.sources import schemas


def utc_timestamp(col: Column | str, spark: SparkSession) -> Column:
    """Turn a UTC wall-clock ``timestamp_ntz`` into a ``timestamp`` instant.

    The conversion does not depend on the session time zone: the wall clock is
    first moved from UTC into the session zone, then cast.
    """
    tz = spark.conf.get("spark.sql.session.timeZone")
    col = F.col(col) if isinstance(col, str) else col
    if tz in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00"):
        return col.cast("timestamp")
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), col).cast("timestamp")


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(col) / 86400).cast("int"))


def _with_instants(df: DataFrame, spark: SparkSession) -> DataFrame:
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampNTZType):
            cols.append(utc_timestamp(field.name, spark).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema; timestamps become instants."""
    schema = schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    return _with_instants(df, spark)


def ensure_database(spark: SparkSession, database: str, drop_first: bool = False) -> None:
    """Create a database if it is missing; dropping it first is opt-in.

    A persistent metastore keeps the database and its managed tables between
    sessions.  An in-memory catalog forgets them while their files stay in the
    warehouse, and a managed table cannot be created over existing files; so a
    database the catalog does not know yet gets a fresh folder of its own
    under the warehouse.
    """
    if drop_first:
        spark.sql(f"DROP DATABASE IF EXISTS `{database}` CASCADE")
    if spark.catalog.databaseExists(database):
        return
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    location = f"{warehouse}/{database}.db/{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def save_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
               bucket_by: tuple[int, list[str]] | None = None) -> DataFrame:
    """Overwrite a managed Parquet table and return a reader of it.

    Reading the table back cuts the lineage: later steps start from the files,
    not from the plan that produced them.  Optional partition and bucket
    columns let later joins and filters skip files or shuffles.
    """
    writer = df.write.format("parquet").mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        n, cols = bucket_by
        writer = writer.bucketBy(n, *cols).sortBy(*cols)
    writer.saveAsTable(name)
    spark = df.sparkSession
    spark.catalog.refreshTable(name)
    return spark.table(name)


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """The tables of a database, as ``SHOW TABLES`` lists them."""
    return spark.sql(f"SHOW TABLES IN `{database}`")


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy row-local work at least one partition per core.

    A large input already has many partitions and is returned unchanged; a
    small one (a few row groups) is spread round-robin so that tokenizing and
    lookups do not run on a handful of tasks while the other cores idle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
