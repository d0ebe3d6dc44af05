"""Reading the houses' operational databases and the hand-kept reference files.

Each house keeps its own database, so the same extract runs once per house.
``read_tenants`` builds one scan per house, tags its rows with the house id
and stacks them; Spark runs all the scans (and each scan's partitions) as
tasks of one job, so houses are read in parallel by the executors rather
than one after another by a client.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10_000, with_clause: str | None = None) -> DataFrame:
    """One database table or query as a DataFrame.

    A query (text starting with SELECT) is wrapped as a derived table so the
    database applies its filters. Databases do not accept ``WITH`` inside one,
    so a query's common tables go into ``with_clause`` (``WITH t AS (...)``). With a numeric ``partition_column`` and
    bounds the read is split into ``num_partitions`` range scans.
    """
    source = table_or_query.strip()
    if source.lower().startswith("with "):
        raise ValueError("pass the WITH part of a query as with_clause")
    if source.lower().startswith("select"):
        source = f"({source}) extract_source"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source).option("fetchsize", fetch_size)
    if with_clause:
        reader = reader.option("prepareQuery", with_clause)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 1)
        )
    return reader.load()


def read_tenants(spark: SparkSession, tenants: Mapping[int, Mapping], table_or_query: str,
                 reader: Callable[..., DataFrame] = read_jdbc) -> DataFrame:
    """The same extract from every house, tagged with ``house_id`` and stacked.

    ``tenants`` maps a house id to the keyword arguments of ``reader`` for
    that house (for JDBC: ``url`` and ``properties``, optionally partitioning).
    """
    frames = [
        reader(spark, table_or_query=table_or_query, **dict(options)).withColumn("house_id", F.lit(house).cast("bigint"))
        for house, options in sorted(tenants.items())
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_reference_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """A hand-kept reference table (houses, FX rates, fee terms) with a header row."""
    return spark.read.schema(schema).option("header", "true").option("mode", "FAILFAST").csv(path)
