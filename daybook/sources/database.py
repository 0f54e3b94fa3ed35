"""Read from a relational database over JDBC."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from daybook.session import is_local_master


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. `options` are passed to Spark's JDBC source; set the user and password there."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8


def read_table(
    spark: SparkSession,
    database: Database,
    table: str,
    partition_col: str | None = None,
) -> DataFrame:
    """Read a table, using parallel connections over ranges of the integer column `partition_col` if given."""

    def load(dbtable: str, **options: object) -> DataFrame:
        return spark.read.format("jdbc").load(
            url=database.url, dbtable=dbtable, **options, **database.options
        )

    if partition_col:
        query = f'(SELECT MIN("{partition_col}") AS lowest, MAX("{partition_col}") AS highest FROM {table}) bounds'
        lower, upper = load(query).first()
        if lower != upper:
            partition_options = {
                "lowerBound": lower,
                "upperBound": upper,
                "numPartitions": database.max_connections,
            }
            return load(table, partitionColumn=partition_col, **partition_options)
    return load(table)


def read_query(
    spark: SparkSession, database: Database, sql: str, partition_col: str | None = None
) -> DataFrame:
    """Push a query down to the database and read its result."""
    return read_table(spark, database, f"({sql}) selection", partition_col)


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an empty in-memory Derby database in this process, for local trial runs."""
    if not is_local_master(spark):
        raise RuntimeError(
            "Executors cannot reach an embedded database; pass a connection instead."
        )
    # Prevent Derby from writing a log file to the working directory.
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(f"jdbc:derby:memory:daybook{uuid.uuid4().hex};create=true")
