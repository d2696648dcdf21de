"""Relational databases over JDBC: append facts, read them back in ranges.

Connection settings always come from the caller -- typically session
configuration (``spark.ridelake.jdbc.url``, ``.user``, ``.password``) that an
operator sets per environment -- and never from code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CONF_PREFIX = "spark.ridelake.jdbc."
# Databases serve few connections; more tasks than this share them.
MAX_CONNECTIONS = 8


@dataclass(frozen=True)
class JdbcTarget:
    url: str
    table: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None

    def properties(self) -> dict[str, str]:
        props = {}
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        if self.driver is not None:
            props["driver"] = self.driver
        return props

    @classmethod
    def from_conf(cls, spark: SparkSession, table: str) -> "JdbcTarget":
        """Read url, user, password and driver from the session configuration."""
        url = spark.conf.get(CONF_PREFIX + "url", None)
        if not url:
            raise RuntimeError(f"set {CONF_PREFIX}url to the database to load into")
        return cls(url=url, table=table,
                   user=spark.conf.get(CONF_PREFIX + "user", None),
                   password=spark.conf.get(CONF_PREFIX + "password", None),
                   driver=spark.conf.get(CONF_PREFIX + "driver", None))


def write_jdbc(df: DataFrame, target: JdbcTarget, mode: str = "append",
               num_partitions: int = MAX_CONNECTIONS, batch_size: int = 10_000) -> None:
    """Append (or overwrite) ``df`` into ``target.table``; the table is
    created when absent. Batched inserts over ``num_partitions`` connections at most."""
    writer = df.write.mode(mode).option("batchsize", str(batch_size)).option(
        "numPartitions", str(num_partitions))
    writer.jdbc(target.url, target.table, properties=target.properties())


def read_jdbc(spark: SparkSession, target: JdbcTarget, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None,
              num_partitions: int = 1, query: str | None = None) -> DataFrame:
    """Read a table (or ``query``) in parallel ranges of ``partition_column``.

    Spark splits [lower, upper] into ``num_partitions`` strides; the first
    and last ranges are open-ended, so every row is read exactly once.
    """
    reader = spark.read.format("jdbc").option("url", target.url)
    for key, value in target.properties().items():
        reader = reader.option(key, value)
    if query is not None:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", target.table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def read_jdbc_evenly(spark: SparkSession, target: JdbcTarget, column: str, like: DataFrame,
                     num_partitions: int = MAX_CONNECTIONS) -> DataFrame:
    """Read a table in parallel ranges of a timestamp ``column`` that hold about as many rows each.

    ``like`` has the same rows or a fair sample of them: the ranges end at its
    quantiles. Rows without a time belong to the first range, so every row is read exactly once.
    """
    shares = [i / num_partitions for i in range(1, num_partitions)]
    ends = like.agg(F.percentile_approx(column, shares)).first()[0] or [] if shares else []
    dialect = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(target.url)
    stored = next(c for c in read_jdbc(spark, target).columns if c.lower() == column.lower())
    name = dialect.quoteIdentifier(stored)
    limits = [f"{{ts '{end:%Y-%m-%d %H:%M:%S}'}}" for end in sorted(set(ends))]
    if not limits:
        return read_jdbc(spark, target)
    ranges = [f"{name} < {limits[0]} OR {name} IS NULL",
              *[f"{name} >= {a} AND {name} < {b}" for a, b in zip(limits, limits[1:])], f"{name} >= {limits[-1]}"]
    return spark.read.jdbc(target.url, target.table, predicates=ranges, properties=target.properties())
