"""JDBC sink for the relational database that BI tools query."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from adloom.runtime import is_local_mode, map_concurrently, new_scratch_path, staging

log = logging.getLogger(__name__)

URL_CONF = "spark.adloom.jdbc.url"
_MAX_LOAD_ATTEMPTS = 3
# Some databases cannot group by or index unbounded text columns.
_KEY_TYPES = {"client_id": "VARCHAR(1024)", "_key": "VARCHAR(32)"}
# SQLSTATE codes that Derby and PostgreSQL return when the database does not exist.
_MISSING_DATABASE_SQLSTATES = ("XJ004", "3D000")


class RowCountMismatchError(RuntimeError):
    """Raised when a loaded table's row count differs from the source row count."""


@dataclass(frozen=True)
class Database:
    """A JDBC destination. ``options`` are Spark's JDBC options, such as credentials."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False, compare=False)
    connections_per_table: int = 8
    batch_size: int = 10_000

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured in ``spark.adloom.jdbc.url``.

        If unset, a local session falls back to an embedded database visible only to its process.
        """
        if url := spark.conf.get(URL_CONF, None):
            return cls(url)
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {URL_CONF} to a database that all executors can reach"
            )
        db_path = urlsplit(new_scratch_path(spark, "database")).path
        return cls(f"jdbc:derby:{db_path};create=true", connections_per_table=2)

    def replace_tables(
        self, spark: SparkSession, tables: Mapping[str, DataFrame]
    ) -> None:
        """Recreate each table and load its rows."""
        map_concurrently(spark, lambda name: self._replace(name, tables[name]), tables)

    def execute(self, spark: SparkSession, statements: Iterable[str]) -> None:
        """Execute ``statements`` in a single transaction."""
        with self._connected(spark) as connection:
            jdbc_statement = connection.createStatement()
            for statement in statements:
                jdbc_statement.executeUpdate(statement)
            connection.commit()

    def catalog(
        self, spark: SparkSession, schema_pattern: str | None = None
    ) -> dict[str, dict[str, str]]:
        """Return ``{schema: {name: "table" | "view"}}``, or ``{}`` if the database is missing."""
        schemas = defaultdict(dict)
        try:
            with self._connected(spark) as connection:
                metadata = connection.getMetaData()
                pattern = (
                    schema_pattern.upper()
                    if schema_pattern and metadata.storesUpperCaseIdentifiers()
                    else schema_pattern
                )
                table_rows = metadata.getTables(None, pattern, "%", None)
                while table_rows.next():
                    schema, name, table_type = (
                        str(table_rows.getString(n)).lower() for n in (2, 3, 4)
                    )
                    if table_type in ("table", "view"):
                        schemas[schema][name] = table_type
                schema_rows = metadata.getSchemas(None, pattern)
                while schema_rows.next():
                    schemas.setdefault(schema_rows.getString(1).lower(), {})
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() not in _MISSING_DATABASE_SQLSTATES:
                raise
        return dict(schemas)

    def query(
        self, spark: SparkSession, sql: str, hash_column: str | None = None
    ) -> DataFrame:
        """Run a query in the database and return its result. Quote column names, as ``"spend"``.

        If ``hash_column`` names a result column of 64-bit hashes, the read is range-partitioned
        on it across several tasks.
        """
        source = {"query": sql}
        if hash_column:
            bounds = {"lowerBound": 1 - 2**62, "upperBound": 2**62 - 1}
            source = {
                "dbtable": f"({sql}) result",
                "partitionColumn": hash_column,
                **bounds,
            }
        read_options = {
            "numPartitions": self.connections_per_table,
            "fetchsize": self.batch_size,
        }
        return spark.read.load(
            format="jdbc", url=self.url, **read_options | source | self.options
        )

    def rounded(self, value: str, scale: int) -> str:
        """Return SQL that rounds a decimal ``value`` to ``scale`` places, half away from zero."""
        if self.url.startswith("jdbc:derby:"):
            # Derby has no ROUND function, and its casts truncate.
            return f"CAST({value} + SIGN({value}) * 0.{'0' * scale}5 AS DECIMAL(31, {scale}))"
        return f"ROUND({value}, {scale})"

    def control_totals(
        self, spark: SparkSession, table_name: str, amount_column: str
    ) -> DataFrame:
        """Return the row count, sum of ``amount_column`` and maximum ``ad_id`` for each client.

        The aggregation is pushed down, so only one row per client is transferred. The query also
        groups by length because some databases ignore trailing spaces when comparing strings.
        """
        return self.query(
            spark,
            f"""SELECT "client_id", CAST(COUNT(*) AS BIGINT) AS "row_count",
                       SUM(CAST("{amount_column}" AS DECIMAL(31, 6))) AS "value_sum",
                       MAX("ad_id") AS "max_ad_id"
                FROM {table_name} GROUP BY "client_id", LENGTH("client_id")""",
        )

    @contextmanager
    def _connected(self, spark: SparkSession) -> Iterator:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()

    def _replace(self, table_name: str, df: DataFrame) -> None:
        """Overwrite a table and verify its row count, reloading on a mismatch.

        A task that is retried after committing inserts duplicates. The data is staged once using
        the whole cluster, so the connection limit only restricts the parallelism of the inserts.
        """
        with staging(df, "export") as staged_df:
            expected_count = staged_df.count()
            for _ in range(_MAX_LOAD_ATTEMPTS):
                self._load(table_name, staged_df)
                count_sql = f'SELECT COUNT(*) AS "n" FROM {table_name}'
                if (
                    actual_count := self.query(df.sparkSession, count_sql).first().n
                ) == expected_count:
                    return
                log.warning(
                    "%s holds %d rows instead of %d",
                    table_name,
                    actual_count,
                    expected_count,
                )
        raise RowCountMismatchError(
            f"{table_name} holds {actual_count} rows instead of {expected_count}"
        )

    def _load(self, table_name: str, df: DataFrame) -> None:
        write_options = {
            "numPartitions": str(self.connections_per_table),
            "batchsize": str(self.batch_size),
        }
        if column_types := [
            f"{key} {sql_type}"
            for key, sql_type in _KEY_TYPES.items()
            if key in df.columns
        ]:
            write_options["createTableColumnTypes"] = ", ".join(column_types)
        df.write.jdbc(
            self.url, table_name, "overwrite", {**write_options, **self.options}
        )
