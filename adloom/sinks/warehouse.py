"""The warehouse sink: a catalog database of Parquet tables under one directory."""

import json
from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from adloom.functions.dates import GRAINS
from adloom.functions.parsing import quote
from adloom.runtime import resolve_hadoop_path, listed, path_exists, new_scratch_path
from adloom.schemas import pick
from adloom.sinks.table import Table
from adloom.vocabulary import validate_choices

GRAIN_CONF = "spark.adloom.grain"


class Warehouse:
    """A database at a given location, created if it does not exist.

    ``grain`` is the time granularity of fact table partitions. A nightly load rewrites about
    nine days, so choose ``week`` or ``day`` once a client's monthly data reaches many gigabytes.
    """

    def __init__(
        self, spark: SparkSession, database: str, location: str, grain: str = "month"
    ):
        validate_choices("grain", [grain], GRAINS)
        self.spark = spark
        self.database = database
        self.grain = grain
        fs, hadoop_path = resolve_hadoop_path(spark, location)
        self.location = fs.makeQualified(hadoop_path).toString()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote(database)} LOCATION :location",
            args={"location": self.location},
        )

    @classmethod
    def scratch(
        cls, spark: SparkSession, label: str, grain: str | None = None
    ) -> "Warehouse":
        """Create a warehouse in shared scratch storage, with ``spark.adloom.grain`` by default."""
        grain = grain or spark.conf.get(GRAIN_CONF, "month")
        location = new_scratch_path(spark, label)
        return cls(spark, location.rsplit("/", 1)[1], location, grain)

    def qualified(self, name: str) -> str:
        """Return the qualified SQL name of a table or view in this warehouse."""
        return f"{quote(self.database)}.{quote(name)}"

    def has_folder(self, name: str) -> bool:
        """Return whether the table's directory exists, regardless of which session created it."""
        return path_exists(self.spark, f"{self.location}/{name}")

    def table(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        widen: bool = False,
    ) -> Table:
        """Get or create a table. If ``widen`` is set, add any missing columns to its schema.

        Files written to its directory by an earlier session are registered again, so the
        warehouse persists across sessions even with an in-memory catalog.
        """
        qualified_name = self.qualified(name)
        path = f"{self.location}/{name}"
        if self.spark.catalog.tableExists(qualified_name):
            self._require_own(qualified_name, path)
        else:
            fs, hadoop_path = resolve_hadoop_path(self.spark, path)
            fs.mkdirs(hadoop_path)
            has_partitions = self._has_partitions(path, ["*" for _ in partition_by])
            if has_partitions and not self._has_partitions(path, partition_by):
                raise ValueError(
                    f"{qualified_name} is not partitioned by {', '.join(partition_by)}"
                )
            self._register(
                name, self._with_gained_columns(name, schema), path, partition_by
            )
            if has_partitions:
                self.spark.catalog.recoverPartitions(qualified_name)
        table = Table(self.spark, qualified_name, path, partition_by, sort_by)
        missing_columns = [
            column for column in schema.names if column not in table.schema.names
        ]
        if not missing_columns:
            return table
        if not widen or set(missing_columns) & set(partition_by):
            raise ValueError(
                f"{qualified_name} has no column {', '.join(missing_columns)}"
            )
        self._gain_columns(name, pick(schema, *missing_columns))
        return Table(self.spark, qualified_name, path, partition_by, sort_by)

    def attach(self, name: str, schema: StructType, path: str) -> None:
        """Register existing Parquet files as an external table, without copying them."""
        fs, hadoop_path = resolve_hadoop_path(self.spark, path)
        self._register(name, schema, fs.makeQualified(hadoop_path).toString(), ())

    def _gain_columns(self, name: str, columns: StructType) -> None:
        """Add columns without rewriting any files. Existing rows read as null in the new columns.

        The schema change is also persisted in the warehouse. Otherwise, a session with an empty
        catalog would open the table without these columns and lose their data on the next rewrite.
        """
        columns = columns.toNullable()
        schema_change_df = self.spark.range(1, numPartitions=1).select(
            lit(columns.json())
        )
        schema_change_df.write.mode("append").text(f"{self.location}/_columns/{name}")
        self.spark.sql(
            f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({columns.toDDL()})"
        )

    def _with_gained_columns(self, name: str, schema: StructType) -> StructType:
        fields = {field.name: field for field in schema}
        schema_log_path = f"{self.location}/_columns/{name}"
        if path_exists(self.spark, schema_log_path):
            for schema_change in listed(self.spark.read.text(schema_log_path)):
                for field in StructType.fromJson(json.loads(schema_change.value)):
                    fields.setdefault(field.name, field)
        return StructType(list(fields.values()))

    def _require_own(self, qualified_name: str, path: str) -> None:
        """Raise unless the table is located at ``path`` and uses dynamic partition overwrite.

        This prevents overwriting an unrelated table of the same name, possibly in its entirety.
        """
        description = self.spark.sql(
            f"DESCRIBE EXTENDED {qualified_name} AS JSON"
        ).first()[0]
        metadata = json.loads(description)
        is_dynamic = "dynamic" in metadata.get("storage_properties", {}).values()
        if not is_dynamic or urlsplit(metadata.get("location", "")) != urlsplit(path):
            raise ValueError(
                f"{qualified_name} exists, but is not a table of the warehouse at {path}"
            )

    def _has_partitions(self, path: str, columns: Sequence[str]) -> bool:
        partition_glob = "".join(f"/{column}=*" for column in columns)
        fs, pattern = resolve_hadoop_path(self.spark, path + partition_glob)
        return bool(columns and fs.globStatus(pattern))

    def _register(
        self, name: str, schema: StructType, path: str, partition_by: Sequence[str]
    ) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({schema.toNullable().toDDL()}) "
            f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause} "
            "LOCATION :path",
            args={"path": path},
        )
