"""Register warehouse tables in the Spark catalog as external tables, which don't own their data."""

from __future__ import annotations

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

from shelfline.functions.sql import text_literal
from shelfline.schema import TableSpec


class NamespaceConflictError(ValueError):
    """A namespace with this name is already registered for a different location."""


class Namespace:
    """A Spark catalog schema for the tables under `warehouse_location`, created if missing."""

    def __init__(self, spark: SparkSession, name: str, warehouse_location: str):
        self.name = name
        self._spark = spark
        self._is_new = not spark.catalog.databaseExists(name)
        # The schema gets a new directory that stays empty. Its path identifies the warehouse.
        prefix = f"{warehouse_location}/_namespaces/"
        if self._is_new:
            location = text_literal(prefix + uuid4().hex)
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {location}")
        registered_uri = spark.catalog.getDatabase(name).locationUri
        if not (
            registered_uri.startswith(prefix)
            or unquote(registered_uri).startswith(prefix)
        ):
            raise NamespaceConflictError(
                f"the namespace {name} belongs to {registered_uri}"
            )

    def qualified(self, table_name: str) -> str:
        return f"{self.name}.{table_name}"

    def declared(self, table_name: str) -> TableSpec:
        """Return a table's columns, types and primary key as registered in the catalog."""
        name = self.qualified(table_name)
        properties = dict(self._spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        columns = {
            column: properties.get(f"declared_type.{column}", data_type)
            for column, data_type in self._spark.table(name).dtypes
        }
        return TableSpec(table_name, columns, properties.get("primary_key", "").split())

    def bind_table(self, spec: TableSpec, location: str) -> None:
        """Create or update an external Parquet table with the declared types, defaults and key."""
        name = self.qualified(spec.name)
        if self._kind(name):
            existing = self._spark.table(name).columns
            self._spark.sql(f"ALTER TABLE {name} SET LOCATION {text_literal(location)}")
            if added := [
                f"{c} {dtype}" for c, dtype in spec.columns.items() if c not in existing
            ]:
                self._spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(added)})")
            return
        defaults = {
            column: f" DEFAULT {value}" for column, value in spec.defaults.items()
        }
        columns = [
            f"{c} {data_type}{defaults.get(c, '')}"
            for c, data_type in spec.columns.items()
        ]
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(columns)}) "
            f"USING parquet LOCATION {text_literal(location)} {_format_table_properties(spec)}"
        )

    def bind_view(self, spec: TableSpec, query: str) -> None:
        """Create or replace a view over `query` in a single statement."""
        name = self.qualified(spec.name)
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {name} {_format_table_properties(spec)} AS {query}"
        )

    def unbind(self, table_name: str) -> None:
        name = self.qualified(table_name)
        if object_type := self._kind(name):
            self._spark.sql(f"DROP {object_type} IF EXISTS {name}")

    def forget(self) -> None:
        """Drop the namespace from the catalog if this instance created it."""
        if self._is_new:
            self._spark.sql(f"DROP SCHEMA IF EXISTS {self.name} CASCADE")

    def _kind(self, name: str) -> str | None:
        if not self._spark.catalog.tableExists(name):
            return None
        table_type = self._spark.catalog.getTable(name).tableType
        if table_type == "MANAGED":
            raise ValueError(
                f"{name} is a managed table that the warehouse didn't make"
            )
        return "VIEW" if table_type == "VIEW" else "TABLE"


def _format_table_properties(spec: TableSpec) -> str:
    """Build TBLPROPERTIES for the key and string lengths, which the catalog doesn't persist."""
    types = {
        f"declared_type.{c}": dtype
        for c, dtype in spec.columns.items()
        if spec.max_length(c)
    }
    properties = {"primary_key": " ".join(spec.key), **types}
    pairs = [
        f"{text_literal(name)} = {text_literal(value)}"
        for name, value in properties.items()
    ]
    return f"TBLPROPERTIES ({', '.join(pairs)})"
