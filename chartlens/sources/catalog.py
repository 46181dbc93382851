"""Register warehouse folders as external tables in the Spark catalog and keep their metadata up to date."""

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from chartlens.core.storage import Location
from chartlens.errors import InvalidInputError

_COMMENT = "chartlens warehouse at "
_SCHEMAS = "_SCHEMAS.json"
_TABLE_SCHEMA = "chart_warehouse"
_PARTITION = "snapshot_date="


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def configure_catalog_refresh(
    spark: SparkSession, table_schema: str = _TABLE_SCHEMA
) -> None:
    """Configure a read-only session to see data loaded by other sessions.

    Spark caches each table's file listing for the lifetime of the session, so queries fail once a load replaces a file.
    This invalidates the cached listings and disables the partition file cache. Fact tables and all views then pick up
    later loads automatically. Call it again after a load overwrites the dimension tables, which are unpartitioned.
    """
    spark.conf.set("spark.sql.hive.filesourcePartitionFileCacheSize", "0")
    for table in spark.sql(
        f"SHOW TABLES IN {_quote_identifier(table_schema)}"
    ).collect():
        if not table.isTemporary:
            spark.catalog.refreshTable(_quote_identifier(table_schema, table.tableName))


@dataclass(frozen=True)
class Catalog:
    """A warehouse folder and the catalog schemas that hold its tables and views.

    The tables are external: registering or dropping one never modifies its files.
    """

    folder: Location
    table_schema: str = _TABLE_SCHEMA
    view_schema: str = "chart_reporting"

    @classmethod
    def of(
        cls,
        folder: Location,
        table_schema: str | None = None,
        view_schema: str | None = None,
    ) -> "Catalog":
        """Build a catalog with the given schemas, falling back to the last published schemas and then the defaults."""
        schemas_file = folder / _SCHEMAS
        fallback = (
            cls(folder, *json.loads(schemas_file.read_text()))
            if schemas_file.exists()
            else cls(folder)
        )
        return cls(
            folder,
            table_schema or fallback.table_schema,
            view_schema or fallback.view_schema,
        )

    def table(self, name: str) -> str:
        """Return the schema-qualified name of a table."""
        return _quote_identifier(self.table_schema, name)

    def view(self, name: str) -> str:
        """Return the schema-qualified name of a view."""
        return _quote_identifier(self.view_schema, name)

    def create_schemas(self) -> None:
        """Create both schemas if they do not exist, and save their names in the warehouse for later loads."""
        for schema in (self.table_schema, self.view_schema):
            location = _quote_literal((self.folder / "_schemas" / schema).qualified())
            self.folder.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} LOCATION {location}"
            )
        (self.folder / _SCHEMAS).write_text(
            json.dumps([self.table_schema, self.view_schema])
        )

    def register(self, name: str, schema: StructType) -> None:
        """Register the named folder as an external table. Only tables registered by a warehouse can be replaced."""
        spark, table = self.folder.spark, self.table(name)
        comment = self._comment_on(name)
        if comment is not None and not comment.startswith(_COMMENT):
            raise InvalidInputError(
                f"{table} exists and is no warehouse table; choose another schema"
            )
        columns = [
            f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
            for field in schema
        ]
        is_current = comment == self._own_comment() and sorted(columns) == sorted(
            f"{_quote_identifier(column)} {spark_type}"
            for column, spark_type in spark.table(table).dtypes
        )
        if not is_current:
            partition_clause = (
                "PARTITIONED BY (snapshot_date)" if name.startswith("fact_") else ""
            )
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            spark.sql(
                f"CREATE TABLE {table} ({', '.join(columns)}) USING parquet {partition_clause} "
                f"LOCATION {_quote_literal((self.folder / name).qualified())} COMMENT {_quote_literal(self._own_comment())}"
            )
        if name.startswith("fact_"):
            self._add_new_dates(name)
        spark.catalog.refreshTable(table)

    def refresh(self, tables: Iterable[tuple[str, StructType]]) -> None:
        """Refresh table metadata after a write, skipping tables that are not registered to this warehouse."""
        for name, schema in tables:
            if self._comment_on(name) == self._own_comment():
                self.register(name, schema)

    def create_view(self, name: str, query: str) -> None:
        """Create or replace a permanent view, plus a temporary view with the same unqualified name."""
        self.folder.spark.sql(f"CREATE OR REPLACE VIEW {self.view(name)} AS {query}")
        self.folder.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {_quote_identifier(name)} AS {query}"
        )

    def _add_new_dates(self, name: str) -> None:
        """Add missing date partitions to the catalog, comparing folder names without listing their contents."""
        spark, table = self.folder.spark, self.table(name)
        existing_partitions = {
            row.partition for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
        }
        new_partitions = [
            part
            for part in (self.folder / name).names()
            if part.startswith(_PARTITION) and part not in existing_partitions
        ]
        if new_partitions:
            partition_specs = " ".join(
                f"PARTITION ({_PARTITION}{_quote_literal(part.removeprefix(_PARTITION))})"
                for part in new_partitions
            )
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_specs}")

    def _own_comment(self) -> str:
        return _COMMENT + self.folder.uri()

    def _comment_on(self, name: str) -> str | None:
        catalog = self.folder.spark.catalog
        return (
            (catalog.getTable(self.table(name)).description or "")
            if catalog.tableExists(self.table(name))
            else None
        )
