"""Access to catalog tables and views through locations such as ``table:meters.daily``.

If a table's column names differ from the library's, append ``library_name=table_column`` mappings:
``table:meters.daily(source_id=source, measured_at=date)``.
"""

import re
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from meterfold.errors import MeterfoldError, SchemaMismatch
from meterfold.functions.instants import epoch_micros
from meterfold.schemas import conform_to_schema
from meterfold.sources.keyed_table import TableLayout
from meterfold.sources.paths import StoragePath, generate_unique_name
from meterfold.sources.scratch import materialize

_TABLE_PREFIX = "table:"
_LOCATION_PATTERN = re.compile(rf"{_TABLE_PREFIX}(?P<name>[^(]+)(\((?P<columns>.*)\))?")
_FILE_FORMATS = ("parquet", "orc")
# Views and tables in these formats have no primary key and cannot be rewritten losslessly.
_UNKEYED_FORMATS = ("", "avro", "csv", "hive", "json", "text")
_VERSIONS_SUFFIX = ".versions"


def is_catalog_location(location: str) -> bool:
    """Return whether a location refers to a catalog table or view rather than a file path."""
    return location.startswith(_TABLE_PREFIX)


def build_table_location(
    name: str, column_mapping: Mapping[str, str] | None = None
) -> str:
    """Build a table location; ``column_mapping`` maps library column names to the table's."""
    return f"{_TABLE_PREFIX}{name}({', '.join(map('='.join, (column_mapping or {}).items()))})"


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet path, or a catalog table with its columns mapped to the library's names."""
    if not is_catalog_location(location):
        return spark.read.parquet(location)
    name, column_mapping = _parse_location(location)
    table = spark.table(name)
    if missing := [
        physical
        for physical in column_mapping.values()
        if physical not in table.columns
    ]:
        raise SchemaMismatch(f"{name} lacks the mapped columns {', '.join(missing)}")
    logical_names = {physical: logical for logical, physical in column_mapping.items()}
    return table.toDF(
        *(logical_names.get(physical, physical) for physical in table.columns)
    )


def insert_into(df: DataFrame, location: str) -> None:
    """Insert rows into an existing catalog table, matching columns by name.

    Duplicate key handling depends on the data store; stores with primary keys perform an upsert.
    """
    columns = read_table(df.sparkSession, location).columns
    df.select(*map(_quote_identifier, columns)).write.insertInto(
        _parse_location(location)[0]
    )


class CatalogTable:
    """An existing catalog table used as an upsert target. The constructor validates its schema.

    Connector-backed stores receive a plain insert and upsert on their primary key. File-based
    tables do not support row-level updates, and an interrupted overwrite would lose data. Their
    merged contents are instead written to a new version folder alongside the old one, and the
    catalog location is then updated. For partitioned tables, only the affected partitions are
    rewritten, and their locations are updated one at a time. Old files are never deleted.
    """

    def __init__(self, spark: SparkSession, location: str, layout: TableLayout) -> None:
        self.layout = layout
        self._spark = spark
        self._location = location
        self._name = _parse_location(location)[0]
        self.read()
        provider = self._detail("Provider").lower()
        if provider in _UNKEYED_FORMATS:
            raise MeterfoldError(
                f"{self._name} is no Parquet, ORC or keyed table to upsert into"
            )
        self._holds_files = provider in _FILE_FORMATS
        columns = spark.catalog.listColumns(self._name)
        self._partitions = [column.name for column in columns if column.isPartition]
        physical_key = {
            _parse_location(location)[1].get(name, name) for name in layout.key
        }
        is_bucketed = any(column.isBucket for column in columns)
        if self._holds_files and (
            is_bucketed or not physical_key.issuperset(self._partitions)
        ):
            raise MeterfoldError(
                f"{self._name} must be unbucketed and partitioned only by its key"
            )

    def read(self) -> DataFrame:
        """Read the current rows using the library's column names and types."""
        return conform_to_schema(
            read_table(self._spark, self._location), self.layout.schema, self._name
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert new rows and update existing rows with matching keys."""
        existing_df = read_table(self._spark, self._location)
        columns = self.layout.schema.names
        typed_df = df.select(
            *(
                _to_stored_type(name, existing_df.schema[name].dataType)
                for name in columns
            )
        )
        if self._holds_files:
            self._rewrite(existing_df, materialize(typed_df))
        else:
            aligned_df = typed_df.unionByName(
                existing_df.limit(0), allowMissingColumns=True
            )
            insert_into(aligned_df, self._location)

    def _rewrite(self, existing_df: DataFrame, changes: DataFrame) -> None:
        key = list(self.layout.key)
        physical_names = self._spark.table(self._name).columns
        if partition_cols := [
            existing_df.columns[physical_names.index(col)] for col in self._partitions
        ]:
            partition_values = changes.select(
                *map(F.collect_set, partition_cols)
            ).first()
            for name, values in zip(partition_cols, partition_values, strict=True):
                existing_df = existing_df.filter(F.col(name).isin(values))
        if extra_cols := [
            _quote_identifier(name)
            for name in existing_df.columns
            if name not in changes.columns
        ]:
            changes = changes.join(existing_df.select(*key, *extra_cols), key, "left")
        merged_df = existing_df.join(
            changes.select(*key), key, "left_anti"
        ).unionByName(changes)

        table_path = StoragePath(self._spark, self._detail("Location"))
        versions_path = table_path.parent
        if not versions_path.name.endswith(_VERSIONS_SUFFIX):
            versions_path /= f"{table_path.name}{_VERSIONS_SUFFIX}"
        target_path = versions_path / generate_unique_name()
        output_df = merged_df.select(*map(_quote_identifier, existing_df.columns)).toDF(
            *physical_names
        )
        output_df.write.save(
            str(target_path), self._detail("Provider"), partitionBy=self._partitions
        )
        self._point_at(target_path, [])
        self._spark.catalog.refreshTable(self._name)

    def _detail(self, name: str) -> str:
        metadata_rows = self._spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._name}"
        ).collect()
        return {row.col_name: row.data_type for row in metadata_rows}.get(name, "")

    def _point_at(self, folder: StoragePath, values: list[str]) -> None:
        """Set the table's location to ``folder``, or each partition's location to its subfolder."""
        if len(values) < len(self._partitions):
            for child in folder.children():
                self._point_at(child, [*values, unquote(child.name.partition("=")[2])])
            return
        pairs = (
            f"{_quote_identifier(col)} = {_quote_literal(value)}"
            for col, value in zip(self._partitions, values)
        )
        partition_spec = f"PARTITION ({', '.join(pairs)})" if values else ""
        quoted_path = _quote_literal(str(folder))
        alter_sql = f"ALTER TABLE {self._name}"
        if partition_spec:
            self._spark.sql(
                f"{alter_sql} ADD IF NOT EXISTS {partition_spec} LOCATION {quoted_path}"
            )
        self._spark.sql(f"{alter_sql} {partition_spec} SET LOCATION {quoted_path}")


def _parse_location(location: str) -> tuple[str, dict[str, str]]:
    match = _LOCATION_PATTERN.fullmatch(location)
    pairs = [
        pair.split("=")
        for pair in (match and match["columns"] or "").split(",")
        if pair
    ]
    if match is None or any(len(pair) != 2 for pair in pairs):
        raise MeterfoldError(
            f"{location} is not of the form table:name(column=own_name, ...)"
        )
    return match["name"].strip(), {
        logical.strip(): physical.strip() for logical, physical in pairs
    }


def _to_stored_type(name: str, target_type: DataType) -> Column:
    """Convert a column to the table's type, avoiding timestamp casts in the session time zone."""
    if target_type == TimestampType():
        return F.timestamp_micros(epoch_micros(name)).alias(name)
    return F.col(name).cast(target_type)


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _quote_literal(value: str) -> str:
    return "'" + re.sub(r"[\\']", r"\\\g<0>", value) + "'"
