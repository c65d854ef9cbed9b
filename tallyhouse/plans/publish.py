"""Publish warehouse tables to SQL users under stable names such as ``marts.fct_transactions``.

The names are stored in the warehouse itself, so no metastore is required. Given the warehouse location,
``attach`` registers them in any session as views over the table snapshots that are current at that time.
"""

from collections import defaultdict

from pyspark.sql import SparkSession

from tallyhouse.models.catalog import MODELS
from tallyhouse.models.dataset import Dataset
from tallyhouse.plans.build import load_raw
from tallyhouse.sources.schemas import RAW_TABLES
from tallyhouse.storage.dates import date_of, date_in_predicate
from tallyhouse.storage.manifest import Manifest
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import RAW, Warehouse

_CATALOG_DIR = "_catalog"


def publish(data: Dataset) -> list[str]:
    """Register every raw table and model in the catalog and return their qualified names.

    Raw inputs missing from the warehouse are loaded first, and later builds keep them up to date.
    Nothing is registered if any model is missing or stale.
    """
    if missing_or_stale := [
        name for name in MODELS if not data.table(name).exists() or data.is_stale(name)
    ]:
        raise FileNotFoundError(
            f"{data.warehouse.folder.location} has no current {', '.join(missing_or_stale)}"
        )
    for name in RAW_TABLES:
        if not data.table(name).exists():
            load_raw(data, name)
    table_names = [f"{RAW}.{export}" for export in RAW_TABLES.values()] + [
        f"{model.layer}.{model.name}" for model in MODELS.values()
    ]
    catalog = Manifest(data.warehouse.folder.subfolder(_CATALOG_DIR))
    if catalog.current().get("names") != table_names:
        catalog.update(names=table_names)
    return table_names


def attach(spark: SparkSession, location: str, schema_prefix: str = "") -> list[str]:
    """Register a warehouse's published tables as views in the session and return the view names.

    Each view stays pinned to its snapshot, even during the next build, until the warehouse is reattached.
    """
    warehouse = Warehouse(spark, location)
    catalog_folder = warehouse.folder.subfolder(_CATALOG_DIR)
    table_names = Manifest(catalog_folder).current().get("names")
    if not table_names:
        raise FileNotFoundError(f"{location} has not been published")
    for layer, name in (name.split(".") for name in table_names):
        # Give the schema its own empty location so that dropping it cannot delete table data.
        schema = _quote_identifier(schema_prefix + layer)
        schema_location = (
            catalog_folder.path(layer).replace("\\", "\\\\").replace("'", "\\'")
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION '{schema_location}'"
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {schema}.{name} AS {_build_select_statement(warehouse.table(layer, name))}"
        )
    return [schema_prefix + name for name in table_names]


def _build_select_statement(table: Table) -> str:
    """Build a UNION ALL of one SELECT per write the table references, filtered to its active date partitions."""
    schema = table.read().schema
    columns = ", ".join(map(_quote_identifier, schema.fieldNames()))
    sources = [
        f"parquet.{_quote_identifier(table.folder.path(folder))}"
        for folder in table.data_folders()
    ]
    if table.partition_by:
        dates_by_path = defaultdict(list)
        for folder in table.data_folders():
            dates_by_path[table.folder.path(folder.rpartition("/")[0])].append(
                date_of(folder)
            )
        sources = [
            f"parquet.{_quote_identifier(path)} WHERE {date_in_predicate(table.partition_by, dates_by_path[path])}"
            for path in dates_by_path
        ]
    selects = [f"SELECT {columns} FROM {source}" for source in sources]
    typed_nulls = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
        for field in schema
    )
    return " UNION ALL ".join(selects) or f"SELECT {typed_nulls} WHERE false"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
