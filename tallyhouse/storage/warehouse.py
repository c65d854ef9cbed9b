"""Warehouse layout: one folder per schema, with one subfolder per table or file set."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.session import prepare
from tallyhouse.storage.file_set import FileSet
from tallyhouse.storage.folder import Folder
from tallyhouse.storage.scratch import create_scratch_folder
from tallyhouse.storage.table import Table

# The schemas of the nightly build, in pipeline order.
RAW = "raw"
STAGING = "staging"
SNAPSHOTS = "snapshots"
INTERMEDIATE = "intermediate"
MARTS = "marts"
# Schemas for rejected rows, check results, streaming tables, exports to other systems and fitted models.
QUARANTINE = "quarantine"
AUDIT = "audit"
LIVE = "live"
EXPORTS = "exports"
FITTED = "fitted"


class Warehouse:
    """A warehouse at a location that all executors share.

    If no location is given, an empty warehouse is created in scratch space so jobs leave no permanent output.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = prepare(spark)
        self.folder = (
            create_scratch_folder(spark, "warehouse")
            if location is None
            else Folder(spark, location)
        )

    def table(
        self,
        schema: str,
        name: str,
        partition_by: str | None = None,
        key: Sequence[str] = (),
    ) -> Table:
        """Return a handle to a table, which need not exist yet."""
        return Table(self.folder.subfolder(f"{schema}/{name}"), partition_by, key)

    def files(self, schema: str, name: str) -> FileSet:
        """Return a handle to a file set, which need not exist yet."""
        return FileSet(self.folder.subfolder(f"{schema}/{name}"))

    def exported(self, name: str) -> str:
        """Return an export's current path, falling back to the warehouse location as a plain folder of export files."""
        file_set = self.files(EXPORTS, name)
        return file_set.current() if file_set.exists() else self.folder.location

    def stored_tables(self) -> dict[str, Table]:
        """Return all existing tables, keyed by ``schema.name``."""
        tables = {
            f"{schema}.{name}": self.table(schema, name)
            for schema, name in self._places()
        }
        return {
            name: table
            for name, table in tables.items()
            if not name.startswith((EXPORTS, FITTED)) and table.exists()
        }

    def superseded_folders(self) -> list[str]:
        """List folders left by earlier versions and uncommitted writes. Call only while no job is writing."""
        return [
            folder
            for table_id in self._places()
            for folder in self.table(*table_id).superseded_folders()
        ]

    def _places(self) -> list[tuple[str, str]]:
        return [
            (schema, name)
            for schema in self.folder.names("[a-z]*")
            for name in self.folder.names(f"{schema}/*")
        ]
