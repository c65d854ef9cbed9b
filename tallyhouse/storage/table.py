"""Parquet tables with atomic commits::

    _manifest/00000003.json                       current data folders and writer progress
    data/write=4f2a/transaction_date=2025-01-31/  data files

Only folders in the current manifest are part of the table. Data and progress (a run or batch) are committed
together, so a restarted job does not repeat work. Files are immutable. Concurrent writers are not supported.
"""

from collections.abc import Collection, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.storage.dates import date_of, date_in_predicate
from tallyhouse.storage.folder import Folder
from tallyhouse.storage.manifest import Manifest
from tallyhouse.storage.parquet import rebalance_by_date, write_parquet

Progress = dict[str, Any]

# A rewrite can add a file to each date partition. Once they average this many, the next rewrite compacts them.
MAX_FILES_PER_DATE = 6


class Table:
    """A stored table, optionally partitioned by a non-null date column."""

    def __init__(
        self, folder: Folder, partition_by: str | None = None, key: Sequence[str] = ()
    ):
        self.folder = folder
        self.key = list(key)
        self._partition_by = partition_by
        self._manifest = Manifest(folder)

    @property
    def partition_by(self) -> str | None:
        """The configured date partition column, falling back to the one in the manifest."""
        return self._partition_by or self._state.get("partition_by")

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._state["version"]

    @property
    def progress(self) -> Progress:
        """The progress metadata committed by the jobs that wrote the table."""
        return self._state.get("progress", {})

    def exists(self) -> bool:
        """Return whether a version has been committed."""
        return self.version > 0

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later writes do not affect the returned DataFrame."""
        if not self.exists():
            raise FileNotFoundError(
                f"no table has been stored at {self.folder.location}"
            )
        return self._read(self._state["data"])

    def read_dates(self, dates: Collection[date]) -> DataFrame:
        """Read the given date partitions without listing the files of other partitions."""
        target_dates = set(dates)
        return self._read(
            [
                folder
                for folder in self.data_folders()
                if date_of(folder) in target_dates
            ]
        )

    def replace(
        self, df: DataFrame, progress: Progress | None = None, gathered: bool = False
    ) -> None:
        """Overwrite all rows and progress. Set ``gathered`` if ``df`` is already clustered by date."""
        layout = {"schema": df.schema.jsonValue(), "partition_by": self.partition_by}
        self._manifest.update(
            **layout, data=[self._write(df, gathered)], progress=progress or {}
        )

    def replace_dates(
        self,
        df: DataFrame,
        dates: Collection[date],
        progress: Progress | None = None,
        gathered: bool = False,
    ) -> None:
        """Overwrite the given date partitions with their rows from ``df``, leaving other partitions untouched."""
        folders = self._state["data"]
        if dates:
            retained = [
                folder for folder in self.data_folders() if date_of(folder) not in dates
            ]
            folders = [
                *retained,
                self._write(
                    df.where(date_in_predicate(self.partition_by, dates)), gathered
                ),
            ]
        self._manifest.update(data=folders, progress=self.progress | (progress or {}))

    def rewrite(
        self,
        retained: DataFrame,
        changed: DataFrame,
        dates: Collection[date] | None,
        progress: Progress | None = None,
    ) -> None:
        """Overwrite the given date partitions (the whole table if None) with ``retained`` and ``changed``.

        ``retained`` holds rows as read from this table. They are already clustered by date, so a partition
        rewrite only shuffles ``changed``, unless compaction is due.
        """
        if dates is None:
            self.replace(
                retained.unionByName(changed), self.progress | (progress or {})
            )
        elif self._file_count(retained) < MAX_FILES_PER_DATE * len(dates):
            self.replace_dates(
                retained.unionByName(rebalance_by_date(changed, self.partition_by)),
                dates,
                progress,
                gathered=True,
            )
        else:
            self.replace_dates(retained.unionByName(changed), dates, progress)

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Append rows, creating the table if it does not exist."""
        if self.exists():
            folders = [*self._state["data"], self._write(df)]
            self._manifest.update(
                data=folders, progress=self.progress | (progress or {})
            )
        else:
            self.replace(df, progress)

    def data_folders(self) -> list[str]:
        """List the current data folders relative to the table root. If partitioned, each holds a single date."""
        column, folders = self.partition_by, []
        for folder in self._state["data"]:
            if column is None or f"/{column}=" in folder:
                folders.append(folder)
            else:
                folders += self.folder.entries(folder, f"{column}=*")
        return folders

    def superseded_folders(self) -> list[str]:
        """List folders not referenced by the current version, for a retention job to delete between runs."""
        used = set(self._state.get("data", ()))
        unused = []
        for write_folder in set(self.folder.entries("data", "write=*")) - used:
            partitions = set(self.folder.entries(write_folder, "*=*"))
            unused += partitions - used if partitions & used else [write_folder]
        return sorted(map(self.folder.path, unused))

    @property
    def _state(self) -> dict[str, Any]:
        return self._manifest.current()

    def _read(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._state["schema"])
        columns = [f"`{name}`" for name in schema.names]
        reader = self.folder.spark.read.schema(schema.add("write", "string"))
        df = reader.option("basePath", self.folder.path("data")).parquet(
            *map(self.folder.path, folders)
        )
        return df.selectExpr(columns)

    def _file_count(self, df: DataFrame) -> int:
        """Count the input files of ``df`` that belong to this table."""
        write_folders = {folder.split("/")[1] for folder in self._state["data"]}
        return sum(
            not write_folders.isdisjoint(file.split("/")) for file in df.inputFiles()
        )

    def _write(self, df: DataFrame, gathered: bool = False) -> str:
        folder = self._manifest.fresh_folder()
        write_parquet(df, self.folder.path(folder), self.partition_by, gathered)
        return folder
