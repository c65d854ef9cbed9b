"""Access to input files in the landing zone."""

from collections.abc import Collection, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import prepare
from tallyhouse.sources.rate_files import CURRENCY_FILES
from tallyhouse.sources.schemas import INPUT_SCHEMAS
from tallyhouse.storage.folder import Folder

RATE_FILE_SUFFIX = "_rates.json"


class LandingZone:
    """A landing folder that stores each table as ``NAME.parquet``, either a single file or a folder.

    Text inputs may be plain files or be archived in a table with one row per line.
    Tables listed in ``ignored`` are treated as missing.
    """

    def __init__(
        self, spark: SparkSession, location: str, ignored: Collection[str] = ()
    ):
        self.spark = prepare(spark)
        self.folder = Folder(spark, location)
        self._ignored = ignored

    def has(self, name: str) -> bool:
        """Return whether the table exists and is not ignored."""
        return name not in self._ignored and self.folder.exists(f"{name}.parquet")

    def has_export(self, export: str) -> bool:
        """Return whether the export's CSV files or a CSV archive table exist."""
        return self.has("csv_lines") or bool(self.folder.names(_csv_pattern(export)))

    def stamp(self, name: str) -> str:
        """Return a fingerprint that changes when an input is redelivered, as a table or as CSV files."""
        csv_glob = (
            "csv_lines.parquet"
            if self.has("csv_lines")
            else _csv_pattern(name.removeprefix("raw_"))
        )
        return self.folder.stamp(f"{name}.parquet" if self.has(name) else csv_glob)

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            self.folder.path(f"{name}.parquet")
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        # By default a stream skips files over a week older than the newest, which would drop copied backfills.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source treats a plain path as a folder; a glob also matches a single file.
        return reader.parquet(self.folder.path(f"{name}.{{parquet}}"))

    def csv_lines(self, export: str | None = None) -> DataFrame:
        """Read the CSV files as ``file_name`` and ``line``, with each header line set to null.

        A file may also be a folder of Spark part files. If ``export`` is given, other exports' files
        may be skipped, and a missing export raises ``FileNotFoundError``: treating it as empty would
        close every user's snapshot record.
        """
        if export and not self.has_export(export):
            raise FileNotFoundError(f"{self.folder.location} holds no {export} export")
        if self.has("csv_lines"):
            # In an archive, only part files (NAME_*.csv) belong to an export.
            parts = self.table("csv_lines").where("contains(file_name, '_')")
            return parts.selectExpr("file_name", "if(line_no = 1, NULL, line) AS line")
        folder_name = (
            "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
        )
        lines = self._text(_csv_pattern(export) if export else "*.csv").selectExpr(
            f"if(startswith(_metadata.file_name, 'part-'), {folder_name}, _metadata.file_name) AS file_name",
            "value AS line",
            "if(_metadata.file_block_start = 0, _metadata.file_path, '') AS opens",
        )
        return _blank_header_lines(lines)

    def rate_file_lines(self) -> DataFrame:
        """Read JSON lines from ``CURRENCY_rates.json`` files and the rates job's output as a ``line`` column."""
        if self.has("rate_file_lines"):
            return (
                self.table("rate_file_lines")
                .where(F.col("file_name").endswith(RATE_FILE_SUFFIX))
                .select("line")
            )
        return self._text(f"*{RATE_FILE_SUFFIX}", CURRENCY_FILES).selectExpr(
            "value AS line"
        )

    def _text(self, *patterns: str) -> DataFrame:
        paths = [
            self.folder.path(pattern)
            for pattern in patterns
            if self.folder.names(pattern)
        ]
        return self.spark.read.text(paths, recursiveFileLookup=True)


def _csv_pattern(export: str) -> str:
    return f"{export}{{,_*}}.csv"


def _blank_header_lines(lines: DataFrame) -> DataFrame:
    """Null out the first line of each file's first split, identified by the ``opens`` column.

    Spark's CSV reader would skip blank lines, and a SQL ``lag`` would require a shuffle. The mapper
    is nested so that it is serialized by value and executors do not need this library installed.
    """

    def nullify_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_path = pa.array([""])
        for batch in batches:
            paths = batch["opens"].cast(pa.string())
            is_header = pc.and_(
                pc.not_equal(paths, ""),
                pc.not_equal(paths, pa.concat_arrays([prev_path, paths[:-1]])),
            )
            prev_path = paths[-1:]
            yield pa.record_batch(
                {
                    "file_name": batch["file_name"],
                    "line": pc.if_else(is_header, None, batch["line"]),
                }
            )

    return lines.mapInArrow(nullify_headers, "file_name string, line string")
