"""Pipeline stage checkpoints, used to resume an interrupted run::

    toxicity-4f2a/   stage output, as Parquet
    toxicity.json    manifest with the folder, schema and row count; written last to mark the stage complete

Nothing is overwritten or deleted. An interrupted stage is rewritten to a new folder.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.storage.folder import Folder
from tallyhouse.storage.scratch import create_scratch_folder

log = logging.getLogger(__name__)


class StageOutputs:
    """A shared folder holding the output of each completed stage of a run."""

    def __init__(self, folder: Folder):
        self._folder = folder

    @classmethod
    def temporary(cls, spark: SparkSession) -> StageOutputs:
        """Store outputs in scratch space. They survive executor loss but last only as long as the application."""
        return cls(create_scratch_folder(spark, "stages"))

    @classmethod
    def lasting(
        cls, spark: SparkSession, location: str, run_config: Mapping[str, object]
    ) -> StageOutputs:
        """Store outputs durably. A later run reuses them only if its ``run_config`` (inputs and settings) matches."""
        digest = hashlib.sha256(
            json.dumps(run_config, sort_keys=True).encode()
        ).hexdigest()
        return cls(Folder(spark, location).subfolder(f"run-{digest[:16]}"))

    def once(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the stage's checkpoint, computing and writing it first if the stage has not completed."""
        folder = self._folder
        manifest_name = f"{stage}.json"
        if not folder.exists(manifest_name):
            df = compute()
            data_dir = folder.fresh_name(f"{stage}-")
            df.write.parquet(folder.path(data_dir))
            row_count = self._read(data_dir, df.schema).count()
            folder.publish_json(
                manifest_name,
                {"files": data_dir, "schema": df.schema.jsonValue(), "rows": row_count},
            )
        manifest = folder.read_json(manifest_name)
        log.info(
            "%s has kept %d rows in %s",
            stage,
            manifest["rows"],
            folder.path(manifest["files"]),
        )
        return self._read(manifest["files"], StructType.fromJson(manifest["schema"]))

    def _read(self, data_dir: str, schema: StructType) -> DataFrame:
        return self._folder.spark.read.schema(schema).parquet(
            self._folder.path(data_dir)
        )
