"""Resolve models by name for jobs and reports, whether they are materialized or computed on demand."""

from __future__ import annotations

import logging
from copy import copy
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.catalog import MODELS, SNAPSHOT, RunParameters
from tallyhouse.models.fact import (
    build_fact_partitioned_by_date,
    build_fact_from_staging,
    with_candidate_usd_values,
)
from tallyhouse.models.snapshot import update_snapshot
from tallyhouse.privacy.pseudonyms import MASKINGS, PseudonymRegistry
from tallyhouse.sources.csv_exports import read_accepted_rows
from tallyhouse.sources.inputs import LandingZone
from tallyhouse.sources.schemas import RAW_TABLES, USER_SNAPSHOTS_SCHEMA
from tallyhouse.storage.table import Progress, Table
from tallyhouse.storage.warehouse import RAW, Warehouse

log = logging.getLogger(__name__)


class Dataset:
    """Access input tables and models by name, e.g. ``dataset["fct_transactions"]``.

    A model is read from the warehouse if it is materialized and not stale. Otherwise, it is computed
    from its inputs in a single query plan. The warehouse defaults to ``folder``, which can therefore
    be either a landing folder or a built warehouse. Users erased from the warehouse are pseudonymized
    when the inputs are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        warehouse: Warehouse | None = None,
        parameters: RunParameters | None = None,
    ):
        self.spark = spark
        self.inputs = LandingZone(spark, folder)
        self.warehouse = warehouse or Warehouse(spark, folder)
        self.parameters = parameters or RunParameters()
        self.pseudonyms = PseudonymRegistry(self.warehouse)
        self._tables = {
            name: model.table(self.warehouse) for name, model in MODELS.items()
        }
        self._tables |= {
            name: self.warehouse.table(RAW, export)
            for name, export in RAW_TABLES.items()
        }

    @classmethod
    def for_job(
        cls, spark: SparkSession, folder: str, warehouse: str | None, **parameters: Any
    ) -> Dataset:
        """Create a dataset that reads ``folder`` and writes to ``warehouse``, or to a scratch warehouse if unset.

        Unless overridden, ``usdt`` and ``rate_mode`` default to the values used to build the warehouse's rates.
        """
        target = Warehouse(spark, warehouse)
        rates_metadata = MODELS["int_usdt_rates"].table(target).progress
        defaults = {
            name: rates_metadata[name]
            for name in ("usdt", "rate_mode")
            if name in rates_metadata
        }
        return cls(spark, folder, target, RunParameters(**defaults | parameters))

    def without(self, *tables: str) -> Dataset:
        """Return a copy of the dataset that treats the given landing zone tables as missing."""
        dataset = copy(self)
        dataset.inputs = LandingZone(self.spark, self.inputs.folder.location, tables)
        return dataset

    def __getitem__(self, name: str) -> DataFrame:
        return self._resolve(name, {})

    def has_raw(self, name: str) -> bool:
        """Return whether a raw input is available as a table, as CSV files or in the warehouse."""
        return (
            self.inputs.has(name)
            or self.inputs.has_export(RAW_TABLES[name])
            or self.table(name).exists()
        )

    def delivery(self, name: str) -> str:
        """Return a fingerprint that changes whenever a raw input is redelivered or reloaded."""
        return (
            f"load {self._edition(name)}"
            if self._is_loaded(name)
            else self.inputs.stamp(name)
        )

    def table(self, name: str) -> Table:
        """Return the warehouse table for a model or raw input, whether or not it has been written."""
        return self._tables[name]

    def origin(self, name: str) -> Progress:
        """Return the lineage metadata to record on write: the run parameters and current source data versions."""
        return self.parameters.as_json() | {"made_from": self._source_editions(name)}

    def is_current(self, name: str) -> bool:
        """Return whether the table was written with this run's parameters from the current inputs."""
        return self.origin(name).items() <= self.table(name).progress.items()

    def is_stale(self, name: str) -> bool:
        """Return whether the table is materialized and an upstream dependency has been written since."""
        sources = self.table(name).progress.get("made_from", {})
        return any(
            self._edition(source) != version or self.is_stale(source)
            for source, version in sources.items()
        )

    def build(self, name: str) -> Table:
        """Materialize a model from its current inputs. The snapshot is merged; all other tables are overwritten."""
        table = self.table(name)
        if name == SNAPSHOT.name:
            # Each run is snapshotted only once, so it must not use users staged by an earlier run.
            users = (
                self["stg_users"]
                if self.is_current("stg_users")
                else self._derive("stg_users", {})
            )
            update_snapshot(
                table, users, self.parameters.run_time, inherited=self._derive(name, {})
            )
        elif name == "fct_transactions":
            fact = build_fact_partitioned_by_date(
                self._valued_for_fact(), self["int_user_kyc_history"]
            )
            table.replace(fact, self.origin(name), gathered=True)
        else:
            table.replace(self._derive(name, {}), self.origin(name))
        return table

    def stored(self, name: str) -> Table:
        """Return the model's table. If it is missing or stale, rebuild its stale dependencies and then build it."""
        if self._is_usable(name):
            return self.table(name)
        for source in filter(self.is_stale, self._source_editions(name)):
            self.stored(source)
        return self.build(name)

    def _is_usable(self, name: str) -> bool:
        return self.table(name).exists() and not self.is_stale(name)

    def _edition(self, name: str) -> int:
        """Return the table's data version, which counts all writes except erasures, as those affect all tables."""
        return self.table(name).version - self.table(name).progress.get(MASKINGS, 0)

    def _source_editions(self, name: str) -> dict[str, int]:
        """Return the data versions of a model's inputs, recursing into those that are not materialized."""
        versions = {}
        for source in (
            MODELS[name].inputs if name in MODELS and name != SNAPSHOT.name else ()
        ):
            if source in MODELS or self._is_loaded(source):
                versions[source] = self._edition(source)
            if versions.get(source) == 0:
                versions |= self._source_editions(source)
        return versions

    def _resolve(self, name: str, resolved: dict[str, DataFrame]) -> DataFrame:
        if name not in MODELS:
            return self._input(name)
        if name not in resolved:
            table = self.table(name)
            is_stored = table.exists()
            if is_stale := is_stored and self.is_stale(name):
                log.warning(
                    "the stored %s is older than its inputs and is passed over", name
                )
            resolved[name] = (
                table.read()
                if is_stored and not is_stale
                else self._derive(name, resolved)
            )
        return resolved[name]

    def _derive(self, name: str, resolved: dict[str, DataFrame]) -> DataFrame:
        if name == SNAPSHOT.name:
            return self._inherited_snapshot()
        if name == "fct_transactions" and not self._is_usable(
            "int_transactions_with_usd"
        ):
            sources = ("stg_transactions", "int_usdt_rates", "int_user_kyc_history")
            return build_fact_from_staging(
                *(self._resolve(src, resolved) for src in sources), self.parameters.usdt
            )
        return MODELS[name].compute(
            [self._resolve(src, resolved) for src in MODELS[name].inputs],
            self.parameters,
        )

    def _valued_for_fact(self) -> DataFrame:
        if self._is_usable("int_transactions_with_usd"):
            return self["int_transactions_with_usd"]
        return with_candidate_usd_values(
            self["stg_transactions"], self["int_usdt_rates"], self.parameters.usdt
        )

    def _input(self, name: str) -> DataFrame:
        if self.inputs.has(name):
            return self.pseudonyms.mask(self.inputs.table(name))
        if name not in RAW_TABLES or not self.has_raw(name):
            raise FileNotFoundError(
                f"{self.inputs.folder.location} has no {name}.parquet"
            )
        if self._is_loaded(name):
            return self.table(name).read()
        return self.pseudonyms.mask(read_accepted_rows(self.inputs, RAW_TABLES[name]))

    def _is_loaded(self, name: str) -> bool:
        """Return whether to read a raw input from the warehouse: this run loaded it, or nothing newer has landed."""
        if self.inputs.has(name) or not self.table(name).exists():
            return False
        return self.is_current(name) or not self.inputs.has_export(RAW_TABLES[name])

    def _inherited_snapshot(self) -> DataFrame:
        """Read earlier runs' snapshot history from the inputs, or return an empty DataFrame if there is none."""
        if self.inputs.has("user_snapshots"):
            return self.pseudonyms.mask(self.inputs.table("user_snapshots"), exact=True)
        return self.spark.createDataFrame([], USER_SNAPSHOTS_SCHEMA).limit(0)
