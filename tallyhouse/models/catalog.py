"""Catalog of warehouse models with their dependencies, storage locations and tags."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tallyhouse.models import marts, staging, valuation
from tallyhouse.models.fact import transaction_fact
from tallyhouse.models.kyc_history import kyc_history
from tallyhouse.settings import DEFAULT_RUN_TIME, USDT
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import (
    INTERMEDIATE,
    MARTS,
    SNAPSHOTS,
    STAGING,
    Warehouse,
)


@dataclass(frozen=True)
class RunParameters:
    """Per-run settings: the load timestamp, the currency used as a USD proxy, and how rates are applied."""

    run_time: datetime = DEFAULT_RUN_TIME
    usdt: str = USDT
    rate_mode: str = valuation.INVERSE

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is None:
            raise ValueError("the run time needs a time zone")
        if self.rate_mode not in valuation.RATE_MODES:
            raise ValueError(
                f"the rate mode must be one of {', '.join(valuation.RATE_MODES)}"
            )

    def as_json(self) -> dict[str, str]:
        """Return the parameters as a JSON-serializable dict for table metadata."""
        return vars(self) | {"run_time": self.run_time.astimezone(UTC).isoformat()}


@dataclass(frozen=True)
class Model:
    """A table definition. ``transform`` takes one DataFrame per input, plus ``parameters`` as keyword arguments."""

    name: str
    layer: str
    inputs: tuple[str, ...]
    transform: Callable[..., DataFrame] | None
    topics: tuple[str, ...] = ()
    parameters: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    partition_by: str | None = None

    @property
    def tags(self) -> tuple[str, ...]:
        """The tags that select this model in a build: its name, layer and topics."""
        return (self.name, self.layer, *self.topics)

    def compute(
        self, input_dfs: Iterable[DataFrame], parameters: RunParameters
    ) -> DataFrame:
        """Apply the model's transform to its input DataFrames."""
        return self.transform(
            *input_dfs, **{name: getattr(parameters, name) for name in self.parameters}
        )

    def table(self, warehouse: Warehouse) -> Table:
        """Return the warehouse table that stores this model."""
        return warehouse.table(self.layer, self.name, self.partition_by, self.key)


# The snapshot has no transform because it is merged incrementally and never rebuilt.
SNAPSHOT = Model("snapshot_users", SNAPSHOTS, ("stg_users",), None)

# Topologically sorted: every model comes after its inputs.
_MODELS_IN_BUILD_ORDER = (
    Model(
        "stg_users",
        STAGING,
        ("raw_users",),
        staging.stage_users,
        topics=("users",),
        parameters=("run_time",),
    ),
    Model(
        "stg_transactions",
        STAGING,
        ("raw_transactions",),
        staging.stage_transactions,
        topics=("transactions",),
        parameters=("run_time",),
    ),
    Model(
        "stg_rates",
        STAGING,
        ("raw_rates",),
        staging.stage_rates,
        topics=("rates",),
        parameters=("run_time",),
    ),
    SNAPSHOT,
    Model(
        "int_usdt_rates",
        INTERMEDIATE,
        ("stg_rates",),
        valuation.usdt_rates,
        topics=("rates", "usdt"),
        parameters=("usdt", "rate_mode"),
    ),
    Model(
        "int_transactions_with_usd",
        INTERMEDIATE,
        ("stg_transactions", "int_usdt_rates"),
        valuation.value_in_usd,
        topics=("transactions", "usd"),
        parameters=("usdt",),
    ),
    Model(
        "int_user_kyc_history",
        INTERMEDIATE,
        ("snapshot_users",),
        kyc_history,
        topics=("users", "kyc"),
    ),
    Model(
        "fct_transactions",
        MARTS,
        ("int_transactions_with_usd", "int_user_kyc_history"),
        transaction_fact,
        topics=("fact", "transactions"),
        key=("txn_id",),
        partition_by="transaction_date",
    ),
    Model(
        "dim_users",
        MARTS,
        ("stg_users", "int_user_kyc_history", "fct_transactions"),
        marts.user_dimension,
        topics=("dimension", "users"),
    ),
    Model(
        "agg_daily_transactions",
        MARTS,
        ("fct_transactions",),
        marts.daily_volume,
        topics=("aggregation", "daily"),
        partition_by="transaction_date",
    ),
    Model(
        "agg_monthly_volume",
        MARTS,
        ("fct_transactions",),
        marts.monthly_volume,
        topics=("aggregation", "monthly"),
    ),
    Model(
        "transactions_with_historical_kyc",
        MARTS,
        ("fct_transactions", "dim_users"),
        marts.kyc_then_and_now,
        topics=("transactions", "kyc"),
    ),
)

MODELS = {model.name: model for model in _MODELS_IN_BUILD_ORDER}

_REBUILDABLE_MODELS = [
    model for model in _MODELS_IN_BUILD_ORDER if model is not SNAPSHOT
]
TAGS = sorted({tag for model in _REBUILDABLE_MODELS for tag in model.tags})


def get_models_by_tag(tag: str) -> list[Model]:
    """Return the rebuildable models with the given tag."""
    if tag not in TAGS:
        raise ValueError(f"no model is tagged {tag!r}; the tags are {', '.join(TAGS)}")
    return [model for model in _REBUILDABLE_MODELS if tag in model.tags]


def with_upstream(models: Iterable[Model]) -> list[Model]:
    """Return the models and their upstream dependencies in build order. The snapshot is never added implicitly."""
    required_names = {model.name for model in models}
    for model in reversed(_MODELS_IN_BUILD_ORDER):
        if model.name in required_names:
            required_names.update(
                name for name in model.inputs if name != SNAPSHOT.name
            )
    return [model for model in _MODELS_IN_BUILD_ORDER if model.name in required_names]
