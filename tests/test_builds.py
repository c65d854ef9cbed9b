"""End-to-end build tests: restarts, retries, partial rebuilds, CSV inputs, the catalog and the CLI."""

from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.models.catalog import MODELS
from tallyhouse.models.dataset import Dataset
from tallyhouse.named_queries import get_named_queries
from tallyhouse.plans.publish import attach
from tallyhouse.sources.queries import load_rates_csv
from tests.support.tables import (
    write_landing_tables,
    make_listing,
    page,
    values,
    version,
)


class FlakyDataset(Dataset):
    """A dataset that raises ``ConnectionError`` on the first ``failures`` attempts to build the ``failing`` model."""

    def __init__(self, *args, failing, failures):
        super().__init__(*args)
        self.failing, self.failures = failing, failures

    def build(self, name):
        if name == self.failing and self.failures:
            self.failures -= 1
            raise ConnectionError("the storage is out of reach")
        return super().build(name)


def versions(dataset):
    return {name: dataset.table(name).version for name in MODELS}


def test_attach_rejects_non_persistent_catalog(spark, capsys):
    with pytest.raises(SystemExit):
        cli.main(["attach", "anywhere"])
    assert "would end with it" in capsys.readouterr().err


@pytest.fixture
def files_only(tmp_path) -> str:
    """Write CSV exports and market API responses that value one transaction at 16 USD."""
    purchases = [
        f"t-{currency},u1,completed,EUR,{currency},2025-01-01T10:30:00Z,10,8"
        for currency in ("ZZZ", "AAA", "YYY")
    ]
    (tmp_path / "transactions.csv").write_text("\n".join(["header", *purchases]))
    (tmp_path / "users.csv").write_text("header\nu1,1,,2024-01-01 00:00:00")
    pages = [page(1, "AAA", "2025-01-02", {"2025-01-01 10:00": "0.5"})]
    return write_landing_tables(
        tmp_path, exchange_listings=[make_listing("AAA")], candle_pages=pages
    )


def test_run_rejects_unsupported_query_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "daily_candles", "anywhere", "--cutoff", "2025-01-01"])
    assert "does not take cutoff" in capsys.readouterr().err


def test_run_reports_missing_input_table(spark, tmp_path, capsys):
    assert cli.main(["run", "daily_candles", str(tmp_path)]) == 1
    assert "has no raw_rates.parquet" in capsys.readouterr().err


def test_every_query_is_listed_and_documented(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_named_queries()
    )
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert [name for name in get_named_queries() if f"`{name}`" not in query_docs] == []
