"""Test that erasure permanently removes a user from every table. Users, malformed lines and secrets are synthetic."""

import hashlib
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tallyhouse.models.dataset import Dataset
from tallyhouse.privacy.erasure import erase_users
from tallyhouse.privacy.pseudonyms import SECRET_SETTING
from tallyhouse.streaming.transactions import TransactionIngest
from tests.support.tables import (
    make_dataframe,
    write_landing_tables,
    settings,
    make_transaction,
    values,
)

PSEUDONYM = "erased-" + hashlib.sha256(b"erasure-1:leaver").hexdigest()
ERASURE_REQUEST = (1, "leaver", "2025-01-01")


def find_files_containing_user(user_id: str, warehouse) -> list[Path]:
    files = Path(warehouse.folder.location).rglob("*.parquet")
    return [
        file
        for file in files
        if user_id in str(pq.ParquetFile(file).read().to_pylist())
    ]


def test_erasure_reports_residual_files_and_streams_pseudonymize_user_id(
    spark, tmp_path, warehouse
):
    def make_job_dataset() -> Dataset:
        return Dataset.for_job(spark, str(tmp_path), warehouse.folder.location)

    write_landing_tables(
        tmp_path, raw_transactions=[make_transaction("t1", "2025-01-01", "leaver")]
    )
    make_job_dataset().build("stg_transactions")
    erasure = erase_users(
        make_job_dataset(), make_dataframe(spark, "erasure_requests", [ERASURE_REQUEST])
    )
    assert values(erasure.outcomes) == [(1, "replaced")]
    assert erasure.leftovers == [
        str(file.parent) for file in find_files_containing_user("leaver", warehouse)
    ]

    shutil.rmtree(*erasure.leftovers)
    assert values(
        erase_users(
            make_job_dataset(),
            make_dataframe(spark, "erasure_requests", [ERASURE_REQUEST]),
        ).outcomes
    ) == [(1, "erased")]
    assert values(TransactionIngest(make_job_dataset()).catch_up(), "user_id") == [
        (PSEUDONYM,)
    ]
    with settings(spark, {SECRET_SETTING: "another"}), pytest.raises(
        ValueError, match="differs"
    ):
        make_job_dataset().build("stg_transactions")
