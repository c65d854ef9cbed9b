"""Tests that a stage's output is reused only if the stage completed with the same inputs and settings."""

from unittest.mock import patch

import pytest

from tallyhouse.llm.stage_outputs import StageOutputs
from tallyhouse.storage.folder import Folder
from tests.llm.corpus import assert_columns_preserved, documents, with_colliding_columns
from tests.support.faults import Stopped


def test_reuses_output_only_from_completed_stage_with_same_config(spark, tmp_path):
    def run_stage_and_count(threshold: float, num_rows: int) -> int:
        outputs = StageOutputs.lasting(spark, str(tmp_path), {"threshold": threshold})
        return outputs.once("filter", lambda: spark.range(num_rows)).count()

    with patch.object(Folder, "publish_json", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        run_stage_and_count(0.5, num_rows=1)
    assert run_stage_and_count(0.5, num_rows=2) == 2
    assert run_stage_and_count(0.5, num_rows=3) == 2
    assert run_stage_and_count(0.6, num_rows=4) == 4


def test_preserves_all_columns_even_for_empty_output(spark):
    outputs = StageOutputs.temporary(spark)
    docs_df = with_colliding_columns(documents(spark, [(None, None)]))
    assert_columns_preserved(outputs.once("all", lambda: docs_df).collect())
    empty_df = outputs.once("none", lambda: docs_df.limit(0))
    assert (empty_df.columns, empty_df.collect()) == (docs_df.columns, [])
