"""Check that scoring and merge costs scale with the batch size, not the stored table size."""

from __future__ import annotations

import re
from tablecast.operators import joins
from tablecast.plans.forecast.features import FeatureTables
from tablecast.sources.inputs import InputTables
from tablecast.sources.literals import literal_table
from tablecast.sources.workspace import Workspace
from tests.support import (
    assert_rows_equal,
    configured,
    run_reference_sql,
    physical_plan,
)

# Ten requests fit under this broadcast threshold, but none of the feature tables do.
BROADCAST_BATCHES_ONLY_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "200",
    "spark.sql.maxMetadataStringLength": "1000",
}


def test_small_batch_avoids_full_table_size_checks_and_shuffles(
    spark, data_dir, monkeypatch
):
    tables = FeatureTables.from_inputs(Workspace(spark), InputTables(spark, data_dir))
    expected = run_reference_sql("forecast_request_features", data_dir).sort_by("id")[
        :10
    ]
    batch_df = literal_table(spark, zip(expected["id"].to_pylist()), "id string")
    with configured(spark, BROADCAST_BATCHES_ONLY_CONF):
        tables.requests(batch_df)
        calls, original_fn = [], joins.fits_broadcast
        monkeypatch.setattr(
            joins, "fits_broadcast", lambda df: calls.append(df) or original_fn(df)
        )
        rerun_df = tables.requests(batch_df)
        plan = physical_plan(rerun_df)
        assert_rows_equal(rerun_df, expected)
    assert not any(df.inputFiles() for df in calls)
    assert (
        len(
            re.findall(
                r"GreaterThanOrEqual\(visit_date.*LessThanOrEqual\(visit_date", plan
            )
        )
        == 2
    )
    assert (
        len(re.findall(r"BroadcastHashJoin.*LeftSemi", plan))
        == plan.count("FileScan")
        == 3
    )
