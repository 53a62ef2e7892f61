"""Check that boosting jobs avoid redundant feature computation and scoring."""

from __future__ import annotations

import pytest
from tablecast.models.boosting import BoostingData, BoostingSettings

SMALL_MODEL_PARAMS = {"settings": BoostingSettings(max_depth=2), "rounds": 2}


def test_boosting_score_is_none_for_constant_label(spark):
    data = BoostingData(
        spark.range(30).selectExpr("id % 4 AS a", "ln(7) AS y"), ["a"], "y"
    )
    assert data.score(data.fit(**SMALL_MODEL_PARAMS)) is None
