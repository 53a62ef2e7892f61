"""Small synthetic datasets with a known relationship between features and label."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest


def _make_features(num_rows: int) -> pd.DataFrame:
    values = np.random.default_rng(0).uniform(-1, 1, (num_rows, 3))
    pdf = pd.DataFrame(values, columns=["x1", "x2", "noise"])
    return pdf.assign(id=range(num_rows), fold=np.arange(num_rows) % 3)


@pytest.fixture(scope="package")
def steps(spark):
    """Regression data where ``y`` is a step function of ``x1`` plus a linear term in ``x2``."""
    pdf = _make_features(2000)
    return spark.createDataFrame(
        pdf.assign(y=20 + 10 * (pdf.x1 > 0) + 3 * pdf.x2)
    ).cache()


@pytest.fixture(scope="package")
def classes(spark):
    """Classification data with a linear decision boundary and every 20th ``label`` flipped."""
    pdf = _make_features(2000)
    label = (2 * pdf.x1 + pdf.x2 > 0) != (pdf.id % 20 == 0)
    return spark.createDataFrame(pdf.assign(label=label.astype(float))).cache()
