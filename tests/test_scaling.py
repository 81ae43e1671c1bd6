"""Test the means and standard deviations used for z-score scaling."""

import numpy as np
import pytest

from holdfast.models.encoding import Encoding


def test_features_are_standardised_without_encoding_each_row(spark, monkeypatch):
    # Synthetic data with a capped ratio, a constant, and categories that are null, unseen, absent or in every row.
    df = spark.range(200).selectExpr(
        "1e9 + id * id AS spend",
        "id / 20 AS spend_trend_ratio",
        "0.1D AS constant",
        "string(nullif(id % 7, 6)) AS card_type",
        "'TX' AS home_state",
    )
    encoding = Encoding(
        df.columns[:3], {"card_type": ["1", "2", "absent"], "home_state": ["TX"]}
    )
    encoded = np.array([values for (values,) in df.select(encoding.values()).collect()])
    monkeypatch.setattr(
        Encoding, "values", lambda *_: pytest.fail("Every row was encoded")
    )
    scaled = encoding.standardized_on(df)
    np.testing.assert_allclose(scaled.means, encoded.mean(axis=0), rtol=1e-12)
    np.testing.assert_allclose(
        scaled.deviations,
        np.where(np.ptp(encoded, axis=0), encoded.std(axis=0), 1),
        rtol=1e-10,
    )
