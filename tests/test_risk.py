"""Returns, losses and suspicious values on a few made-up positions."""

import datetime
import random
import statistics

import pytest

from folioflow import schemas
from folioflow.operators import quality


def table(spark, rows):
    """Holdings from (month of 2023, client, asset, value), dated on the 28th."""
    full = [(2023, m, 28, datetime.date(2023, m, 28), c, "Equities", a, v, "LOW", "Retail") for m, c, a, v in rows]
    return spark.createDataFrame(full, schemas.HOLDINGS)


def test_one_spelling_for_each_label(spark):
    rows = [(1, "Bonds"), (2, "bonds "), (3, "bonds "), (4, "Cash"), (5, "CASH"), (6, "Bond")]
    labels = ["asset_class", "client_id"]
    history = table(spark, [(1, c, "A", 1.0) for c, _ in rows]).drop("asset_class").join(spark.createDataFrame(rows, "client_id long, asset_class string"), "client_id")
    for limit in (100, 0):
        once = quality.with_standard_labels(history, quality.standard_labels(history), max_broadcast=limit)
        assert {r.client_id: r.asset_class for r in once.select(*labels).collect()} == {1: "bonds ", 2: "bonds ", 3: "bonds ", 4: "CASH", 5: "CASH", 6: "Bond"}
    again = quality.with_standard_labels(once, quality.standard_labels(once))
    assert sorted(again.collect()) == sorted(once.collect())
