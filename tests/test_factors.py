"""Laws of the factor-model jobs, checked against NumPy on the fitted factors."""

import hashlib
import math

import numpy as np
import pytest


def h(*parts):
    return int(hashlib.md5(":".join(str(p) for p in parts).encode()).hexdigest()[:8], 16)


@pytest.fixture(scope="module")
def planted(spark):
    """Users 0-399 and items 0-199: a user likes items of the same residue mod 10."""
    rows = [
        (u, i, float(1 + h("n", u, i) % 5))
        for u in range(400)
        for i in range(200)
        if u % 10 == i % 10 and h("taste", u, i) % 10 < 7
    ]
    return spark.createDataFrame(rows, "user_id int, item_id int, rating double")


def as_dict(df):
    return {r["id"]: np.array(r["features"], dtype=np.float64) for r in df.collect()}


def test_planted_rows(planted):
    assert planted.count() == 5636
