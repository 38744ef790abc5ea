"""Price model: label codes, features, exact splits, training and scoring."""

from __future__ import annotations

import math
from pathlib import Path

import pytest
from claimflow.jobs.claims import refresh_claims
from claimflow.operators.ranking import exact_split
from claimflow.plans import claims as claims_plan
from claimflow.plans.providers import LATEST_PROVIDERS_SQL

VIEWS = {"providers": LATEST_PROVIDERS_SQL, "claims": claims_plan.ENRICHED_CLAIMS_SQL}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def location(request, sf001, odd):
    return {"sf0.01": sf001, "odd": odd}[request.param]


@pytest.mark.parametrize("n,expected", [(10, 2), (11, 3), (0, 0), (1, 1)])
def test_exact_split_sizes(spark, n, expected):
    df = spark.range(n).withColumnRenamed("id", "k")
    marked = exact_split(df, ["k"], 42, 0.2).collect()
    assert len(marked) == n
    assert sum(r.is_test for r in marked) == expected


def test_exact_split_with_a_hot_key(spark):
    # A third of the rows share one key: the cut falls inside its copies.
    rows = [(7,)] * 40 + [(k,) for k in range(80)]
    df = spark.createDataFrame(rows, "k long")
    for fraction in (0.1, 0.2, 0.5, 0.9):
        marked = exact_split(df, ["k"], 42, fraction).collect()
        assert len(marked) == 120
        assert sum(r.is_test for r in marked) == math.ceil(fraction * 120)
