"""Customer groups against the distances to all group means."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from churnlens.operators import groups
from churnlens.plans import jobs


def test_customers_are_in_the_nearest_group(spark, odd_dir):
    table = jobs.enriched(spark, odd_dir)
    members, profile = groups.customer_groups(table)
    got = {r.customer_id: r for r in members.collect()}
    rows = [(r.customer_id, r.position) for r in groups.positions(table).collect()]
    assert len(got) == len(rows) == sum(r.customers for r in profile.collect())
    place = np.array([p for _, p in rows])
    group = np.array([got[i].customer_group for i, _ in rows])
    assert set(group) == {1, 2, 3, 4}
    assert np.allclose(place.mean(axis=0), 0) and np.allclose(place.std(axis=0), 1, atol=0.02)
    means = np.array([place[group == g].mean(axis=0) for g in range(1, 5)])
    distances = np.linalg.norm(place[:, None] - means[None], axis=2)
    own = distances[np.arange(len(rows)), group - 1]
    assert np.allclose(own, [got[i].distance for i, _ in rows])
    assert (distances.min(axis=1) >= 0.99 * own).mean() >= 0.99


def test_few_different_customers_give_fewer_groups(spark, odd_dir):
    one = jobs.enriched(spark, odd_dir).limit(1)
    same = one.withColumn("customer_id", F.explode(F.array(F.lit("a"), F.lit("b"))))
    members, _ = groups.customer_groups(same)
    assert sorted(tuple(r) for r in members.collect()) == [("a", 1, 0.0), ("b", 1, 0.0)]
    assert groups.customer_groups(one.limit(0))[0].count() == 0
