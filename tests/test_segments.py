import numpy as np
import pytest

from returnscope.operators.segments import FIGURES, customer_segments, scaled_features
from returnscope.plans import jobs
from returnscope.sources.tables import PublishedTable


def _cost(x, segment):
    return sum(((own - own.mean(axis=0)) ** 2).sum() for own in (x[segment == s] for s in set(segment)))


def _plain_runs(x, k, runs):
    """Lowest cost of k-means from random starts."""
    rng, best = np.random.default_rng(1), np.inf
    for _ in range(runs):
        centres = x[rng.choice(len(x), k, replace=False)]
        for _ in range(60):
            nearest = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([x[nearest == s].mean(axis=0) if (nearest == s).any() else centres[s]
                                for s in range(k)])
        best = min(best, _cost(x, nearest))
    return best


@pytest.fixture(scope="module")
def profile(spark, sf001):
    return jobs.customer_profile(spark, sf001).cache()


def test_segments_are_as_good_as_the_best_of_many_runs(profile):
    people, summary = customer_segments(profile)
    features = {r.customer_unique_id: r.features.toArray() for r in scaled_features(profile).collect()}
    found = {r.customer_unique_id: r.segment for r in people.collect()}
    assert found.keys() == features.keys() and set(found.values()) == {1, 2, 3, 4}
    x, segment = np.array([features[p] for p in found]), np.array(list(found.values()))
    np.testing.assert_allclose(x.mean(axis=0), 0, atol=1e-9)
    np.testing.assert_allclose(x.std(axis=0), 1, atol=1e-9)
    assert _cost(x, segment) <= 1.1 * _plain_runs(x, 4, 20)
    means = np.array([x[segment == s].mean(axis=0) for s in range(1, 5)])
    assert (((x[:, None] - means) ** 2).sum(axis=2).argmin(axis=1) + 1 != segment).mean() <= 0.01
    rates = {r.segment: (r.avg_return_rate, r.people) for r in summary.collect()}
    assert [rates[s][0] for s in range(1, 5)] == sorted(r for r, _ in rates.values())
    assert sum(n for _, n in rates.values()) == len(found)


def test_few_or_equal_people(spark, profile):
    assert customer_segments(profile.limit(0))[0].collect() == []
    one = profile.limit(1)
    same = one.unionByName(one.replace(one.first()["customer_unique_id"], "other", "customer_unique_id"))
    assert {r.segment for r in customer_segments(same)[0].collect()} == {1}


def test_job_stores_the_summary(spark, sf001, tmp_path):
    spark.conf.set(jobs.TARGET, str(tmp_path))
    try:
        people = jobs.customer_segments(spark, sf001).count()
        summary = PublishedTable(spark, f"{tmp_path}/segments", "segment_summary").read()
    finally:
        spark.conf.unset(jobs.TARGET)
    assert summary.agg({"people": "sum"}).first()[0] == people
    assert summary.columns == ["segment", "people", *[f"avg_{c}" for c in FIGURES]]
