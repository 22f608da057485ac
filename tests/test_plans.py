"""What reports read: lookups they do not use must not be in their plans."""

import pytest

from returnscope.plans import jobs


@pytest.mark.parametrize("job", [jobs.health_check, jobs.price_range_performance])
def test_unused_lookups_are_left_out(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "order_item_id" in plan
    assert "customer_unique_id" not in plan
    assert "product_category" not in plan
