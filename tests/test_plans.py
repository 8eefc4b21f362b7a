"""Physical plans: no Python in the hot path, pushed-down filters, no needless shuffles."""

import pytest

from shopflow.plans import catalog, gateway, orders


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [gateway.request_authorize, gateway.route_resolve,
                                 orders.order_request_validate, gateway.user_sessions])
def test_no_python_udf(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_category_filter_reaches_scan(spark, sf001):
    text = plan_text(catalog.catalog_browse(spark, sf001, "Home"))
    assert "PushedFilters: [IsNotNull(category), EqualTo(category,Home)]" in text


def test_bulk_orders_do_not_shuffle_requests(spark, sf001):
    from shopflow.operators import orders as O
    from shopflow.sources.tables import read_table

    df = O.bulk_order_create(read_table(spark, sf001, "order_requests"), read_table(spark, sf001, "products"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastNestedLoopJoin" in text
    # The only exchange feeds the single-row catalog aggregate.
    assert text.count("Exchange") <= 1
