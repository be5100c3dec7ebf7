"""Tables kept in buckets of their join key are not shuffled again."""

from mercato.operators.facts import order_fact, order_lines
from mercato.operators.features import order_history_features
from mercato.operators.labels import churn_labels_delivered
from mercato.operators.matrices import by_person, lifetime_features
from mercato.operators.retention import cohort_retention, repeat_by_first_delivery
from mercato.operators.revenue import revenue_kpis_items
from mercato.plans.jobs import laid_out
from tests.compare import assert_same
from tests.fixtures import story


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_payments_and_buyers_in_buckets_stay_where_they_are(spark):
    t = story(spark)
    kept = t.with_buckets(buyers="customer_id", order_payments="order_id")
    joined = [
        x.orders.hint("merge").join(x.buyers, "customer_id").hint("merge").join(x.payments.groupBy("order_id").count(), "order_id")
        for x in (t, kept)
    ]
    assert [shuffles(df) for df in joined] == [4, 2]
    assert_same(joined[1], joined[0].toPandas())
    assert_same(order_fact(kept), order_fact(t).toPandas())


def test_a_copy_leaves_no_name_in_the_catalog(spark):
    before = {x.name for x in spark.catalog.listTables()}
    kept = story(spark).with_buckets(shop_orders="order_id")
    assert {x.name for x in spark.catalog.listTables()} == before
    assert kept.orders.count() == 5


def test_insight_tables_are_not_shuffled_by_person_or_order(spark):
    t = story(spark)
    kept = laid_out(t)
    for result in (cohort_retention, repeat_by_first_delivery):
        by_person = [result(x)._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(customer_unique_id") for x in (t, kept)]
        assert by_person[0] > 0 and by_person[1] == 0
        assert_same(result(kept), result(t).toPandas())
    assert shuffles(order_lines(kept).groupBy("order_id").count()) == 0
    assert_same(revenue_kpis_items(kept), revenue_kpis_items(t).toPandas())


def test_cohort_features_are_not_shuffled_once_orders_lie_by_person(spark):
    t = story(spark)
    kept = by_person(t)
    cutoff = "2018-02-15 00:00:00"
    for result in (lambda x: churn_labels_delivered(x, cutoff), lambda x: lifetime_features(x, cutoff, ["boleto", "gone"])):
        by_key = [shuffles(result(x)) for x in (t, kept)]
        assert by_key[1] < by_key[0]
        assert_same(result(kept), result(t).toPandas())
    assert shuffles(churn_labels_delivered(kept, cutoff)) == 0


def test_order_history_needs_no_join_to_payments_and_reviews_once_orders_are_measured(spark):
    t = story(spark)
    kept = by_person(t)
    assert shuffles(order_history_features(kept)) < shuffles(order_history_features(t))
    assert_same(order_history_features(kept), order_history_features(t).toPandas())
