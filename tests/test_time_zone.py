"""Times without zone keep their order where clocks change."""

import pytest

from mercato.operators.facts import latest_review
from tests.fixtures import make_tables, ts


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_latest_review_in_any_session_zone(spark, zone):
    # Made-up reviews around midnight of 15 October 2017, when clocks in São Paulo skipped an hour.
    rows = [
        ("r1", "o1", 1, None, ts("2017-10-01 00:00:00"), ts("2017-10-15 00:50:00")),
        ("r2", "o1", 5, None, ts("2017-10-01 00:00:00"), ts("2017-10-15 01:10:00")),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert latest_review(make_tables(spark, order_reviews=rows)).first()["review_score"] == 5
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
