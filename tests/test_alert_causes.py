"""The parts of the movement behind price alerts."""

import datetime as dt

from marktrail.operators import alert_causes
from tests.builders import DAY


def test_price_and_mix_are_told_apart_without_moving_names(spark, monkeypatch):
    later = DAY + dt.timedelta(days=1)
    # Offer 1 gets dearer by 10, 2 leaves and 3 comes; one offer has no id.
    rows = [(DAY, "1", 100.0), (DAY, "2", 50.0), (later, "1", 110.0), (later, "1", 110.0), (later, "3", 400.0), (later, None, 400.0)]
    listings = spark.createDataFrame(
        [(day, "c", "n", id, price) for day, id, price in rows],
        "search_date date, product_category string, product_name string, id string, price double",
    )
    rules = spark.createDataFrame(
        [(7, "c", "n", 1, "min", 0.1)],
        "rule_id long, category string, name string, period int, type string, threshold double",
    )
    moved, median = [], alert_causes.exact_median

    def noted(df, *args):
        moved.append(set(df.columns))
        return median(df, *args)

    monkeypatch.setattr(alert_causes, "exact_median", noted)
    (row,) = alert_causes.explain_alerts(listings, rules).collect()
    assert (row["search_date"], row["new_value"], row["old_value"]) == (later, 110.0, 80.0)
    assert (row["price_part"], row["mix_part"]) == (5.0, 25.0)
    assert moved == [{"pair", "now", "price"}]
