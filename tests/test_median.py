"""The exact median against a brute-force median, with sketches forced to be coarse."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from marktrail.functions.joins import hot_keys_split
from marktrail.functions.median import band_counts, exact_median


def _groups(seed):
    rng = random.Random(seed)
    rows = []
    for g in range(40):
        n = rng.choice([1, 2, 3, 4, 5, 10, 57, 200, 801])
        pool = [rng.choice([1.0, 2.0, 2.5, 100.0]) for _ in range(3)]
        for _ in range(n):
            if rng.random() < 0.3:
                v = rng.choice(pool)
            else:
                v = round(rng.uniform(-50, 5000), rng.choice([0, 2]))
            rows.append((g, v))
        if rng.random() < 0.2:
            rows.append((g, None))
    rows.append((999, None))
    return rows


@pytest.mark.parametrize("accuracy", [4, 25, 10000])
def test_matches_brute_force(spark, accuracy):
    rows = _groups(accuracy)
    df = spark.createDataFrame(rows, "g int, v double").repartition(5)
    got = {
        r["g"]: (r["n"], r["median"])
        for r in exact_median(
            df, ["g"], "v", extra_aggs=[F.count("v").alias("n")], accuracy=accuracy
        ).collect()
    }
    expected = {}
    for g in {g for g, _ in rows}:
        values = [v for gg, v in rows if gg == g and v is not None]
        expected[g] = (len(values), statistics.median(values) if values else None)
    assert set(got) == set(expected)
    for g, (n, med) in expected.items():
        assert got[g][0] == n
        if med is None:
            assert got[g][1] is None
        else:
            assert got[g][1] == pytest.approx(med, rel=1e-12, abs=1e-12)


def test_even_count_is_mean_of_middle_values(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (1, 10.0)], "g int, v double")
    assert exact_median(df, ["g"], "v").first()["median"] == 2.5


def test_a_dominant_group_is_split(spark):
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {key: spark.conf.get(key, None) for key in small}
    values = spark.range(0, 400_000, 1, 8).selectExpr("IF(id % 20 = 0, id % 400, 0) AS g", "rand(1) AS v")
    bounds = values.groupBy("g").agg(F.lit(0.4999).alias("_lo"), F.lit(0.5001).alias("_hi"))
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        with hot_keys_split(spark):
            counted = band_counts(values, bounds.checkpoint(), ["g"], "v")
            counted.collect()
        assert "skew=true" in counted._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
