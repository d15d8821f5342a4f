"""The command line runs a table job and the daily run."""

import datetime as dt
import json
import os

from marktrail import cli
from marktrail.session import fresh_dir
from marktrail.sources.tables import Tables


def test_job_command_writes_the_result(spark, sf001):
    out = fresh_dir(spark, "t-cli")
    cli.main(["job", "daily_price_stats", "--tables", sf001, "--out", out])
    assert spark.read.parquet(out).count() == Tables(spark, sf001).products_filtered().select(
        "search_date", "product_category", "product_name").distinct().count()
