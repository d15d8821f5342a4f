"""Round trips of every file source and sink, including empty input."""

import datetime as dt
import glob
import os

import pytest

from marktrail import schemas
from marktrail.plans.alerting import evaluated_days, read_alerts, store_alerts
from marktrail.session import fresh_dir
from marktrail.sources import files
from tests.builders import DAY

D2 = dt.date(2024, 1, 2)


def _entries(spark, rows):
    return spark.createDataFrame(rows, schemas.SNAPSHOT_ENTRY)


def test_jsonl_keeps_null_fields(spark):
    df = spark.createDataFrame([("a", None, None, "s", DAY, "t", "c", "n")], schemas.CLEANED_LISTING)
    out = fresh_dir(spark, "t-jsonl")
    files.write_jsonl(df, out)
    text = "".join(open(p).read() for p in glob.glob(f"{out}/*.json"))
    assert '"title":null' in text and '"price":null' in text
    assert files.read_jsonl(spark, out, schemas.CLEANED_LISTING).collect() == df.collect()
    with pytest.raises(Exception):
        files.write_jsonl(df, out)


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_snapshot_round_trip_replaces_only_written_dates(spark, fmt):
    listing = ("1", "t", "new", 10.0, None, "7", None)
    first = _entries(spark, [(DAY, 1, "a", ["x"], "c", "n", [listing]), (D2, 1, "a", None, "c", "n", [])])
    out = fresh_dir(spark, "t-snap")
    files.write_snapshot(first, out, fmt)
    back = {r["search_date"]: r for r in files.read_snapshot(spark, out, fmt).collect()}
    assert back[DAY]["data"][0]["price"] == 10.0 and back[DAY]["data"][0]["shipping_free"] is None
    assert back[D2]["data"] == [] and back[D2]["keywords"] is None
    files.write_snapshot(_entries(spark, [(D2, 1, "b", [], "c", "n", [listing])]), out, fmt)
    back = {r["search_date"]: r for r in files.read_snapshot(spark, out, fmt).collect()}
    assert back[DAY]["search_terms"] == "a" and back[D2]["search_terms"] == "b"


def test_configuration_arrays_keep_their_order(spark, tmp_path):
    # A made-up watchlist and rule set in the JSON array form.
    (tmp_path / "watchlist.json").write_text(
        '[{"search_terms": "kit de cadena", "keywords": ["set", "par "], "category": "bici", "name": "cadena"},'
        ' {"search_terms": "casco", "keywords": [], "category": "bici", "name": "casco"}]'
    )
    (tmp_path / "rules.json").write_text(
        '[{"category": "all", "name": "all", "period": 1, "type": "min", "threshold": 0.05}]'
    )
    wl = files.read_watchlist_config(spark, str(tmp_path / "watchlist.json")).collect()
    assert [(r["search_id"], r["name"], r["keywords"]) for r in wl] == [(0, "cadena", ["set", "par "]), (1, "casco", [])]
    rules = files.read_rules_config(spark, str(tmp_path / "rules.json")).collect()
    assert [(r["rule_id"], r["period"], r["threshold"]) for r in rules] == [(0, 1, 0.05)]


def test_alerts_store_quiet_days_and_replace_on_rerun(spark):
    out = fresh_dir(spark, "t-alerts")
    one = spark.createDataFrame(
        [(DAY, 3, "min", 1, 0.05, "c", "n", "c n", 80.0, 90.0, 0.125)], schemas.ALERTS
    )
    store_alerts(one, out, [DAY, D2])
    assert read_alerts(spark, out).count() == 1
    assert {r["search_date"]: r["alerts"] for r in evaluated_days(spark, out).collect()} == {DAY: 1, D2: 0}
    store_alerts(spark.createDataFrame([], schemas.ALERTS), out, [DAY])
    assert read_alerts(spark, out).count() == 0


def test_export_round_trips_awkward_names(spark):
    names = ["Cámara, 4K/HD", "UPPER lower", "x" * 300, "y" * 100, "/" * 100]
    df = spark.createDataFrame(
        [(f"i{i}", None, float(i), "s", DAY, "t", "cat/é", n) for i, n in enumerate(names)],
        schemas.CLEANED_LISTING,
    )
    out = fresh_dir(spark, "t-export")
    files.export_by_product(df, out)
    assert sorted(files.read_export(spark, out).collect()) == sorted(df.collect())
    folders = glob.glob(f"{out}/*/*/*")
    assert len(folders) == 5 and all(len(os.path.basename(f).encode()) <= 255 for f in folders)
    assert f"product={'y' * 100}" in map(os.path.basename, folders)


def test_landed_pages_round_trip_as_json_lines(spark):
    from tests.builders import page, pages

    df = pages(spark, [page(1, 0, 200, 3, 3), page(1, 50, 503, 0, 0)])
    out = fresh_dir(spark, "t-pages")
    files.write_jsonl(df, out)
    back = files.read_jsonl(spark, out, schemas.SEARCH_PAGES)
    assert sorted(back.collect()) == sorted(df.collect())


def test_small_numbers_are_printed_in_full(spark):
    from marktrail.functions.columns import plain

    values = {1e-13: "0.0000000000001", 100.0: "100", 0.05: "0.05", 2.5: "2.5", 0.0: "0"}
    table = spark.createDataFrame([(v,) for v in values], "v double")
    assert {row["v"]: row["t"] for row in table.select("v", plain("v").alias("t")).collect()} == values


def test_importing_an_archive_replaces_only_its_days(spark, tmp_path):
    import json

    entry = {"search_terms": " a\n\"b\" ", "keywords": [None, "é"], "category": None, "name": "n",
             "data": [{"id": "1", "title": " x ", "condition": None, "price": 10, "installments_rate": 0.5,
                       "seller_id": 770000001, "shipping_free": False}]}
    empty = {"search_terms": "c", "keywords": [], "category": "c", "name": "n", "data": []}
    table = fresh_dir(spark, "t-archive")

    def import_days(folder, days):
        (tmp_path / folder).mkdir()
        for day, entries in days.items():
            (tmp_path / folder / f"{day}-raw_data.json").write_text(json.dumps(entries))
        files.import_archive(spark, str(tmp_path / folder), table)
        rows = files.read_archive(spark, table).orderBy("search_date", "position").collect()
        return [(str(r["search_date"]), r["position"], r["search_terms"]) for r in rows]

    assert import_days("first", {"2024-01-01": [entry, empty], "2024-01-02": [empty], "2024-01-03": [empty]}) == [
        ("2024-01-01", 0, entry["search_terms"]), ("2024-01-01", 1, "c"), ("2024-01-02", 0, "c"), ("2024-01-03", 0, "c")]
    first = files.read_archive(spark, table).where("position = 0 AND search_date = '2024-01-01'").first()
    assert first["keywords"] == [None, "é"]
    assert tuple(first["data"][0]) == ("1", " x ", None, 10.0, 0.5, "770000001", False)
    assert import_days("again", {"2024-01-01": [], "2024-01-02": [empty, entry]}) == [
        ("2024-01-02", 0, "c"), ("2024-01-02", 1, entry["search_terms"]), ("2024-01-03", 0, "c")]
