"""Jobs that read files the test writes: exports with text dates, portal arrays, statistics downloads."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest

from feedmart.plans.order_feeds import dataset_from_files
from feedmart.plans.series import regional_incidence, series_revisions
from feedmart.schemas import EXPECTED_ORDER_HEADER
from feedmart.sources.documents import read_documents
from feedmart.sources.json_arrays import read_json_arrays

AS_OF = dt.datetime(2020, 6, 15, 6)


def test_dates_that_name_no_day_are_reported(spark, scratch):
    root = Path(scratch)
    for name in ("orders", "payments"):
        (root / name).mkdir()
    lines = [f'{i},u{i},"rug\nred",2020-06-05T15:27:34,2,n{i},m{i}@x' for i in (1, 2, 3)]
    (root / "orders" / "a.csv").write_text("\n".join([EXPECTED_ORDER_HEADER, *lines]) + "\n", encoding="utf-8")
    (root / "payments" / "p.json").write_text(json.dumps({f"u{i}": {"success": True} for i in (1, 2, 3)}))
    (root / "payments" / "cut.json").write_text('{"u1": {')
    (root / "people.csv").write_text("id,email,full_name,birth_date,registered_at\n1,m1@x,a,15.06.1990,x\n2,m2@x,b,31.02.1990,x\n3,m3@x,c,,x\n")
    (root / "goods.csv").write_text('id,name,price,row_pos\n1,"rug\nred",1.5,1\n')
    files = spark.createDataFrame([("a.csv", 1, AS_OF)], "file_name string, file_id long, delivered_at timestamp_ntz")
    docs = spark.createDataFrame([("p.json", 1, AS_OF), ("cut.json", 2, AS_OF)], "file_name string, doc_id long, delivered_at timestamp_ntz")
    found = dataset_from_files(spark, f"{root}/orders", files, f"{root}/payments", docs, f"{root}/people.csv", f"{root}/goods.csv", AS_OF)
    assert {(r["uuid"], r["age"], r["good_title"], r["total_price"]) for r in found.dataset.collect()} == {
        ("u1", 30, "rug\nred", 3.0), ("u2", None, "rug\nred", 3.0), ("u3", None, "rug\nred", 3.0)}
    assert [tuple(r) for r in found.unreadable_dates.collect()] == [(2, "31.02.1990")]
    assert [r["doc_id"] for r in found.invalid_documents.collect()] == [2] and found.rejected_files.count() == 0


def test_an_empty_file_is_a_document(spark, scratch):
    Path(scratch, "empty.json").write_text("")
    Path(scratch, "lines.json").write_text(" {\r\n}\n")
    assert sorted(r["body"] for r in read_documents(spark, scratch).collect()) == ["", " {\r\n}\n"]


def test_files_that_are_no_array_are_named(spark, scratch):
    broken = ["", " ", "[", "[1", "[{}", "{}", "[{}}", "[{}]}", "[{}] x", "x[{}]", "[{}][{}]", "[{},]", "[,{}]", "[{} {}]", "[{a}]", '["a]', "]["]
    right = [" [ ]\n", "[1, {}]", '["]", "}"]']
    paths = [f"{scratch}/{kind}{i:02}.json" for kind, texts in (("broken", broken), ("right", right)) for i in range(len(texts))]
    for path, text in zip(paths, broken + right):
        Path(path).write_text(text)
    with pytest.raises(ValueError) as error:
        read_json_arrays(spark, paths, "a int")
    assert str(error.value) == "not a JSON array: " + ", ".join(f"broken{i:02}.json" for i in range(len(broken)))
    assert read_json_arrays(spark, paths[len(broken):], "a int").count() == 4


def _download(dates, cases, name="North", population=200_000):
    series = [{"v": n} for n in cases]
    region = {"info": {"name": name, "population": population}, "cases": series, "cured": series, "deaths": []}
    return json.dumps({"stat_struct": {"dates": dates, "data": {"r1": region}}})


def _downloads(spark, *bodies):
    rows = [(i, AS_OF + dt.timedelta(days=i), body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "doc_id long, fetched_at timestamp_ntz, body string")


def test_incidence_looks_back_by_calendar_day(spark):
    dates = ["2020-04-01", "2020-04-02", "2020-04-04", "2020-04-08", "2020-04-09", "2020-04-09", "9 April", "2020-04-31"]
    found = regional_incidence(_downloads(spark, "{", _download(dates, [10, 30, 35, 50, 20, 99, 60, 70])))
    assert {r["date"]: (r["new_infected"], r["new_dead"], r["incidence"]) for r in found.collect()} == {
        "2020-04-01": (None, None, None), "2020-04-02": (20, 0, None), "2020-04-04": (None, None, None),
        "2020-04-08": (None, None, 20.0), "2020-04-09": (-30, 0, -5.0), "9 April": (None, None, None), "2020-04-31": (None, None, None)}


def test_revisions_compare_with_the_usable_download_before(spark):
    days = ["2020-04-01", "2020-04-02", "2020-04-03"]
    found = series_revisions(_downloads(spark, _download(days[:2], [1, 2]), "{", _download(days, [1, 5, 6], name="Renamed"), _download(days, [1, 5, 6])))
    assert [tuple(r) for r in found.collect()] == [(2, "r1", "2020-04-02", 2, 5, 2, 5, 0, 0)]
