"""Payment documents and statistics downloads built by hand."""

from __future__ import annotations

import datetime as dt
import json

from feedmart.plans.orders import payment_methods, payment_state, payment_status_changes, payment_status_history
from feedmart.plans.series import (malformed_documents, publish_regional_series, region_report, regional_series, required_fields,
                                   series_snapshots)
from feedmart.sources.documents import payment_entries, read_documents

D1 = dt.datetime(2020, 6, 1, 10, 0)
D2 = dt.datetime(2020, 6, 2, 10, 0)
D3 = dt.datetime(2020, 6, 3, 10, 0)


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, delivered_at timestamp_ntz, body string")


def test_payment_entries_keep_repeated_keys_positions_and_json_types(spark):
    body = ('{"a": {"success": true}, "B": {"success": "true"}, "a": {"success": false}, '
            '"c": 5, "d": null, "e": {"method": "card"}, "f": {"success": null}}')
    rows = payment_entries(_docs(spark, [(1, D1, body)])).orderBy("pos").collect()
    assert [(r["pos"], r["uuid"], r["success"]) for r in rows] == [
        (0, "a", True), (1, "B", None), (2, "a", False), (3, "c", None), (4, "d", None), (5, "e", None),
        (6, "f", None)]


def test_strings_holding_json_are_no_objects(spark):
    # Bodies with JSON inside strings, made up for the test.
    body = json.dumps({"a": json.dumps({"success": True}), "b": {"success": True, "note": 'say "x" \\'}, 'q"': {"success": False}})
    repeated = '{"a": {"success": true, "x": 1, "x": 2}, "b": {"success": false}}'
    rows = payment_entries(_docs(spark, [(1, D1, body), (2, D2, repeated)])).orderBy("doc_id", "pos").collect()
    assert [(r["uuid"], r["success"]) for r in rows] == [("a", None), ("b", True), ('q"', False), ("a", True), ("b", False)]
    good = _region("A", 100, [1], [0], [0])
    downloads = [{"stat_struct": {"dates": '["2020-03-12"]', "data": {"1": good}}},
                 {"stat_struct": {"dates": ["2020-03-12"], "data": json.dumps({"1": good})}},
                 {"stat_struct": {"dates": ["2020-03-12"], "data": {"1": {**good, "info": json.dumps(good["info"])}}}}]
    found = required_fields(_stat(spark, [(i, D1, d) for i, d in enumerate(downloads)])).collect()
    assert sorted((r["doc_id"], r["region_id"], r["field"]) for r in found) == [
        (0, None, "stat_struct.dates"), (1, None, "stat_struct.data"), (2, "1", "info.name"), (2, "1", "info.population")]


def test_payment_method_and_time_come_from_the_current_entry(spark):
    docs = _docs(spark, [
        (1, D1, '{"u": {"success": false, "method": "card", "paid_at": "2020-05-31T09:00:00"}, "v": {"method": "cash"}}'),
        (2, D2, '{"u": {"success": true, "method": 5, "paid_at": "2020-02-30T09:00:00"}, "w": {"paid_at": "2020-06-01T23:59:59"}}')])
    got = {r["uuid"]: (r["success"], r["method"], r["paid_at"]) for r in payment_methods(docs).collect()}
    assert got == {"u": (True, None, None), "v": (None, "cash", None), "w": (None, None, dt.datetime(2020, 6, 1, 23, 59, 59))}


def test_status_history_has_no_gap(spark):
    bodies = ['{"u": {"success": false}}', '{"u": {"success": false}, "v": {}}', '{"u": {"success": true}}', '{"u": {}}']
    docs = _docs(spark, [(i, D1 + dt.timedelta(days=i), b) for i, b in enumerate(bodies)])
    day = lambda i: D1 + dt.timedelta(days=i)
    assert sorted(map(tuple, payment_status_history(docs).collect()), key=lambda r: r[:2]) == [
        ("u", 0, False, day(0), day(2)), ("u", 2, True, day(2), day(3)), ("u", 3, None, day(3), None), ("v", 1, None, day(1), None)]


def test_invalid_documents_are_set_aside(spark):
    # Truncated and padded bodies made up for the test.
    docs = _docs(spark, [(1, D1, '{"a": {"success": true}}'), (2, D2, '{"a": {"success": fal'),
                         (3, D3, '{"a": {"success": false}} trailing'), (4, D3, '[{"a": 1}]')])
    assert {r["doc_id"] for r in payment_entries(docs).collect()} == {1}
    stats = spark.createDataFrame([], "doc_id long, fetched_at timestamp_ntz, body string")
    bad = malformed_documents(docs, stats).collect()
    assert sorted((r["source"], r["doc_id"]) for r in bad) == [("payment_docs", 2), ("payment_docs", 3),
                                                                ("payment_docs", 4)]


def test_payment_state_newest_document_then_first_entry(spark):
    docs = _docs(spark, [
        (1, D1, '{"u": {"success": false}, "w": {"success": true}}'),
        (2, D2, '{"u": {"success": true}, "u": {"success": false}, "U": {"success": false}}'),
        (3, D3, '{"w": {"success": null}, "x": {"success": tru'),
        (4, D2, '{"w": {"success": null}}'),
    ])
    got = {r["uuid"]: (r["success"], r["doc_id"]) for r in payment_state(docs).collect()}
    # Document 3 is truncated and counts for nothing; document 4 ties with 2 on time and wins on id.
    assert got == {"u": (True, 2), "U": (False, 2), "w": (None, 4)}


def test_payment_status_changes_count_null_as_a_value(spark):
    docs = _docs(spark, [(1, D1, '{"u": {"success": false}, "v": {"success": true}}'),
                         (2, D2, '{"u": {"success": true}, "v": {"success": true}}'),
                         (3, D3, '{"u": {"success": null}, "w": {"success": true}}')])
    got = {r["uuid"]: (r["n_docs"], r["first_success"], r["last_success"], r["n_changes"])
           for r in payment_status_changes(docs).collect()}
    assert got == {"u": (3, False, None, 2), "v": (2, True, True, 0)}


def _series(v):
    return [{"v": x} for x in v]


def _stat(spark, rows):
    return spark.createDataFrame(
        [(i, ts, json.dumps(body) if not isinstance(body, str) else body) for i, ts, body in rows],
        "doc_id long, fetched_at timestamp_ntz, body string")


def _download(data, dates=("2020-03-12", "2020-03-13", "2020-03-14")):
    return {"stat_struct": {"dates": list(dates), "data": data}}


def _region(name, population, cases, cured, deaths=None, **extra):
    entry = {"info": {"name": name, "population": population}, "cases": _series(cases), "cured": _series(cured)}
    if deaths is not None:
        entry["deaths"] = _series(deaths)
    entry.update(extra)
    return entry


def test_ragged_series_follow_the_date_axis(spark):
    data = {
        "1": _region("A", 100, [1, 2], [0, 1, 2, 9], []),
        "2": _region("B", 100, [5, 6, 7], [0, 0, 0], [1]),
        "3": _region("C", 25_000_000, [1, 1, 1], [0, 0, 0], [0, 0, 0]),
        "4": _region("Country", 25_000_001, [9, 9, 9], [9, 9, 9], [9, 9, 9]),
    }
    data["2"]["cases"][1] = {"v": None}
    rows = regional_series(_stat(spark, [(1, D1, _download(data))])).collect()
    got = {(r["region"], r["date"]): (r["infected"], r["recovered"], r["dead"]) for r in rows}
    assert got[("A", "2020-03-12")] == (1, 0, 0)
    assert got[("A", "2020-03-13")] == (2, 1, 0)
    assert got[("A", "2020-03-14")] == (None, 2, None)
    assert [got[("B", d)] for d in ("2020-03-12", "2020-03-13", "2020-03-14")] == [(5, 0, 1), (None, 0, None),
                                                                                  (7, 0, None)]
    assert ("C", "2020-03-12") in got
    assert not any(region == "Country" for region, _ in got)
    assert len(rows) == 9


def test_published_series_keeps_line_breaks_and_reports_invalid_downloads(spark, scratch):
    # A region name with every special character, and a truncated body, made up for the test.
    name = 'North\n"East", upper'
    docs = _stat(spark, [(1, D1, _download({"1": _region(name, 100, [1, 2, 3], [0, 0, 0], [])})), (2, D2, '{"stat_struct": ')])
    rows = publish_regional_series(spark, docs, f"{scratch}/series").collect()
    assert [(r["region"], r["infected"]) for r in rows] == [(name, 1), (name, 2), (name, 3)]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/series/rejected").collect()] == [(2, None, "body")]


def test_required_fields_and_the_newest_usable_download(spark):
    good = _download({"1": _region("A", 100, [1, 2, 3], [0, 0, 0], [])})
    broken = _download({"1": _region("A", 100, [], [0, 0, 0]), "2": _region(None, None, [1], [1], [1]),
                        "3": _region("Big", 30_000_000, [], [])})
    no_dates = {"stat_struct": {"data": {"1": _region("A", 1, [1], [1], [1])}}}
    docs = _stat(spark, [(1, D1, good), (2, D2, broken), (3, D3, no_dates), (4, D3, '{"stat_struct": {"dates": [')])
    got = sorted((r["doc_id"], r["region_id"] or "", r["field"]) for r in required_fields(docs).collect())
    assert got == [(2, "1", "cases"), (2, "1", "deaths"), (2, "2", "info.name"), (2, "2", "info.population"),
                   (3, "", "stat_struct.dates")]
    rows = regional_series(docs).collect()
    assert {r["infected"] for r in rows} == {1, 2, 3}


def test_repeated_region_key_counts_once_at_first_occurrence(spark):
    body = ('{"stat_struct": {"dates": ["2020-03-12"], "data": {'
            '"1": {"info": {"name": "First", "population": 5}, "cases": [{"v": 1}], "cured": [{"v": 0}], "deaths": []},'
            '"1": {"info": {"name": "Second", "population": 5}, "cases": [{"v": 2}], "cured": [{"v": 0}], "deaths": []}'
            '}}}')
    docs = _stat(spark, [(1, D1, body)])
    entries = region_report(docs).collect()
    assert [(r["region_id"], r["name"], r["n_cases"], r["kept"]) for r in entries] == [("1", "First", 1, True)]
    assert [(r["region"], r["infected"]) for r in regional_series(docs).collect()] == [("First", 1)]


def test_snapshots_take_each_days_last_usable_download(spark):
    early = _download({"1": _region("A", 1, [1, 1, 1], [0, 0, 0], [])})
    late = _download({"1": _region("A", 1, [2, 2, 2], [0, 0, 0], [])})
    broken = _download({"1": _region("A", 1, [], [0, 0, 0])})
    docs = _stat(spark, [(1, D1, early), (2, D1 + dt.timedelta(hours=5), late),
                         (3, D1 + dt.timedelta(hours=9), broken), (4, D2, early)])
    got = {(r["snapshot_date"], r["infected"]) for r in series_snapshots(docs).collect()}
    assert got == {(dt.date(2020, 6, 1), 2), (dt.date(2020, 6, 2), 1)}


def test_daily_job_publishes_current_and_dated_extracts(spark, scratch):
    import glob

    from feedmart.plans.series import publish_regional_series
    docs = _stat(spark, [(1, D1, _download({"1": _region("A, \"quoted\"", 1, [1, 2, 3], [0, 0, 0], [])})),
                         (2, D2, _download({"1": _region("A", 1, [], [0, 0, 0])}))])
    rows = publish_regional_series(spark, docs, scratch).collect()
    assert [r["infected"] for r in rows] == [1, 2, 3]
    assert rows[0]["region"] == 'A, "quoted"'
    header = open(sorted(glob.glob(f"{scratch}/current/part-*.csv"))[0], encoding="utf-8").readline().strip()
    assert header == "date,infected,recovered,dead,region"
    assert glob.glob(f"{scratch}/daily/snapshot_date=2020-06-01/part-*.csv")
    rejected = sorted((r["doc_id"], r["field"]) for r in spark.read.parquet(f"{scratch}/rejected").collect())
    assert rejected == [(2, "cases"), (2, "deaths")]


def test_documents_read_from_files_give_the_same_entries(spark, tmp_path):
    # Made-up deliveries, one of them spread over lines and one broken.
    bodies = ['{"a": {"success": true}, "b": {"success": null}}', '{"a":\n {"success": false}}\n', '{"a": ']
    for k, body in enumerate(bodies):
        (tmp_path / f"{k}.json").write_text(body, encoding="utf-8")
    table = spark.createDataFrame([(k, dt.datetime(2020, 6, 1), b) for k, b in enumerate(bodies)],
                                  "doc_id long, delivered_at timestamp_ntz, body string")
    files = read_documents(spark, str(tmp_path))
    found, expected = (sorted(map(tuple, payment_entries(d).select("uuid", "pos", "success").collect()), key=repr)
                       for d in (files, table))
    assert found == expected and len(found) == 3
    assert files.select("doc_id").distinct().count() == 3
