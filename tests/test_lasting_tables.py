"""Tables that jobs keep up to date over several runs."""

import datetime as dt
import os

from replaywatch.plans.call_table import call_table_job
from replaywatch.plans.calls import call_logging
from replaywatch.schema import CALLS_SCHEMA, LOG_SCHEMA

MIDNIGHT = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)


def _files(table):
    return {os.path.join(folder, name) for folder, _, names in os.walk(table) for name in names if name.endswith(".parquet")}


def test_call_table_rewrites_only_dates_whose_calls_changed(spark, tmp_path):
    # made-up records around midnight: (key, seconds after it, action)
    records = [("a", -30, "REQUEST"), ("a", -29, "RESPONSE"), ("b", 50, "REQUEST"), ("c", 86_500, "REQUEST")]
    table = str(tmp_path / "calls")

    def run(name, records):
        rows = [(key, MIDNIGHT + dt.timedelta(seconds=s), "/p", action, {}, f"body {i}", 200 if action == "RESPONSE" else None,
                 "commit.log", 0, i) for i, (key, s, action) in enumerate(records)]
        folder = str(tmp_path / name)
        spark.createDataFrame(rows + rows[:1], LOG_SCHEMA).write.parquet(f"{folder}/commit_log.parquet")
        found = sorted((str(row.call_date), row.key, row.requests, row.responses, row.latency_ms, row.body)
                       for row in call_table_job(spark, folder, target=table).collect())
        return found, _files(table)

    first, files = run("first", records)
    assert first == [("2024-03-04", "a", 1, 1, 1000, "body 0"), ("2024-03-05", "b", 1, 0, None, "body 2"),
                     ("2024-03-06", "c", 1, 0, None, "body 3")]
    assert run("again", records) == (first, files)
    # a late record joins b's call to one that began before midnight: one date grows, the other loses its call
    late, later_files = run("late", [*records, ("b", -5, "REQUEST")])
    assert late == [first[0], ("2024-03-04", "b", 2, 0, None, "body 4"), first[2]]
    assert {f for f in files if "2024-03-06" in f} == {f for f in later_files if "2024-03-06" in f}


def test_call_logging_appends_each_batch_once(spark, tmp_path):
    def batch(name, first, n):
        # made-up recorded calls for the test; one without a path
        rows = [(i, "ab", i, MIDNIGHT, "" if i == 2 else "/p?delay=1", None, 0, False, 5) for i in range(first, first + n)]
        folder = str(tmp_path / name)
        spark.createDataFrame(rows, CALLS_SCHEMA).write.parquet(f"{folder}/api_calls.parquet")
        return folder

    target = str(tmp_path / "log")
    one, two = batch("one", 1, 3), batch("two", 4, 2)
    assert call_logging(spark, one, target).count() == 4
    assert call_logging(spark, two, target).count() == 8
    keys = [row.key for row in call_logging(spark, one, target).where("action = 'REQUEST'").collect()]
    assert sorted(keys) == ["ID_ab_1", "ID_ab_3", "ID_ab_4", "ID_ab_5"]
    assert call_logging(spark, one, target, batch="by hand").count() == 12
