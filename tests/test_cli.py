"""The command-line entry point."""

from fareweather.__main__ import available, main


def test_lists_queries_but_not_input_readers():
    names = available()
    assert "trip_summary_per_hour" in names and "peak_hours" in names
    assert "raw_trips" not in names and "fact" not in names


def test_writes_a_query_result(spark, sf0001, scratch):
    assert main(["trip_quality_summary", sf0001, "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").first()["total_trips"] > 0


def test_explain_prints_the_plan(sf0001, capsys):
    assert main(["trip_summary_per_hour", sf0001, "--explain"]) == 0
    out = capsys.readouterr().out
    assert "Physical Plan" in out and "BroadcastHashJoin" in out
