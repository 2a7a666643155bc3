"""CSV readers keep NULL apart from empty text, and keep quotes, separators and line breaks."""

import datetime
import math
import tempfile

from textsignal.sources.csv_io import read_forum_csv, read_headline_csv


def test_forum_csv_round_trip_of_odd_values(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    # Invented rows: a quoted field holding the separator, doubled quotes, a tab and a line break.
    text = (
        "_c0¥id¥title¥comment¥timestamp¥time_key¥sp500¥tesla\n"
        '1¥"abc"¥""¥" pad ""q"" ¥ x\nline2\t "¥2021-01-02T03:04:05.123456Z¥"2021010203"¥NaN¥\n'
        '2¥"abd"¥¥"émoji 🚀, ¥"¥¥"2021010204"¥-1.25¥0.0\n'
    )
    with open(f"{folder}/posts.csv", "w", encoding="utf-8") as handle:
        handle.write(text)
    rows = sorted(read_forum_csv(spark, f"{folder}/posts.csv").collect())
    first, second = rows
    assert first["title"] == "" and second["title"] is None
    assert first["comment"] == ' pad "q" ¥ x\nline2\t '
    assert first["timestamp"] == datetime.datetime(2021, 1, 2, 3, 4, 5, 123456)
    assert math.isnan(first["sp500"]) and first["tesla"] is None
    assert second["comment"] == "émoji 🚀, ¥" and second["timestamp"] is None
    assert second["sp500"] == -1.25


def test_headline_csv_with_explicit_schema(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    header = "edition,date,label," + ",".join(f"top{i}" for i in range(1, 26))
    line = 'ED1,2015-09-17 ,1,"b\'Oil, gas\'",""' + "," * 23
    with open(f"{folder}/h.csv", "w", encoding="utf-8") as handle:
        handle.write(header + "\n" + line + "\n")
    row = read_headline_csv(spark, f"{folder}/h.csv").first()
    assert row["date"] == "2015-09-17 " and row["label"] == 1
    assert row["top1"] == "b'Oil, gas'" and row["top2"] == "" and row["top3"] is None
