"""The consumer's text lines."""

import datetime

from pyspark.sql import functions as F

from spillway.functions.render import timestamp_text
from spillway.operators import project


def test_people_lines_render_null_as_empty(spark):
    df = spark.createDataFrame([("Ada", "t", None, "dev", "i"), (None, None, None, None, None)],
                               "name string, timestamp string, country string, job string, image string")
    s = [r.line for r in project.with_people_sentence(df).collect()]
    assert s == ["The Person Ada is adult (job dev)", "The Person  is adult (job )"]
    r = [r.line for r in project.with_people_received(df).collect()]
    assert r[0] == "Received: Name=Ada, Timestamp=t, Country=, Job=dev, Image=i"


def test_event_line_and_timestamp_text(spark):
    schema = ("event_store_id string, event_name string, item_number string, item_type string, user_id int, "
              "user_login string, node_id int, node_code string, created_at timestamp")
    rows = [
        ("e1", "click", "7", "A", -5, "u", 2, "N", datetime.datetime(2024, 1, 1, 0, 0, 7, 179575)),
        (None, None, None, None, None, None, None, None, None),
        ("", "", "", "", 0, "", 0, "", datetime.datetime(1970, 1, 1)),
        ("", "", "", "", 0, "", 0, "", datetime.datetime(1969, 12, 31, 23, 59, 59, 500000)),
    ]
    lines = [r.line for r in project.with_event_received(spark.createDataFrame(rows, schema)).collect()]
    assert lines[0] == ("Received: Event Store ID=e1, Event Name=click, Item Number=7, Item Type=A, User ID=-5, "
                        "User Login=u, Node Code=N, Created At=seconds: 1704067207\nnanos: 179575000\n")
    assert lines[1].endswith("User ID=0, User Login=, Node Code=, Created At=")
    assert lines[2].endswith("Created At=")
    assert lines[3].endswith("Created At=seconds: -1\nnanos: 500000000\n")


def test_raw_timestamp_text(spark):
    df = spark.createDataFrame([(1, 5), (0, 7), (3, 0), (0, 0)], "s long, n int")
    got = [r[0] for r in df.select(timestamp_text(F.col("s"), F.col("n"))).collect()]
    assert got == ["seconds: 1\nnanos: 5\n", "nanos: 7\n", "seconds: 3\n", ""]
