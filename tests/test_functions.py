"""Column helpers, random draws, the work folder and the versioned store."""

import re
import tempfile

from pyspark.sql import functions as F

from roomscope.functions import draws, text
from roomscope.session import run_folder, work_dir
from roomscope.sources.store import current_commit, publish, read_published

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def test_uniform_draws_in_range_and_repeatable(spark):
    df = spark.range(5000).select(
        draws.uniform(3, "u", F.col("id")).alias("u"),
        draws.uniform_int(3, "i", F.col("id"), 3, 8).alias("i"),
        draws.uuid4_text(3, "id", F.col("id")).alias("uuid"),
    )
    rows = df.collect()
    assert all(0.0 <= r["u"] < 1.0 for r in rows)
    assert {r["i"] for r in rows} == set(range(3, 9))
    assert all(UUID4.match(r["uuid"]) for r in rows)
    assert len({r["uuid"] for r in rows}) == 5000
    assert sorted(rows) == sorted(df.repartition(7).collect())
    mean = sum(r["u"] for r in rows) / len(rows)
    assert abs(mean - 0.5) < 0.02


def test_shuffled_prefix_distinct(spark):
    values = ["a", "b", "c", "d", "e"]
    rows = spark.range(300).select(
        draws.shuffled_prefix(1, "s", F.col("id"), values, F.lit(4)).alias("s")).collect()
    assert all(len(r["s"]) == 4 and len(set(r["s"])) == 4 and set(r["s"]) <= set(values) for r in rows)
    assert len({tuple(r["s"]) for r in rows}) > 50


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [(" Wifi ,TV,,Wifi", ("Oslo", "Norway"), ["a", "b"]), ("", None, []), (None, ("X", None), None)],
        "amenities string, city struct<name:string,country:string>, items array<string>")
    rows = df.select(
        text.amenity_set_key(F.col("amenities")).alias("k"), text.place_label(F.col("city")).alias("p"),
        text.join_head(F.col("items"), 3).alias("h"),
    ).collect()
    assert [tuple(r) for r in rows] == [("TV,Wifi", "Oslo, Norway", "a, b"), ("", None, ""), (None, None, None)]


def test_work_dir_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert work_dir(spark) == configured.rstrip("/")
    a, b = run_folder(spark, "x"), run_folder(spark, "x")
    assert a != b and a.startswith(work_dir(spark))


def test_store_marks_and_latest_version(spark):
    root = tempfile.mkdtemp(prefix="marks-")
    assert current_commit(spark, root) is None
    publish(spark.createDataFrame([(1,)], "v int"), root, mark=3)
    publish(spark.createDataFrame([(2,)], "v int"), root, mark=4)
    path, mark = current_commit(spark, root)
    assert mark == 4 and read_published(spark, root).collect() == [(2,)]
