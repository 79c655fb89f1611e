"""The running scan gives the same rows whether each key lies in one block or in many, and its
blocks stay even whatever the keys and times are."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoal.operators import scan
from shoal.operators.scan import Running, block_of, running_aggregates
from shoal.operators.segments import count_groups, count_window_average, split_on_marker
from shoal.operators.windows import window_join
from shoal.plans import fish, keyed, markers, ranking
from shoal.steps import clear_steps
from shoal.tables import read_table


@pytest.fixture(scope="module")
def routed(spark, sf001):
    return fish.routed_fish(read_table(spark, sf001, "fish_lines"),
                            read_table(spark, sf001, "topic_messages")).cache()


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("branch", [fish.second_route_max, fish.third_route_fold,
                                    fish.third_route_max, fish.third_route_max_by])
def test_running_branches_blocked(routed, branch):
    assert _rows(branch(routed, blocks=40)) == _rows(branch(routed, blocks=1))


def test_count_groups_blocked(spark, sf001):
    rows = keyed.accepted_pairs(read_table(spark, sf001, "keyed_lines"))
    plain = count_groups(rows, "key", "value", [F.col("seq")])
    blocked = count_groups(rows, "key", "value", [F.col("seq")], blocks=30)
    assert _rows(blocked) == _rows(plain)


def test_marker_segments_blocked(spark, sf001):
    rows = markers.accepted_markers(read_table(spark, sf001, "marker_lines"))
    assert _rows(split_on_marker(rows, blocks=20)) == _rows(split_on_marker(rows, blocks=1))
    keyed_rows = rows.filter("channel IS NOT NULL")
    assert _rows(split_on_marker(keyed_rows, keys=["channel"], blocks=40)) == \
        _rows(split_on_marker(keyed_rows, keys=["channel"]))


def test_late_flags_blocked(spark, sf001):
    lines = read_table(spark, sf001, "fish_lines")
    checked = fish.validate_fish(fish.socket_lines(lines)).filter("accepted")
    rows = checked.select(F.col("position").alias("seq"), "ts", "name")
    micros = F.unix_micros("ts")
    plain = running_aggregates(rows, [], [F.col("seq")], [Running("m", "max", micros)], blocks=1)
    blocked = running_aggregates(rows, [], [F.col("seq")], [Running("m", "max", micros)], blocks=30)
    assert _rows(blocked) == _rows(plain)


def test_blocks_are_even_for_a_burst_of_one_key(spark):
    # Made up: almost all rows have one key and one second, and one row comes a year later.
    burst = spark.range(20_000).selectExpr("id AS seq", "'k' AS key", "0L AS t")
    rows = burst.unionByName(spark.sql("SELECT 20000L AS seq, 'k' AS key, 31536000L AS t"))
    out = running_aggregates(rows, ["key"], [F.col("t"), F.col("seq")],
                             [Running("n", "sum", F.lit(1).cast("bigint"))], blocks=10)
    assert out.filter("n != seq + 1").count() == 0
    sizes = rows.groupBy(block_of(rows, ["t", "seq"], 10)).count()
    assert max(r["count"] for r in sizes.collect()) < 2 * 20_001 / 10


@pytest.mark.parametrize("t", ["id", "id * id", "id DIV 700", "IF(id % 3 = 0, 5000, id)", "-id", "0"])
def test_many_blocks_are_even_and_in_order(spark, monkeypatch, t):
    monkeypatch.setattr(scan, "LIMITS", 16)
    rows = spark.range(12_000).selectExpr(f"CAST({t} AS BIGINT) AS t", "id AS seq")
    for blocks in (5, 16, 64):
        held = rows.withColumn("block", block_of(rows, ["t", "seq"], blocks)).orderBy("t", "seq").collect()
        numbers = [r.block for r in held]
        assert numbers == sorted(numbers)
        assert max(Counter(numbers).values()) < 3 * 12_000 / min(blocks, 16)


def test_building_a_running_aggregate_writes_nothing(spark, tiny):
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(folder.rglob("*"))
    routed = fish.multi_stream_routes(spark, tiny)
    for branch in (fish.second_route_max, fish.third_route_fold, fish.third_route_max_by):
        assert branch(routed).count() > 0
    assert set(folder.rglob("*")) == before


def test_saved_steps_can_be_cleared(spark, tiny):
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    assert ranking.page_rank(spark, tiny, iterations=2).count() > 0
    assert list(folder.glob("steps-*/*"))
    clear_steps(spark)
    assert not list(folder.glob("steps-*/*"))


def test_blocks_by_times_truth_values_and_names(spark, monkeypatch):
    monkeypatch.setattr(scan, "LIMITS", 4)
    monkeypatch.setattr(scan, "BLOCK_ROWS", 50)
    rows = spark.range(600).selectExpr("id % 2 AS key", "timestamp_seconds(id % 3) AS ts", "id % 5 = 0 AS flag",
                                       "lpad(id, 4, '0') AS name").repartition(4)
    got = running_aggregates(rows, ["key"], ["ts", "flag", "name"], [Running("n", "sum", F.lit(1).cast("bigint"))]).collect()
    for key in (0, 1):
        own = sorted((r for r in got if r.key == key), key=lambda r: (r.ts, r.flag, r.name))
        assert [r.n for r in own] == list(range(1, 301))


def test_no_task_makes_all_pairs_of_a_busy_name(spark):
    # Made up: one name has a third of the rows, all in one window.
    rows = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 'busy', concat('n', id)) AS name", "timestamp_seconds(id % 7) AS ts")
    pairs = window_join(rows, rows, "name", "ts", "20 seconds", {
        "name": F.col("l.name"), "a": F.col("l.id"), "b": F.col("r.id")}, cell_rows=100)
    assert pairs.select("a", "b").distinct().count() == pairs.count() == 1000 ** 2 + 2000
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        made = window_join(rows, rows, "name", "ts", "20 seconds", {"name": F.col("l.name")}, cell_rows=100)
        tasks = made.filter("name = 'busy'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(tasks) > 1 and max(r["count"] for r in tasks) < 0.5 * 1000 ** 2


def test_no_window_holds_all_raw_rows(spark, sf001):
    plan = markers.marker_segments(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # The only single partition holds one summary row per block.
    assert plan.count("SinglePartition") <= 1 and "Join" in plan


@pytest.mark.parametrize("value", [2 ** 63 - 1, -2 ** 63])
def test_averages_at_the_ends_of_the_64_bit_range(spark, value):
    rows = spark.createDataFrame([(1, k, value) for k in range(3)], "key long, seq long, value long")
    assert count_window_average(rows, "key", "value", [F.col("seq")]).first().average == value
