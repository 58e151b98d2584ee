"""Jobs built on running values in parts: drift between batches, and partitions of nearly equal size."""

import heapq
import os
import random
from collections import Counter, defaultdict

import pytest

from compare import differences, duck
from pairflow.operators.packing import deal, plan_partitions
from pairflow.operators.running import in_parts, running
from pairflow.plans import numbers, pairs, records


@pytest.fixture
def small_parts(spark):
    """Keep Spark from joining the small parts of a test into one."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_running_values_across_parts(spark, small_parts):
    rnd = random.Random(3)
    rows = [(rnd.choice(["hot", "hot", "hot", "a", None]), i, rnd.randint(-5, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, i bigint, x bigint").repartition(4)
    found = running(in_parts(df, ["i"]), ["g"], ["i"], sums={"total": "x"}, latest={"last": "x"}).collect()
    assert len({r["part"] for r in found}) > 1 and len(found) == len(rows)
    total, last = Counter(), {}
    for r in sorted(found, key=lambda r: r["i"]):
        assert (r["total"], r["last"]) == (total[r["g"]], last.get(r["g"]))
        total[r["g"]] += r["x"]
        last[r["g"]] = r["x"]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_drift(spark, data_root, tables, small_parts):
    tables_dir = os.path.join(data_root, tables)
    found = numbers.batch_drift(spark, tables_dir)
    assert not (wrong := differences(found.drop("at_n"), duck(tables_dir), numbers.BATCH_DRIFT_SQL)), wrong
    values = [(r["batch"], r["n"]) for r in numbers._numbers(spark, tables_dir).where("n IS NOT NULL").collect()]
    for r in found.collect()[:10]:
        own = [n <= r["at_n"] for b, n in values if b == r["batch"]]
        rest = [n <= r["at_n"] for b, n in values if b != r["batch"]]
        assert abs(sum(own) / len(own) - sum(rest) / len(rest)) == pytest.approx(r["drift"])


def test_value_history_across_parts(spark, data_root, small_parts):
    tables_dir = os.path.join(data_root, "odd")
    found = differences(records.value_history(spark, tables_dir), duck(tables_dir), records.VALUE_HISTORY_SQL)
    assert not found, found


def test_drift_of_one_batch_and_of_none(spark):
    one = spark.createDataFrame([(None, 3), (None, 3), (None, 4), ("x", None)], "batch string, n bigint")
    assert [tuple(r) for r in numbers.drift(one, "batch", "n").collect()] == [(None, 3, None, None, None)]
    assert numbers.drift(one.limit(0), "batch", "n").count() == 0


def test_dealing_equals_one_item_at_a_time():
    rnd = random.Random(4)
    for _ in range(200):
        loads = [rnd.randint(0, 40) for _ in range(rnd.randint(1, 6))]
        size, items = rnd.randint(1, 9), rnd.randint(1, 30)
        heap = list(loads)
        heapq.heapify(heap)
        for _ in range(items):
            heapq.heappush(heap, heapq.heappop(heap) + size)
        counts = deal(loads, size, items)
        assert sum(counts) == items and sorted(a + size * n for a, n in zip(loads, counts)) == sorted(heap)


def check_plan(rows, freqs, partitions):
    assert {r["key"]: r["freq"] for r in rows} == freqs and len(rows) == len(freqs)
    load, least = Counter({i: 0 for i in range(partitions)}), defaultdict(lambda: float("inf"))
    for r in rows:
        load[r["partition"]] += r["freq"]
        least[r["partition"]] = min(least[r["partition"]], r["freq"])
    assert set(load) == set(range(partitions))
    assert all(load[i] - min(load.values()) <= least[i] for i in least)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("partitions", [1, 16])
def test_partition_plan(spark, data_root, tables, partitions, small_parts):
    tables_dir = os.path.join(data_root, tables)
    freqs = {r["key"]: r["freq"] for r in pairs.count_by_key(spark, tables_dir).collect()}
    check_plan(pairs.partition_plan(spark, tables_dir, partitions).collect(), freqs, partitions)


def test_fewer_keys_than_partitions(spark):
    df = spark.createDataFrame([("a",)] * 5 + [("b",), (None,)], "key string")
    check_plan(plan_partitions(df, "key", 8).collect(), {"a": 5, "b": 1, None: 1}, 8)
    assert plan_partitions(df.limit(0), "key", 8).count() == 0
