"""Streaming jobs over kv_pairs cut into arrival files, stopped and resumed part-way."""

import datetime as dt
import os
import shutil

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import differences, duck
from pairflow.streaming import keyed

PIECES = 6


@pytest.fixture(scope="module")
def arrivals(spark, data_root, tmp_path_factory):
    """kv_pairs of sf0.01 as PIECES files in stored order, each a contiguous run of rows."""
    src = os.path.join(data_root, "sf0.01", "kv_pairs.parquet")
    folder = tmp_path_factory.mktemp("arrivals")
    con = duckdb.connect()
    total = con.execute(f"SELECT count(*) FROM read_parquet('{src}')").fetchone()[0]
    step = -(-total // PIECES)
    for i in range(PIECES):
        con.execute(
            f"COPY (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER () - 1 AS rn FROM read_parquet('{src}')) "
            f"WHERE rn >= {i * step} AND rn < {(i + 1) * step}) TO '{folder}/part-{i:03d}.parquet' (FORMAT PARQUET)"
        )
    return str(folder), src


def _deliver(arrivals_dir, into, upto):
    """Copy the first ``upto`` files, with increasing modification times.

    A file stream takes new files oldest first, so the times fix the arrival order.
    """
    os.makedirs(into, exist_ok=True)
    base = 1_700_000_000
    for i, name in enumerate(sorted(os.listdir(arrivals_dir))[:upto]):
        target = os.path.join(into, name)
        if not os.path.exists(target):
            shutil.copy(os.path.join(arrivals_dir, name), target)
            os.utime(target, (base + 10 * i, base + 10 * i))


def _run_in_two_goes(spark, job, arrivals, tmp_path):
    folder, _ = arrivals
    inbox, sink, ckpt = (str(tmp_path / d) for d in ("inbox", "sink", "ckpt"))
    _deliver(folder, inbox, PIECES // 2)
    job(spark, inbox, sink, ckpt, max_files_per_trigger=1)
    _deliver(folder, inbox, PIECES)
    return job(spark, inbox, sink, ckpt, max_files_per_trigger=1), inbox, sink, ckpt


def _sql_over(src, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW kv_pairs AS SELECT * FROM read_parquet('{src}')")
    return con


def test_counts_survive_restart(spark, arrivals, tmp_path):
    result, *_ = _run_in_two_goes(spark, keyed.count_job, arrivals, tmp_path)
    assert not differences(result, _sql_over(arrivals[1], ""), keyed.STREAM_COUNTS_SQL)


def test_rerun_without_new_files_changes_nothing(spark, arrivals, tmp_path):
    result, inbox, sink, ckpt = _run_in_two_goes(spark, keyed.count_job, arrivals, tmp_path)
    again = keyed.count_job(spark, inbox, sink, ckpt, max_files_per_trigger=1)
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)


def test_dedup_totals_survive_restart_and_reapplied_batches(spark, arrivals, tmp_path):
    result, inbox, sink, ckpt = _run_in_two_goes(spark, keyed.dedup_sum_job, arrivals, tmp_path)
    con = _sql_over(arrivals[1], "")
    assert not differences(result, con, keyed.KEY_TOTALS_SQL)
    # The first batch is delivered again under a new name: totals must not move.
    first = sorted(os.listdir(inbox))[0]
    shutil.copy(os.path.join(inbox, first), os.path.join(inbox, "again-" + first))
    os.utime(os.path.join(inbox, "again-" + first), (1_800_000_000, 1_800_000_000))
    again = keyed.dedup_sum_job(spark, inbox, sink, ckpt, max_files_per_trigger=1)
    assert not differences(again, con, keyed.KEY_TOTALS_SQL)


def test_latest_word_never_overwritten_by_late_rows(spark, arrivals, tmp_path):
    result, *_ = _run_in_two_goes(spark, keyed.latest_word_job, arrivals, tmp_path)
    assert not differences(result, _sql_over(arrivals[1], ""), keyed.LATEST_WORDS_SQL)


def test_window_counts_within_lateness_bounds(spark, arrivals, tmp_path):
    result, *_ = _run_in_two_goes(spark, keyed.window_count_job, arrivals, tmp_path)
    src = arrivals[1]
    con = duckdb.connect()
    rows = con.execute(f"SELECT pair_id, key, ts FROM read_parquet('{src}')").fetchall()
    running, droppable = None, set()
    for i, (pid, key, ts) in enumerate(rows):
        if running is not None and ts < running - dt.timedelta(days=4):
            droppable.add(i)
        running = ts if running is None else max(running, ts)
    full, kept = {}, {}
    for i, (pid, key, ts) in enumerate(rows):
        w = (key, ts.replace(minute=0, second=0, microsecond=0))
        full.setdefault(w, set()).add(pid)
        if i not in droppable:
            kept.setdefault(w, set()).add(pid)
    got = {(r["key"], r["window_start"]): (r["n_pairs"], r["window_end"]) for r in result.collect()}
    assert len(got) == result.count()
    for w, pids in kept.items():
        assert w in got and got[w][0] >= len(pids), w
    for w, (n, end) in got.items():
        assert n <= len(full[w]) and end == w[1] + dt.timedelta(hours=1)


def test_job_follows_its_input(spark, tmp_path):
    """A replaced table starts afresh, an added file resumes, and the stored table has one row per key (made-up pairs)."""
    tables = tmp_path / "tables"
    folder = tables / "kv_pairs.parquet"
    folder.mkdir(parents=True)

    def put(name, keys, changed):
        import pandas as pd
        rows = pd.DataFrame({
            "pair_id": range(changed, changed + len(keys)), "key": keys, "value": 1, "word": "w",
            "seq": range(changed, changed + len(keys)), "ts": pd.Timestamp("2026-01-05")})
        rows.astype({"pair_id": "int64", "value": "int64", "seq": "int64", "ts": "datetime64[us]"}).to_parquet(folder / name)
        os.utime(folder / name, (1_700_000_000 + changed,) * 2)

    def counts():
        rows = keyed.streaming_count_by_key(spark, str(tables)).collect()
        assert len(rows) == len({r["key"] for r in rows})
        return {r["key"]: r["freq"] for r in rows}

    put("a.parquet", ["x", "x", None], 100)
    assert counts() == {"x": 2, None: 1}
    put("b.parquet", ["x", "y"], 200)
    assert counts() == {"x": 3, None: 1, "y": 1}
    assert counts() == {"x": 3, None: 1, "y": 1}
    put("a.parquet", ["z"], 150)
    assert counts() == {"x": 1, "y": 1, "z": 1}
    os.utime(folder / "a.parquet", (1_700_009_999,) * 2)
    windows = keyed.streaming_window_counts(spark, str(tables)).collect()
    assert sorted((r["key"], r["window_start"], r["n_pairs"]) for r in windows) == [
        ("x", dt.datetime(2026, 1, 5), 1), ("y", dt.datetime(2026, 1, 5), 1), ("z", dt.datetime(2026, 1, 5), 1)]


def test_windows_follow_the_stored_order_of_files(spark, tmp_path):
    """Made-up days 0, 10, .. 110 in files 0 to 11, the newest file modified first: no row is late, so each counts."""
    import pandas as pd
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for i in range(12):
        rows = pd.DataFrame({"pair_id": [i], "key": "k", "value": 1, "word": "w", "seq": [i], "ts": [pd.Timestamp("2026-01-05") + pd.Timedelta(days=10 * i)]})
        rows.astype({"value": "int64", "ts": "datetime64[us]"}).to_parquet(inbox / f"part-{i}.parquet")
        os.utime(inbox / f"part-{i}.parquet", (1_700_000_000 - 1_000_000 * i,) * 2)
    got = keyed.window_count_job(spark, str(inbox), str(tmp_path / "sink"), str(tmp_path / "ckpt"), max_files_per_trigger=1).collect()
    assert sorted((r["window_start"], r["n_pairs"]) for r in got) == [(dt.datetime(2026, 1, 5) + dt.timedelta(days=10 * i), 1) for i in range(12)]


def test_replayed_batch_changes_nothing(spark, tmp_path):
    from pairflow.streaming.runner import current_rows, merge_writer

    schema, path = "key string, n int", str(tmp_path / "totals")
    write = merge_writer(path, ["key"])
    for batch_id, rows in [(0, [("a", 1), (None, 1)]), (1, [("a", 2)]), (1, [("a", 2)]), (2, [(None, 5), ("b", 1)])]:
        write(spark.createDataFrame(rows, schema), batch_id)
    assert sorted(map(tuple, current_rows(spark, path, schema).collect()), key=str) == [("a", 2), ("b", 1), (None, 5)]


def test_windows_that_are_all_still_open(spark, tmp_path):
    """Two made-up rows within an hour: no window has closed when the stream ends."""
    rows = [(i, "k", i, "w", i, dt.datetime(2026, 1, 5, 10, 20 * i)) for i in range(2)]
    inbox, sink, ckpt = (str(tmp_path / d) for d in ("inbox", "sink", "ckpt"))
    spark.createDataFrame(rows, "pair_id bigint, key string, value bigint, word string, seq bigint, ts timestamp_ntz").coalesce(1).write.parquet(inbox)
    got = keyed.window_count_job(spark, inbox, sink, ckpt).collect()
    assert [(r["key"], r["window_start"].hour, r["n_pairs"]) for r in got] == [("k", 10, 2)]


def test_batch_rewrites_only_parts_with_changed_keys(spark, tmp_path):
    from pairflow.snapshots import newest, replaced_folders
    from pairflow.streaming.runner import current_rows, merge_writer

    schema, path = "key string, n int", str(tmp_path / "totals")
    write = merge_writer(path, ["key"], parts=8)
    write(spark.createDataFrame([(f"k{i}", 0) for i in range(100)], schema), 0)
    first = newest(spark, path)
    assert len(first.parts) == 8
    for batch_id in range(1, 5):
        before = newest(spark, path)
        opened = current_rows(spark, path, schema)
        write(spark.createDataFrame([("k7", batch_id)], schema), batch_id)
        after = newest(spark, path)
        assert sum(before.parts[p] != after.parts[p] for p in after.parts) == 1
        assert opened.where("key = 'k7'").first()["n"] == batch_id - 1  # readers of the version before still work
        assert len(replaced_folders(spark, path)) == 1
    write(spark.createDataFrame([], schema), 5)
    rows = {r["key"]: r["n"] for r in current_rows(spark, path, schema).collect()}
    assert rows == {f"k{i}": 4 if i == 7 else 0 for i in range(100)}
    assert not os.listdir(f"{path}-changes")


def test_batch_writes_one_file_for_each_part(spark, tmp_path):
    """A stream's session plans without adaptive execution; its many tasks must not each write every part."""
    from pairflow.streaming.runner import merge_writer

    path = tmp_path / "totals"
    write = merge_writer(str(path), ["key"], parts=4)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        write(spark.range(1000).select(F.col("id").cast("string").alias("key")).repartition(6), 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(list(path.glob("write=*/part=*/*.parquet"))) == 4


def test_pair_ids_are_kept_on_disk(spark, arrivals, tmp_path):
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    keyed.dedup_sum_job(spark, arrivals[0], str(tmp_path / "sink"), str(tmp_path / "ckpt"))
    assert "RocksDBStateStoreProvider" in (tmp_path / "ckpt" / "offsets" / "0").read_text()
    assert spark.conf.get(setting) == before
