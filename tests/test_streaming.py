"""Streams against their batch twins, over several micro-batches and a restart."""
from pyspark.sql import functions as F

from lakeshore.plans import events
from lakeshore.sources.readers import read_table
from lakeshore.streaming import events as streams


def _land(archive, folder, files):
    (archive.where(F.col("source_file").isin(files)).repartition("source_file")
     .write.mode("append").partitionBy("source_file").option("compression", "gzip").json(folder))


def test_ingest_and_counts_survive_a_restart(spark, sf001, scratch):
    archive = read_table(spark, sf001, "event_archive")
    files = sorted(r.source_file for r in archive.select("source_file").distinct().collect())
    landing = f"{scratch}/landing"
    half = len(files) // 2
    _land(archive, landing, files[:half])
    table, ckpt = f"{scratch}/clean", f"{scratch}/ckpt"
    per_hour, hour_ckpt = f"{scratch}/per_hour", f"{scratch}/hour_ckpt"

    def run():
        streams.ingest(spark, landing, table, ckpt, files_per_trigger=20)
        raw = streams.archive_stream(spark, landing, 20)
        streams.running_result(streams.events_per_hour(streams.clean_stream(raw)), per_hour, hour_ckpt)

    run()
    _land(archive, landing, files[half:])   # later files, including late re-deliveries
    run()
    run()                                  # nothing new: nothing repeated
    batch = events.clean_events(events.flat_events(archive))
    got = streams.read_ingested(spark, table).select(*batch.columns)
    assert sorted(got.collect(), key=str) == sorted(batch.collect(), key=str)
    want_hours = events.events_per_hour_by_type(batch)
    assert sorted(streams.current_result(spark, per_hour).collect(), key=str) == sorted(want_hours.collect(), key=str)


def test_ingest_counts_unreadable_lines_and_reads_file_names(spark, scratch):
    import gzip
    import json
    import os
    landing = f"{scratch}/flat_landing"
    os.makedirs(landing)
    # made-up archive lines for the test, one of them unreadable
    good = {"id": "1", "type": "PushEvent", "created_at": "2026-03-01T00:10:00Z",
            "actor": {"id": 7, "login": "a"}, "repo": {"id": 9, "name": "r"},
            "payload": {"commits": [{"message": "Fix bug #1"}]}, "public": True}
    with gzip.open(f"{landing}/2026-03-01-0.json.gz", "wt") as f:
        f.write(json.dumps(good) + "\n")
        f.write("{not json\n")
    with gzip.open(f"{landing}/2026-03-01-1.json.gz", "wt") as f:
        f.write(json.dumps(dict(good, id="2", created_at="2026-03-01T01:00:00Z")) + "\n")
    raw = streams.archive_stream(spark, landing)
    files = (raw.writeStream.format("memory").queryName("archive_names")
             .trigger(availableNow=True).start())
    files.awaitTermination()
    names = {r.source_file for r in spark.sql("SELECT source_file FROM archive_names").collect()}
    assert names == {"2026-03-01-0.json.gz", "2026-03-01-1.json.gz"}
    query = streams.ingest(spark, landing, f"{scratch}/t", f"{scratch}/c")
    seen = [p.observedMetrics.get("archive_lines") for p in query.recentProgress]
    unreadable = sum(m["unreadable"] for m in seen if m is not None)
    readable = sum(m["readable"] for m in seen if m is not None)
    assert (unreadable, readable) == (1, 2)
    assert sorted(r.id for r in streams.read_ingested(spark, f"{scratch}/t").collect()) == ["1", "2"]
    rejects = [(r.source_file, r.unreadable) for r in streams.read_rejects(spark, f"{scratch}/t_rejects").collect()]
    assert rejects == [("2026-03-01-0.json.gz", 1)]


def test_watermarked_windows_emit_closed_windows_once(spark, scratch):
    import datetime as dt
    import gzip
    import json
    import os
    landing = f"{scratch}/wm_landing"
    os.makedirs(landing)

    def land(name, times):
        # made-up archive lines for the test
        with gzip.open(f"{landing}/{name}.json.gz", "wt") as f:
            for i, t in enumerate(times):
                f.write(json.dumps({"id": f"{name}-{i}", "type": "PushEvent", "created_at": t}) + "\n")

    table, ckpt = f"{scratch}/wm", f"{scratch}/wm_ckpt"

    def run():
        raw = streams.archive_stream(spark, landing, files_per_trigger=1)
        counts = streams.windowed_counts(streams.clean_stream(raw), "1 hour", "30 minutes", by_type=True)
        streams.closed_windows(counts, table, ckpt, state_partitions=2)

    land("a", ["2026-03-01T10:05:00Z", "2026-03-01T10:59:59Z"])
    land("b", ["2026-03-01T12:10:00Z"])
    run()
    land("c", ["2026-03-01T10:30:00Z",            # too late: behind the watermark, dropped
               "2026-03-01T14:00:00Z"])
    run()
    got = {(r.window_start, r["count"]) for r in spark.read.parquet(table).collect()}
    assert got == {(dt.datetime(2026, 3, 1, 10), 2), (dt.datetime(2026, 3, 1, 12), 1)}
