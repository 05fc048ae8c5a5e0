"""The watermarked report stream on made-up arrivals: late rows are left out
of closed windows only, and a restart from the checkpoint neither loses nor
repeats output."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from rollstats.operators import lateness
from rollstats.schema import REPORT_SCHEMA
from rollstats.streaming import reports as streams


def _rows(pub, *items):
    return [(dt.date.fromisoformat(d), m, "P", "Totaal", n, None, None, pub) for d, m, n in items]


BATCHES = [
    _rows(dt.datetime(2020, 7, 5), ("2020-07-01", "A", 10), ("2020-07-04", "A", 40)),
    _rows(dt.datetime(2020, 7, 6), ("2020-07-02", "A", 100)),
    _rows(dt.datetime(2020, 8, 2), ("2020-08-01", "Z", 1)),
]


def _run(spark, batches, job, flush_always=False):
    """Each batch starts the stream again from its checkpoint, also after a failure."""
    root = tempfile.mkdtemp(prefix="stream-test-")
    src, tables, ckpt = (os.path.join(root, p) for p in ("src", "tables", "ckpt"))
    for batch in batches:
        spark.createDataFrame(batch, REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        start = lambda: streams.start_report_stream(streams.read_report_files(spark, src), job, tables, ckpt, {"availableNow": True}).awaitTermination()
        try:
            start()
        except StreamingQueryException:
            start()
        if flush_always:
            streams.flush(spark, tables, job)
    closed = streams.read_closed(spark, tables, job).collect()
    streams.flush(spark, tables, job)
    return closed, streams.read_closed(spark, tables, job), tables


def test_late_row_counts_only_in_open_windows(spark):
    closed, flushed, _ = _run(spark, BATCHES, streams.rolling_statistics_job(delay_days=0))
    assert {str(r.window_end) for r in closed} == {"2020-07-01", "2020-07-02", "2020-07-03"}
    got = {(str(r.window_end), r.municipality): (r.n_days, r.cases_avg, r.cases_stddev)
           for r in flushed.where("municipality = 'A'").collect()}
    assert got[("2020-07-02", "A")] == (1, 10, 0)
    assert got[("2020-07-03", "A")] == (1, 10, 0)
    assert got[("2020-07-04", "A")] == (3, 50, 37)
    assert got[("2020-07-08", "A")] == (2, 70, 30)
    assert got[("2020-07-10", "A")] == (1, 40, 0)
    assert len(got) == 10


@pytest.mark.parametrize("job", [streams.rolling_statistics_job(delay_days=0), streams.daily_totals_job()])
def test_grouping_of_publications_changes_nothing(spark, job):
    together = [[row for batch in BATCHES for row in batch]]
    split = [[row] for row in together[0]]
    expected = sorted(map(tuple, job.result(spark.createDataFrame(together[0], REPORT_SCHEMA), delay_days=0).collect()))
    for batches in (BATCHES, together, split):
        _, flushed, _ = _run(spark, batches, job)
        assert sorted(map(tuple, flushed.collect())) == expected


def _publications(count):
    """One made-up report a day, published on the next, and now and then one that is ten days late."""
    day = lambda n: dt.date(2020, 7, 1) + dt.timedelta(days=n)
    pub = lambda n: dt.datetime(2020, 7, 2) + dt.timedelta(days=n)
    return [_rows(pub(n), *[(str(day(d)), "A", n) for d in ([n, n - 10] if n % 7 == 6 else [n])]) for n in range(count)]


def test_state_is_bounded_and_batches_can_run_again(spark, monkeypatch):
    job = streams.rolling_statistics_job(delay_days=2)
    batches = _publications(24)
    grouped = [sum(batches[i : i + 4], []) for i in range(0, 24, 4)]
    expected = sorted(map(tuple, job.result(spark.createDataFrame(sum(batches, []), REPORT_SCHEMA), delay_days=2).collect()))
    keep_state, failed = streams._keep_state, []

    def fails_once(*args):
        """Every second batch stops after its output was written, and runs again."""
        if args[-1] % 2 and args[-1] not in failed:
            failed.append(args[-1])
            raise RuntimeError("stopped for the test")
        keep_state(*args)

    monkeypatch.setattr(streams, "_keep_state", fails_once)
    _, flushed, tables = _run(spark, grouped, job)
    assert failed == [1, 3, 5]
    assert sorted(map(tuple, flushed.collect())) == expected
    for name in ("open", "publications"):
        for slot in (0, 1):
            assert spark.read.parquet(f"{tables}/{name}-{slot}").count() <= 4 + 2 + 7 + 1


def test_a_flushed_stream_can_go_on(spark):
    job = streams.daily_totals_job()
    rows = sum(BATCHES, [])
    expected = sorted(map(tuple, job.result(spark.createDataFrame(rows, REPORT_SCHEMA), delay_days=0).collect()))
    _, flushed, _ = _run(spark, BATCHES, job, flush_always=True)
    assert sorted(map(tuple, flushed.collect())) == expected


def test_late_rows_report(spark):
    reports = spark.createDataFrame([r for b in BATCHES for r in b], REPORT_SCHEMA)
    late = lateness.late_report_rows(reports).collect()
    assert [(str(r.date), r.missed_windows, r.all_missed) for r in late] == [("2020-07-02", 2, False)]


def test_expanded_rows_are_not_shuffled(spark, capsys):
    reports = spark.createDataFrame(sum(BATCHES, []), REPORT_SCHEMA)
    lateness.rolling_statistics_as_streamed(reports).explain()
    plan = capsys.readouterr().out
    assert "window_end" in plan and not [line for line in plan.splitlines() if "Exchange" in line and "window_end" in line]


def test_reports_are_kept_as_sums_of_their_publication(spark):
    """Made-up counts of three measures, some of them twice, are one row of the state."""
    day, pub = dt.date(2020, 7, 1), dt.datetime(2020, 7, 2)
    rows = [(day, "A", "P", kind, n, None, None, pub) for kind in ("Totaal", "Ziekenhuisopname", "Overleden") for n in (1, 2)]
    _, flushed, tables = _run(spark, [rows], streams.daily_totals_job())
    assert spark.read.parquet(f"{tables}/open-0").count() == 1
    assert flushed.select("cases", "hospital_admissions", "deaths").collect() == [(3, 3, 3)]
