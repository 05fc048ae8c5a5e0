"""The number of tasks grows with the rows, so that no task's share does."""

from __future__ import annotations

import re

import pytest

from rollstats.operators import tasks
from rollstats.plans import jobs


@pytest.fixture
def small_shares(monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 1000)


def test_tasks_grow_with_the_rows(spark, small_shares):
    assert [tasks.tasks_for(spark.range(n)) for n in (0, 1000, 1001, 30_000)] == [1, 1, 2, 30]


def test_history_deals_sums_once_and_never_windows(spark, sf_small, small_shares):
    history = jobs.statistics_history(spark, sf_small)
    assert history.rdd.getNumPartitions() == tasks.tasks_for(jobs.read_case_reports(spark, sf_small)) > 8


@pytest.mark.parametrize("job", [
    jobs.rolling_moments_float,
    jobs.series_gaps,
    jobs.statistics_revisions,
    jobs.statistics_long_form,
    jobs.fortnight_rolling_statistics,
    jobs.latest_statistics,
    jobs.peak_windows,
    jobs.rolling_statistics,
    jobs.trailing_statistics,
    jobs.weekly_statistics,
])
def test_windows_are_dealt_to_more_tasks(spark, sf_small, small_shares, job):
    assert job(spark, sf_small).rdd.getNumPartitions() == tasks.tasks_for(jobs.read_case_reports(spark, sf_small)) > 8


def test_delay_report_deals_windows_in_their_task(spark, sf_small, small_shares, capsys):
    jobs.watermark_delay_report(spark, sf_small).explain()
    plan = capsys.readouterr().out
    # Days are dealt by municipality, and their windows are summed without another shuffle.
    assert "REPARTITION_BY_NUM" in plan and "hashpartitioning(municipality" in plan
    assert not [line for line in plan.splitlines() if "Exchange" in line and "end#" in line]


def test_export_is_written_by_more_tasks(spark, sf_small, small_shares, tmp_path):
    jobs.statistics_export(spark, sf_small, str(tmp_path / "export"))
    assert len(list((tmp_path / "export").glob("part-*"))) > 8


@pytest.mark.parametrize("job", [
    jobs.rolling_statistics,
    jobs.statistics_long_form,
    jobs.fortnight_rolling_statistics,
    jobs.latest_statistics,
    jobs.peak_windows,
    jobs.trailing_statistics,
    jobs.weekly_statistics,
])
def test_a_day_is_summed_in_one_aggregate(spark, sf_small, capsys, job):
    job(spark, sf_small).explain()
    # Sums per province before those per day would hold the groups of a task twice.
    plan = re.sub(r"#\d+", "", capsys.readouterr().out)
    assert "Aggregate(key" in plan and "keys=[municipality, date, province]" not in plan
