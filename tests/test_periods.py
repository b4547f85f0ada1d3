"""Tests for date arithmetic and run settings."""

from __future__ import annotations

from datetime import date

import pytest

from repo_pulse.functions import periods
from repo_pulse.settings import Settings, as_utc, utc
from repo_pulse.sources.tables import create_local_df
from tests.builders import at
from tests.support import tuples


def spans(spark, *intervals):
    rows = [(as_utc(at(start)), as_utc(at(end))) for start, end in intervals]
    return create_local_df(spark, rows, "start timestamp, end timestamp")


def test_elapsed_hours_truncates_toward_zero(spark):
    intervals_df = spans(
        spark,
        ("2025-01-01 10:30", "2025-01-01 11:29:59.999999"),
        ("2025-01-01 12:00", "2025-01-01 10:30"),
        ("2025-01-01 10:30", "2025-01-02 10:30"),
    )
    assert tuples(intervals_df.select(periods.elapsed_hours("start", "end"))) == [
        (-1,),
        (0,),
        (24,),
    ]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Amsterdam", "Pacific/Kiritimati"])
def test_results_are_independent_of_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    result_df = spans(spark, ("2024-03-31 00:30", "2024-03-31 23:30")).select(
        periods.elapsed_hours("start", "end"),
        periods.utc_date("end"),
        periods.utc_hour("end"),
        periods.period_start("end", "month"),
        periods.period_start("end", "quarter"),
    )
    assert tuples(result_df) == [
        (23, date(2024, 3, 31), 23, at("2024-03-01"), at("2024-01-01"))
    ]


def test_fractional_second_before_epoch_falls_in_1969(spark):
    intervals_df = spans(spark, ("1969-12-31 23:59:59.5", "1970-01-01"))
    result_df = intervals_df.select(
        periods.utc_date("start"), periods.month_index("start")
    )
    assert tuples(result_df) == [(date(1969, 12, 31), -1)]


def test_mid_month_start_excludes_partial_month_but_includes_partial_quarter():
    settings = Settings(now=utc(2025, 11, 20), start_date=date(2024, 2, 15))
    assert settings.complete_months == (utc(2024, 3), utc(2025, 11))
    assert settings.finished_quarters == (utc(2024, 2, 15), utc(2025, 10))


def test_active_since_clamps_to_last_day_of_shorter_month():
    assert Settings(now=utc(2026, 5, 31, 18)).active_since == utc(2026, 2, 28)


@pytest.mark.parametrize("wrong", [{"active_months": 0}, {"concentration_pct": 101}])
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
