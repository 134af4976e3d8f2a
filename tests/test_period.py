"""Tests for job parameter validation and the reporting period."""

from datetime import date

import pytest

from stallbook.period import PeriodError, ReportingPeriod, month_end


@pytest.mark.parametrize(
    ("cutoff_day", "start_month"),
    [
        ("2018-09-03", "201808"),
        ("20180931", "201808"),
        ("2018093", "201808"),
        ("20180903\n", "201808"),
        ("20180903", "201813"),
        ("20180903", "20188"),
        ("20180903", "201808 OR 1=1"),
        ("20180903", "201810"),
        (None, "201808"),
    ],
)
def test_parse_rejects_invalid_parameters(cutoff_day, start_month):
    with pytest.raises(PeriodError):
        ReportingPeriod.parse(cutoff_day, start_month)


def test_period_starts_on_first_day_or_tenth_with_legacy_boundary():
    assert ReportingPeriod.parse("20180903", "201808").start == date(2018, 8, 1)
    assert ReportingPeriod.parse("20180903", "201808", True).start == date(2018, 8, 10)


@pytest.mark.parametrize(
    ("parameters", "months"),
    [
        (("20180903", "201808"), set()),
        (("20180904", "201808"), {"201809"}),
        (("20180903", "201808", True), {"201808"}),
        (("20181003", "201809"), {"201808", "201809", "201810"}),
        (("20180831", "201806"), {"201806", "201807", "201809"}),
    ],
)
def test_detects_months_affected_by_period_change(parameters, months):
    before = ReportingPeriod.parse("20180903", "201808")
    after = ReportingPeriod.parse(*parameters)
    assert (
        after.months_changed_from(before) == before.months_changed_from(after) == months
    )


def test_month_end():
    assert month_end(date(2020, 2, 3)) == date(2020, 2, 29)
    assert month_end(date(2018, 12, 31)) == date(2018, 12, 31)
