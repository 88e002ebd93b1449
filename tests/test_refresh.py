"""Tests for how the daily pipeline handles interruptions, crashes and bad input data."""

import pytest

from rosterlake.errors import TransformError
from rosterlake.plans import progress
from rosterlake.plans.progress import with_retries
from tests.deployment import record


class SimulatedCrash(BaseException):
    """Simulates a process crash. Extends BaseException so the pipeline's error handlers don't catch it."""


def get_statuses_by_day(outcomes) -> dict[int, str]:
    return {outcome.run_date.day: outcome.status for outcome in outcomes}


@pytest.mark.parametrize(("error", "attempts"), [(OSError, 3), (TransformError, 1)])
def test_failing_step_is_retried_twice_except_on_data_errors(
    monkeypatch, error, attempts
):
    monkeypatch.setattr(progress.time, "sleep", lambda _: None)
    calls = []

    def failing_step():
        calls.append(1)
        raise error

    with pytest.raises(error):
        with_retries("step", failing_step)
    assert len(calls) == attempts


def test_successful_retry_returns_step_result(monkeypatch):
    monkeypatch.setattr(progress.time, "sleep", lambda _: None)
    divisors = iter([0, 0, 2])
    assert with_retries("step", lambda: 10 / next(divisors)) == 5
