"""Run parameters: the run date, the reporting window and the clock.

A run is identified by its run date.  Its window is half-open,
``[start_inclusive, end_exclusive)``, and ``now`` closes effective-dated
periods whose end date is open.  Nothing in the library reads the wall
clock: every stage takes these values as arguments so that a rerun of the
same month gives the same answer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class RunWindow:
    run_date: dt.date
    start_inclusive: dt.date
    end_exclusive: dt.date
    now: dt.datetime

    @property
    def end_inclusive(self) -> dt.date:
        return self.end_exclusive - dt.timedelta(days=1)

    @property
    def now_date(self) -> dt.date:
        return self.now.date()

    @property
    def start_key(self) -> str:
        """Window start as a ``yyyyMMdd`` day key of packed meter items."""
        return self.start_inclusive.strftime("%Y%m%d")

    @property
    def end_key(self) -> str:
        return self.end_exclusive.strftime("%Y%m%d")

    def with_dates(self, **kw) -> "RunWindow":
        return replace(self, **kw)


def monthly_window(run_date: dt.date) -> RunWindow:
    """The scheduled window of a run: the twelve months before its month.

    The run of 2024-03-15 covers [2023-03-01, 2024-03-01) and its clock is
    the run date at midnight.
    """
    end = run_date.replace(day=1)
    start = end.replace(year=end.year - 1)
    return RunWindow(run_date, start, end, dt.datetime.combine(run_date, dt.time()))


# The March 2024 monthly run, the default of the packaged jobs.
MONTHLY_RUN = monthly_window(dt.date(2024, 3, 15))

# The run before it, used when two runs share one profile store.
PREVIOUS_RUN = monthly_window(dt.date(2024, 2, 15))
