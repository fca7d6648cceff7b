"""Run configuration: reporting week, run date, feed filters and forecast settings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time


def parse_date_parameter(value: date | str | None, name: str) -> date:
    """Return ``value`` as a date, or raise ``ValueError`` naming the parameter."""
    if isinstance(value, datetime):
        if value.time() == time.min:
            return value.date()
    elif isinstance(value, date):
        return value
    elif isinstance(value, str):
        try:
            return datetime.strptime(value, "%Y-%m-%d").date()
        except ValueError:
            pass
    raise ValueError(f"{name} must be a real day written YYYY-MM-DD, got {value!r}")


@dataclass(frozen=True)
class RunParameters:
    """Validated parameters for one run. Invalid values raise ``ValueError`` before any data is read.

    Attributes:
        start_date: The Sunday that identifies the reporting week, as a date or ``YYYY-MM-DD``.
        as_of: The run date, defaulting to today. It is recorded in the report and sets the
            forecast horizon, but never affects forecast values.
        marketplace: The marketplace to report on, matched as an exact string.
        reporting_range: The feed's label for weekly shares, matched as an exact string.
        period_format: A Spark date pattern, such as ``M/d/yyyy``, for a feed whose periods are not
            in year-month-day format.
        own_seller: The display name of the brand's own storefront.
        window: Moving-average window size, in weeks.
        min_horizon: Minimum forecast horizon for every product, in weeks.
        short_history_weeks: Products with fewer weeks of history than this are flagged.
        strict: Fail on unparseable dates and duplicate sales keys instead of tolerating them.
        snapshot: The date of the latest sales snapshot, if known. Avoids a scan to find it.
        hot_product: Whether any product has too many sales rows for one task, if known. Skips
            sampling for skew, and affects only the query plan.
    """

    start_date: date
    as_of: date | None = None
    marketplace: str = "Main"
    reporting_range: str = "Weekly"
    period_format: str | None = None
    own_seller: str = "Brand Storefront"
    window: int = 26
    min_horizon: int = 12
    short_history_weeks: int = 26
    strict: bool = False
    snapshot: date | None = None
    hot_product: bool | None = None

    def __post_init__(self) -> None:
        as_of = (
            date.today()
            if self.as_of is None
            else parse_date_parameter(self.as_of, "as_of")
        )
        object.__setattr__(
            self, "start_date", parse_date_parameter(self.start_date, "start_date")
        )
        object.__setattr__(self, "as_of", as_of)
        if self.snapshot is not None:
            object.__setattr__(
                self, "snapshot", parse_date_parameter(self.snapshot, "snapshot")
            )
        for name in ("window", "min_horizon", "short_history_weeks"):
            value = getattr(self, name)
            if not isinstance(value, int) or value < 1:
                raise ValueError(
                    f"{name} must be a positive number of weeks, got {value!r}"
                )


# Default parameters when the caller does not specify a week. Both dates are pinned for reproducible results.
DEFAULT_RUN = RunParameters(start_date=date(2025, 3, 30), as_of=date(2025, 4, 9))
