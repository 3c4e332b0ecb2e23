"""Run parameters. Jobs never read the system clock, so every run is reproducible."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo


def start_of_day(day: date, zone: str) -> datetime:
    """Return the start of ``day`` as a timezone-aware datetime in ``zone``."""
    return datetime.combine(day, time.min, ZoneInfo(zone))


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive) in time zone ``zone``."""

    start: date
    end: date
    zone: str = "UTC"

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"a period must end after it starts, got {self.start} to {self.end}"
            )

    def __str__(self) -> str:
        return f"{self.start} up to {self.end} ({self.zone})"

    @property
    def starts_at(self) -> datetime:
        return start_of_day(self.start, self.zone)

    @property
    def ends_at(self) -> datetime:
        return start_of_day(self.end, self.zone)

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    @property
    def first_month(self) -> date:
        return self.start.replace(day=1)

    @property
    def day_count(self) -> int:
        return (self.end - self.start).days

    @property
    def days(self) -> list[date]:
        return [self.start + timedelta(days=offset) for offset in range(self.day_count)]

    @property
    def month_count(self) -> int:
        last_day = self.last_day
        return (
            (last_day.year - self.start.year) * 12
            + last_day.month
            - self.start.month
            + 1
        )


@dataclass(frozen=True)
class Settings:
    """Configuration for a reporting run.

    Attributes:
        period: The event time range to include; its time zone defines day and month buckets.
        run_day: The report date, in the shop's time zone.
        zone: The shop's time zone.
        run_time: The local start time of the nightly run.
        focus_message: The message to report deliveries and opens for; None for all messages.
        segment_name: The name of the segment used as the mailing list.
        forecast_period: The date range to predict; earlier data is treated as history.
        strict: Fail on invalid input instead of quarantining it.
        event_log: Path to a table written by ``event_log_load``, read instead of the raw events.
            Quarantined events are included, so this affects performance but not results.
        parsed_responses: Path to a store written by ``landed_responses_parse``, read instead of the
            landed JSON wherever it is up to date. This also affects only performance.
        audience_tables: Path to a directory written by ``audience_tables_load``, read instead of
            the raw profiles and memberships so they can be joined without a shuffle.
    """

    period: Period = Period(date(2023, 12, 1), date(2024, 4, 30))
    run_day: date = date(2024, 4, 29)
    zone: str = "Asia/Bangkok"
    run_time: time = time(23, 57)
    focus_message: str | None = "msg_0"
    segment_name: str = "All Subscribers Segment"
    forecast_period: Period = Period(date(2024, 4, 1), date(2024, 4, 30))
    strict: bool = False
    event_log: str | None = None
    parsed_responses: str | None = None
    audience_tables: str | None = None


DEFAULTS = Settings()
