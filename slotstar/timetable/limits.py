"""Configurable thresholds for the timetable rules."""

from dataclasses import dataclass

FRIDAY = 6


@dataclass(frozen=True)
class Limits:
    """Thresholds in decimal hours unless the name indicates otherwise. Minimums and maximums are inclusive."""

    # A student's daily contact hours.
    min_contact_hours: float = 4.0
    max_contact_hours: float = 6.0

    # A student's daily span, from first start to last end.
    min_span_hours: float = 4.0
    max_span_hours: float = 8.75

    # The daily span estimated from start times only, assuming the last session lasts one standard slot.
    max_estimated_span_hours: float = 8.15
    slot_hours: float = 1.75

    # Minimum duration of a long break, and the number of long breaks at which a college day is flagged.
    long_break_hours: float = 2.0
    flagged_long_breaks: int = 2

    max_teacher_hours: float = 8.0
    max_days_per_week: int = 4

    # A day should not include both the first and last clock hour, nor the last clock hour on
    # `late_weekday` (Sunday is 1). For cohorts, the last hour is taken from `last_end` or `last_start`.
    first_clock_hour: int = 8
    last_clock_hour: int = 15
    late_weekday: int = FRIDAY
    cohort_day_ends_at: str = "last_end"

    # Part-time sessions end at or after this time of day; full-time sessions end at or before it.
    evening_starts_at: float = 18.0

    def __post_init__(self) -> None:
        if self.cohort_day_ends_at not in ("last_end", "last_start"):
            raise ValueError("cohort_day_ends_at must be 'last_end' or 'last_start'.")


DEFAULT_LIMITS = Limits()
