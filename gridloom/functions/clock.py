"""Calendar and wall-clock arithmetic that is independent of the session time zone.

A *time of day* is the zero-based index of one of a day's 288 five-minute slots. A *tick* is the
number of slots since 1970-01-01 in wall-clock time, so adjacent slots differ by 1 even across midnight.
"""

from __future__ import annotations

from datetime import date

from gridloom.schema import GRID_TIME_ZONE, SLOTS_PER_DAY, SLOTS_PER_HOUR

_TIME_LABEL_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][05]\z"


def date_literal(day: date) -> str:
    """Format a Python date as a SQL literal."""
    return f"DATE '{day.isoformat()}'"


def shift_date(day: str, days: int) -> str:
    """Add `days` days to a date. A negative value shifts it earlier."""
    return f"date_add({day}, {days})"


def month_start(day: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({day}, 'month')"


def is_weekend(day: str) -> str:
    """Check whether a date is a Saturday or Sunday."""
    return f"(weekday({day}) >= 5)"


def calendar_fields(day: str) -> dict[str, str]:
    """Return expressions for a date's month, day and weekday, where weekday 0 is Sunday."""
    return {
        "month_no": f"month({day})",
        "day_no": f"day({day})",
        "weekday_no": f"dayofweek({day}) - 1",
    }


def parse_slot_label(label: str) -> str:
    """Parse `H:MM` or `HH:MM` into a time of day, returning null unless it is on a five-minute boundary."""
    minutes = (
        f"int(substring_index({label}, ':', 1)) * 60 + int(substring({label}, -2))"
    )
    return f"IF({label} RLIKE r'{_TIME_LABEL_PATTERN}', int(({minutes}) DIV 5), NULL)"


def standard_slot_labels(hour_digits: int) -> str:
    """Build a constant array of a standard day's 288 slot labels, with hours zero-padded to `hour_digits`."""
    labels = (
        f"{hour:0{hour_digits}}:{minute:02}"
        for hour in range(24)
        for minute in range(0, 60, 5)
    )
    return f"split('{','.join(labels)}', ',')"


def hour_of_day(time_of_day: str) -> str:
    """Extract the hour (0 to 23) from a time of day."""
    return f"int({time_of_day} DIV {SLOTS_PER_HOUR})"


def interval_of_hour(time_of_day: str) -> str:
    """Extract the interval within the hour (1 to 12) from a time of day. Minute 00 is interval 1."""
    return f"int({time_of_day} % {SLOTS_PER_HOUR} + 1)"


def clock_fields(time_of_day: str) -> dict[str, str]:
    """Return expressions for the `hour_no` and `interval_no` slot key columns of a time of day."""
    return {
        "hour_no": hour_of_day(time_of_day),
        "interval_no": interval_of_hour(time_of_day),
    }


def to_tick(day: str, hour: str = "hour_no", interval: str = "interval_no") -> str:
    """Convert a date, hour and interval to a tick."""
    return f"(unix_date({day}) * {SLOTS_PER_DAY}L + {hour} * {SLOTS_PER_HOUR}L + {interval} - 1)"


def tick_time_of_day(tick: str = "tick") -> str:
    """Extract the time of day from a tick."""
    return f"int(pmod({tick}, {SLOTS_PER_DAY}))"


def tick_to_timestamp(tick: str) -> str:
    """Convert a tick to the wall-clock timestamp at which its slot starts."""
    return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + ({tick}) * INTERVAL '5' MINUTE)"


def minutes_between(start: str, end: str) -> str:
    """Return the whole minutes between two wall-clock times. `timestampdiff` would depend on the session time zone."""
    return f"int(CAST(({end}) - ({start}) AS INTERVAL MINUTE))"


def hours_between(start: str, end: str) -> str:
    """Return the whole hours between two wall-clock times."""
    return f"int({minutes_between(start, end)} DIV 60)"


def slot_total_to_energy(slot_total: str) -> str:
    """Convert MW summed over five-minute slots to MWh, or likewise tonnes per hour to tonnes."""
    return f"(({slot_total}) / {SLOTS_PER_HOUR})"


def to_utc(local_time: str, zone: str = GRID_TIME_ZONE) -> str:
    """Convert a wall-clock time to UTC. An ambiguous time resolves to the earlier instant."""
    return f"convert_timezone('{zone}', 'UTC', {local_time})"


def from_utc(utc_time: str, zone: str = GRID_TIME_ZONE) -> str:
    """Convert a UTC time to wall-clock time."""
    return f"convert_timezone('UTC', '{zone}', {utc_time})"


def utc_offset_hours(day: str, zone: str = GRID_TIME_ZONE) -> str:
    """Return the whole hours by which a time zone is behind UTC at the start of a date."""
    midnight = f"CAST({day} AS TIMESTAMP_NTZ)"
    return hours_between(midnight, to_utc(midnight, zone))


def day_epoch_ms(day: str) -> str:
    """Return the publisher's key for a date: midnight UTC in epoch milliseconds."""
    return f"(unix_date({day}) * 86400000L)"


def next_day_epoch_ms(cursor: str) -> str:
    """Return the publisher's key for the day after `cursor`, which is the next day to download."""
    return day_epoch_ms(shift_date(cursor, 1))
