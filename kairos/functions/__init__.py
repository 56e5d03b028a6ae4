"""Column expressions shared by the jobs."""

from kairos.functions.times import (
    add_minutes,
    epoch_millis,
    micros_between,
    parse_day,
    parse_wallclock,
    wallclock_text,
)
from kairos.functions.text import booking_description, booking_title, clock_label, menu_line

__all__ = [
    "add_minutes",
    "epoch_millis",
    "micros_between",
    "parse_day",
    "parse_wallclock",
    "wallclock_text",
    "booking_description",
    "booking_title",
    "clock_label",
    "menu_line",
]
