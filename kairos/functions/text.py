"""Text the scheduler shows or stores: clock labels, menu lines and titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kairos.settings import TITLE_PREFIX


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_label(ts: Column | str) -> Column:
    """12-hour clock text such as ``9:00 AM``, ``12:00 PM`` or ``12:05 AM``.

    The hour has no leading zero, the minutes always two digits; 12:xx is PM
    and 00:xx is 12:xx AM.  Built from the wall-clock fields, so it does not
    depend on the session time zone.
    """
    ts = _col(ts)
    hour = F.hour(ts)
    h12 = F.when(F.pmod(hour, F.lit(12)) == 0, F.lit(12)).otherwise(F.pmod(hour, F.lit(12)))
    return F.concat(
        h12.cast("string"),
        F.lit(":"),
        F.lpad(F.minute(ts).cast("string"), 2, "0"),
        F.when(hour < 12, F.lit(" AM")).otherwise(F.lit(" PM")),
    )


def menu_line(index: Column | str, label: Column | str) -> Column:
    """One line of the availability menu, such as ``[3] 12:00 PM``."""
    return F.concat(F.lit("["), _col(index).cast("string"), F.lit("] "), _col(label))


def booking_title(meeting_name: Column | str, player1: Column | str, player2: Column | str,
                  prefix: str = TITLE_PREFIX) -> Column:
    """Booking title: the prefix plus the meeting name.

    Only a null or exactly empty name falls back to ``player1 - player2``;
    nothing is trimmed, so a single space is a name.  A null player reads as
    empty text.
    """
    name = _col(meeting_name)
    players = F.concat(
        F.coalesce(_col(player1), F.lit("")), F.lit(" - "), F.coalesce(_col(player2), F.lit(""))
    )
    chosen = F.when(name.isNull() | (name == ""), players).otherwise(name)
    return F.concat(F.lit(prefix), chosen)


def booking_description(meeting_description: Column | str, prefix: str = TITLE_PREFIX) -> Column:
    """Booking description: the prefix plus the text, null read as empty."""
    return F.concat(F.lit(prefix), F.coalesce(_col(meeting_description), F.lit("")))
