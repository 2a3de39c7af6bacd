"""Year parsing for source period labels, and date arithmetic independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _parse_year(text: Column) -> Column:
    return F.when(text.rlike(r"\A[0-9]{4}\z"), text.try_cast("int"))


def label_year(label: Column) -> Column:
    """Parse the year from a macro label such as "YR2010", or return null for any other format."""
    return F.when(label.startswith("YR"), _parse_year(F.substr(label, F.lit(3))))


def end_year(label: Column) -> Column:
    """Parse the end year of a period such as "2019" or "2020-2022", or return null if it is not four digits."""
    return _parse_year(
        F.when(label.contains("-"), F.substring(label, -4, 4)).otherwise(label)
    )


def start_year(period: Column) -> Column:
    """Parse the leading four-digit year of a period such as "2015-01-01", or return null if there is none."""
    return _parse_year(F.substring(period.cast("string"), 1, 4))


def month_index(date: Column | str) -> Column:
    """Convert a date to a sequential month index for month arithmetic."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(index: Column | str) -> Column:
    """Return the first day of the month for a `month_index` value."""
    return F.add_months(F.expr("make_date(0, 1, 1)"), index)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))
