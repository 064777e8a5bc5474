"""Date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, floor, lit, pmod, when

from reelgap.functions import ColumnOrName, as_column

SECONDS_PER_HOUR, SECONDS_PER_DAY = 3600, 86400

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
_OFFSET = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)"


def decade_of(year: ColumnOrName) -> Column:
    year = as_column(year)
    return year - pmod(year, lit(10))


def utc_year(epoch_seconds: ColumnOrName) -> Column:
    epoch_days = floor(as_column(epoch_seconds) / SECONDS_PER_DAY)
    return F.year(date_from_unix_date(epoch_days.try_cast("int")))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date. Return null for anything else, such as ``2001`` or ``2001-02-30``."""
    text = as_column(text)
    return when(text.rlike(rf"^{_DATE}\z"), text.try_cast("date"))


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp with a UTC offset. Return null if it has no offset, since the instant is ambiguous."""
    text = as_column(text)
    return when(text.rlike(rf"^{_DATE}T{_TIME}{_OFFSET}\z"), text.try_cast("timestamp"))
