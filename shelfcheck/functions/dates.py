"""Date parsing without a declared format, and snapshot-time formatting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted landed date formats, tried in this order; each needs the whole
# text, a four-digit year and two-digit month and day.
DATE_FORMATS = (
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
    ("MM/dd/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"),
    ("yyyy/MM/dd", r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"),
)

SNAPSHOT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_date_auto(text: Column) -> Column:
    """The first accepted format giving a valid calendar date wins.

    Text no format accepts, including ``NULL`` and empty text, gives null;
    nothing raises.
    """
    return F.coalesce(*[
        F.when(text.rlike(shape), F.try_to_date(text, fmt)) for fmt, shape in DATE_FORMATS
    ])


def format_snapshot_time(ts: Column) -> Column:
    """A timestamp as text to whole seconds (fractions dropped, not rounded)."""
    return F.date_format(ts, SNAPSHOT_TIME_FORMAT)


# Reference SQL (DuckDB dialect): order dates of landed orders files.
PARSE_DATE_AUTO_SQL = """
WITH f AS (
    SELECT file_name, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS parts
    FROM landed_files WHERE file_name LIKE '%/orders.csv' AND line_no > 1
)
SELECT file_name, line_no, parts[4] AS raw_text,
       coalesce(
           CASE WHEN regexp_full_match(parts[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(parts[4], '%Y-%m-%d') AS DATE) END,
           CASE WHEN regexp_full_match(parts[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(parts[4], '%m/%d/%Y') AS DATE) END,
           CASE WHEN regexp_full_match(parts[4], '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                THEN CAST(try_strptime(parts[4], '%Y/%m/%d') AS DATE) END) AS order_date
FROM f WHERE len(parts) >= 4
"""


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal holding exactly the given wall-clock time.

    Built from text so that neither the machine's nor the session's time
    zone can shift it.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
