"""Per-value expressions shared by every measure: float normalization, text forms and hashing.

Each form is built as Spark SQL text (`*_sql`), so that a projection over many columns is one
expression string handed to Spark at once; the Column-returning helpers wrap the same text.
Arguments named `x`, `r`, `ts` or `text` are SQL expressions (for example a quoted column name).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_TEXT = "yyyy-MM-dd"
DEFAULT_PRECISION = 3
# A distinct-count sketch keeps 2**14 hashes: exact below that, then within about 1%.
DISTINCT_LOG2 = 14
UTC_ZONES = ("UTC", "Etc/UTC", "Z", "+00:00", "GMT")


def q(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def dec_sql(value: int) -> str:
    """An integer literal typed decimal(38,0)."""
    return f"CAST('{value}' AS DECIMAL(38,0))"


def normalize_float_sql(x: str, precision: int = DEFAULT_PRECISION) -> str:
    """The form float measures use: NULL stays NULL, NaN becomes 0, the rest is rounded to
    `precision` places with halves away from zero, judged on the double's shortest text."""
    return f"round(nanvl(CAST({x} AS DOUBLE), CAST(0 AS DOUBLE)), {int(precision)})"


def float_unscaled_sql(r: str, precision: int) -> str:
    """A normalized float times 10**precision as an exact integer; NULL for infinities."""
    return f"CAST(try_multiply(try_cast({r} AS DECIMAL(38,{int(precision)})), {dec_sql(10**precision)}) AS DECIMAL(38,0))"


def exact_unscaled_sql(x: str, dtype: T.DataType) -> str:
    """An exact number (integer or decimal) times 10**scale as decimal(38,0), which holds any of them."""
    if isinstance(dtype, T.DecimalType) and dtype.scale > 0:
        s = dtype.scale
        if dtype.precision + s + 2 <= 38:
            return f"CAST({x} * CAST('{10**s}' AS DECIMAL({s + 1},0)) AS DECIMAL(38,0))"
        # A product of wide decimals would drop digits, so the point is taken out of the plain text instead.
        return f"CAST(replace(replace(format_number({x}, {s}), ',', ''), '.', '') AS DECIMAL(38,0))"
    return f"CAST({x} AS DECIMAL(38,0))"


def utc_timestamp_text_sql(ts: str, zone: str) -> str:
    """Text of a TIMESTAMP (an instant) as wall-clock time in UTC, given the session time zone."""
    if zone in UTC_ZONES:
        return f"date_format({ts}, '{TIMESTAMP_TEXT}')"
    return f"date_format(convert_timezone('{zone}', 'UTC', CAST({ts} AS TIMESTAMP_NTZ)), '{TIMESTAMP_TEXT}')"


def session_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC")


def single_line_sql(text: str) -> str:
    """Extremes are stored on one line: each LF becomes a space, CR is kept."""
    return f"replace({text}, char(10), ' ')"


def value_hash_sql(text: str) -> str:
    """A 60-bit integer hash of one value's canonical text; NULL values hash as a marker of their own.

    Summing these over a column gives a fingerprint of its value multiset that ignores row order
    and partitioning but sees repeats and NULLs. The sum of 60-bit terms stays exact in
    decimal(38,0) up to about 10^20 rows.
    """
    marked = f"coalesce(concat('v', {text}), 'n')"
    return f"CAST(conv(substring(md5({marked}), 1, 15), 16, 10) AS DECIMAL(38,0))"


# A text longer than its digest travels as the digest, marked by a first character of its own.
DIGEST_LENGTH = 32


def text_key_sql(text: str) -> str:
    """A text, or its 128-bit digest if that is shorter: equal exactly for equal texts, and never long."""
    return (f"CASE WHEN octet_length({text}) > {DIGEST_LENGTH} THEN concat('#', md5(concat('v', {text}))) ELSE {text} END")


def text_key_hash_sql(key: str) -> str:
    """`value_hash_sql` of the text behind a key: a digest already holds it."""
    digest = f"CAST(conv(substring({key}, 2, 15), 16, 10) AS DECIMAL(38,0))"
    return f"CASE WHEN octet_length({key}) > {DIGEST_LENGTH} THEN {digest} ELSE {value_hash_sql(key)} END"


def distinct_estimate_sql(value: str) -> str:
    """Estimated number of distinct non-NULL values, in any order of rows; exact for a few thousand values."""
    return f"theta_sketch_estimate(theta_sketch_agg(xxhash64({value}), {DISTINCT_LOG2}) FILTER (WHERE {value} IS NOT NULL))"


def normalize_float(x: str, precision: int = DEFAULT_PRECISION) -> Column:
    return F.expr(normalize_float_sql(x, precision))


def float_unscaled(r: str, precision: int) -> Column:
    return F.expr(float_unscaled_sql(r, precision))


def exact_unscaled(x: str, dtype: T.DataType) -> Column:
    return F.expr(exact_unscaled_sql(x, dtype))


def utc_timestamp_text(ts: str, spark: SparkSession) -> Column:
    return F.expr(utc_timestamp_text_sql(ts, session_zone(spark)))


def value_hash(text: str) -> Column:
    return F.expr(value_hash_sql(text))
