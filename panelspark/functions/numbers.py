"""Numeric parsing, half-up decimal rounding and summary statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.sql import quoted

# Stricter than Spark's cast, which also accepts "1.0d", "NaN" and "Infinity". None of these is a valid measurement.
_DECIMAL_TEXT = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
# Up to 18 digits always fit in a bigint.
_INTEGER_TEXT = r"\A *[+-]?[0-9]{1,18} *\z"


def to_number(text: Column) -> Column:
    """Parse a finite decimal string (optional sign, exponent and padding) as a double, or return null if invalid."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(_DECIMAL_TEXT), F.when(F.abs(number) < float("inf"), number)
    )


def is_integer(text: Column) -> Column:
    """Check whether the string is an integer of at most 18 digits, which always fits in a bigint."""
    return text.rlike(_INTEGER_TEXT)


def cast_to_double(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast the given string or numeric columns to double."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: (
                to_number(F.col(name))
                if dtypes[name] == "string"
                else F.col(name).cast("double")
            )
            for name in columns
            if dtypes[name] != "double"
        }
    )


def round_scaled(column: str, digits: int, shift: int = 0) -> Column:
    """Divide the column's shortest decimal representation by 10**shift and round half away from zero.

    Uses decimal arithmetic because floating-point division could make an exact tie round the wrong way.
    """
    value_sql, places = quoted(column), digits - shift
    if not shift:
        return F.expr(f"round({value_sql}, {digits})")
    # Scale the rounded value to an integer before dividing to avoid a second rounding error.
    default_sql = f"rint(round({value_sql}, {places}) * 1e{places}) / 1e{digits}"
    return F.expr(
        f"IF(abs({value_sql}) > 1e12, {_round_large_value_sql(value_sql, places, shift)}, {default_sql})"
    )


def round_doubles(df: DataFrame, digits: int) -> DataFrame:
    """Round every double column half away from zero."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: round_scaled(name, digits) for name in double_columns})


def sorted_median(column: str) -> Column:
    """Return the median of a short, sorted array column, averaging the two middle values if its size is even."""
    array_sql = quoted(column)
    return F.expr(
        f"(get({array_sql}, (size({array_sql}) - 1) >> 1) + get({array_sql}, size({array_sql}) >> 1)) / 2"
    )


def correlation(x: Column, y: Column, tolerance: float = 0.0) -> Column:
    """Return a Pearson correlation aggregate, which is null if either input's range is at most `tolerance`."""
    has_variation = (F.max(x) - F.min(x) > tolerance) & (
        F.max(y) - F.min(y) > tolerance
    )
    return F.when(
        has_variation,
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def quantile_bands(column: str) -> list[Column]:
    """Return `p10`, `p50` and `p90` aggregates from one sketch. Each is an observed value within 0.1% rank error."""
    percentiles = (10, 50, 90)
    quantiles = F.percentile_approx(
        column, [percentile / 100 for percentile in percentiles], accuracy=1000
    )
    return [
        quantiles[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to the range [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _round_large_value_sql(value_sql: str, places: int, shift: int) -> str:
    """Build the `round_scaled` SQL for values that exceed a double's exact integer range once scaled."""
    if places >= 0:
        return f"double(format_string('%.{places}fe-{shift}', {value_sql}))"
    # Java 17 prints large whole numbers with more digits than needed to round-trip, so try shorter forms first.
    candidates = [
        f"round(cast(try_cast({value_sql} AS bigint) AS decimal(20)), {scale})"
        for scale in range(places, 0)
    ]
    when_clauses = " ".join(
        f"WHEN double({candidate}) THEN {candidate}" for candidate in candidates
    )
    shortest_sql = f"CASE {value_sql} {when_clauses} ELSE try_cast({value_sql} AS decimal(34, 5)) END"
    return f"coalesce(double(round({shortest_sql}, {places}) * 1e-{shift}BD), {_round_large_value_sql(value_sql, 0, shift)})"
