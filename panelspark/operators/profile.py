"""Column-level data profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from panelspark.functions.sql import literal_array, quoted
from panelspark.sources.literals import create_small_df


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's name, type, exact counts and, if numeric, min and max, even for an empty table.

    All columns share one scan and one shuffle of their distinct values, which are compared as doubles or strings.
    """
    stack_args = [
        (
            f"{position}, double({quoted(field.name)}), string(NULL)"
            if isinstance(field.dataType, NumericType)
            else f"{position}, double(NULL), string({quoted(field.name)})"
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    stacked = df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_position, number, text)"
    )
    counts = stacked.groupBy("column_position", "number", "text").count()
    placeholders = [
        (position, None, None, 0) for position in range(1, len(stack_args) + 1)
    ]
    per_column = counts.union(
        create_small_df(df.sparkSession, placeholders, counts.schema)
    ).groupBy("column_position")
    names, types = zip(*df.dtypes, strict=True)
    return per_column.agg(
        F.element_at(literal_array(names), F.col("column_position")).alias(
            "column_name"
        ),
        F.element_at(literal_array(types), F.col("column_position")).alias(
            "column_type"
        ),
        F.expr("sum(count) AS row_count"),
        F.expr("sum(IF(number IS NULL AND text IS NULL, 0, count)) AS filled"),
        F.expr("count(number) + count(text) AS distinct_values"),
        F.expr("min(number) AS min_value"),
        F.expr("max(number) AS max_value"),
    )
