"""Column helpers that prevent name collisions between temporary and input columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_join, col, concat_ws, struct, transform

WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"


def pack_row_struct(df: DataFrame, *temp_cols: Column | str) -> DataFrame:
    """Pack all input columns into a ``row`` struct and select ``temp_cols`` alongside it."""
    return df.select(struct("*").alias("row"), *temp_cols)


def unpack_row_struct(df: DataFrame, result: Column) -> DataFrame:
    """Flatten the ``row`` struct, then ``result``, which takes precedence on name collisions."""
    nested_df = df.select("row", result.alias("result"))
    result_cols = {name.lower() for name in nested_df.schema["result"].dataType.names}
    row_cols = [
        c
        for c in nested_df.schema["row"].dataType.names
        if c.lower() not in result_cols
    ]
    return nested_df.select(
        *[col("row")[name].alias(name) for name in row_cols], "result.*"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element evaluation in Spark lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def format_spans(spans: Column) -> Column:
    """Format an array of spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
