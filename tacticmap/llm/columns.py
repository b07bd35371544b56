"""Column helpers that isolate input columns from an operator's intermediate columns."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
)


def pack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input into a ``row`` struct and add ``columns``, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def in_box(name: str) -> str:
    """Return a column's path in the ``row`` struct. Use after a join to avoid shuffling a copy."""
    return f"row.{name}"


def unpack_row(df: DataFrame, *names: str, **computed: Column) -> DataFrame:
    """Unpack ``row`` and append ``names`` and ``computed``, replacing fields of the same name."""
    added = {name: col(name) for name in names} | computed
    fields = [
        name for name in df.schema["row"].dataType.names if name.lower() not in added
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in fields),
        *(column.alias(name) for name, column in added.items()),
    )


def as_long(name: str) -> Column:
    """Cast an integer column of any width to bigint."""
    return col(name).cast("bigint")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def utf8_bytes(name: str) -> Column:
    """Encode a text column as UTF-8, replacing null with empty bytes."""
    return text_or_empty(name).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
