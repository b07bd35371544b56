"""Generic helpers for reordering, renaming and flattening columns."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tacticmap.schemas import quoted


def sort_columns(df: DataFrame) -> DataFrame:
    """Return ``df`` with its columns sorted by name."""
    return df.selectExpr(*map(quoted, sorted(df.columns)))


def suffix_conflicting_columns(
    df: DataFrame, other_cols: Iterable[str], suffix: str
) -> DataFrame:
    """Add ``suffix`` to columns that conflict with ``other_cols``, ignoring case as Spark does."""
    reserved = {name.lower() for name in other_cols}
    return df.toDF(
        *(name + suffix if name.lower() in reserved else name for name in df.columns)
    )


def flatten_structs(df: DataFrame, prefix: str = "", separator: str = ".") -> DataFrame:
    """Flatten nested structs into columns like ``<prefix>owner.team``; arrays are unchanged."""
    return df.selectExpr(
        *(
            f"{'.'.join(map(quoted, path))} AS {quoted(prefix + separator.join(path))}"
            for path in _leaf_paths(df.schema)
        )
    )


def _leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from ((field.name, *path) for path in _leaf_paths(field.dataType))
        else:
            yield (field.name,)
