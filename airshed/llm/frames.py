"""Helpers for passing input columns through an operator without name collisions.

An operator packs the input row into the ``ROW_COLUMN`` struct, adds its own working columns, and unpacks the struct at
the end. Spark still prunes unused fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline

ROW_COLUMN = "row"


def pack_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack all columns into the ``ROW_COLUMN`` struct and add ``extra_columns``, evaluated against the input."""
    return df.select(
        F.struct("*").alias(ROW_COLUMN),
        *(column.alias(name) for name, column in extra_columns.items())
    )


def unpack_rows(
    df: DataFrame, *keep_columns: str, **extra_columns: Column
) -> DataFrame:
    """Select the packed columns, then ``keep_columns`` and ``extra_columns``, which replace same-named packed ones."""
    columns = {
        name.lower(): col(ROW_COLUMN)[name].alias(name)
        for name in df.schema[ROW_COLUMN].dataType.names
    }
    columns |= {name: col(name) for name in keep_columns}
    columns |= {name: column.alias(name) for name, column in extra_columns.items()}
    return df.select(*columns.values())


def expand_struct_once(struct: Column) -> Column:
    """Expand ``struct`` into columns, preventing downstream filters and projections from re-evaluating it."""
    return inline(array(struct))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, evaluating it once per row."""
    expanded = df.select(F.struct("*").alias(ROW_COLUMN), expand_struct_once(struct))
    return unpack_rows(expanded, *expanded.columns[1:])
