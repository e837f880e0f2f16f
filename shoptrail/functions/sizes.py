"""Expressions that estimate the uncompressed in-memory size of rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

_FIELD_BYTES = 8
_ROW_BYTES = 16


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating the size of ``df`` in bytes, or null if any column type is unsupported."""
    if not _is_measurable(df.schema):
        return F.max(F.lit(None).cast("long"))
    sizes = (
        _estimate_bytes(
            F.col("`" + field.name.replace("`", "``") + "`"), field.dataType
        )
        for field in df.schema
    )
    return F.coalesce(F.sum(sum(sizes, F.lit(_ROW_BYTES).cast("long"))), F.lit(0))


def _is_measurable(dtype: DataType) -> bool:
    if isinstance(dtype, StructType):
        return all(_is_measurable(field.dataType) for field in dtype)
    return (
        _is_measurable(dtype.elementType)
        if isinstance(dtype, ArrayType)
        else isinstance(dtype, AtomicType)
    )


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    num_bytes = F.lit(0).cast("long")
    if isinstance(dtype, (StringType, BinaryType)):
        num_bytes = F.octet_length(value)
    elif isinstance(dtype, StructType):
        num_bytes = sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in dtype),
            num_bytes,
        )
    elif isinstance(dtype, ArrayType):
        if isinstance(
            dtype.elementType, (StringType, BinaryType, StructType, ArrayType)
        ):
            num_bytes = F.aggregate(
                value,
                num_bytes,
                lambda acc, x: acc + _estimate_bytes(x, dtype.elementType),
            )
        else:
            num_bytes = F.array_size(value).cast("long") * _FIELD_BYTES
    else:
        return F.lit(_FIELD_BYTES)
    return F.coalesce(num_bytes, F.lit(0)) + _FIELD_BYTES
