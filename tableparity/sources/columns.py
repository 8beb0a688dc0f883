"""Column descriptors: which columns of a table are profiled, and how.

A descriptor carries the catalog facts that land in the profile (name, ordinal, default,
nullability, type name) and the Spark facts that decide how values are measured. Descriptors come
from a DataFrame's schema, optionally overridden by catalog rows, and are always small: one per
column.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tableparity.schema import EXCLUDED_TYPES

# Measure families. NUMBER: exact numbers; FLOAT: binary floating point; OTHER: everything else.
NUMBER, FLOAT, OTHER = "NUMBER", "FLOAT", "OTHER"


@dataclass(frozen=True)
class ColumnSpec:
    field: str  # the Spark column name in the source DataFrame
    column_name: str  # the stored (upper-case) name
    ordinal: int  # 1-based position, gaps kept for excluded columns
    dtype: T.DataType
    data_type: str  # the type name recorded in the profile
    column_default: str | None = None
    is_nullable: str = "YES"

    @property
    def family(self) -> str:
        if isinstance(self.dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
            return NUMBER
        if isinstance(self.dtype, (T.FloatType, T.DoubleType)):
            return FLOAT
        return OTHER

    @property
    def scale(self) -> int:
        return self.dtype.scale if isinstance(self.dtype, T.DecimalType) else 0

    @property
    def slot(self) -> str:
        """The value slot a cell of this column occupies when all columns are stacked."""
        d = self.dtype
        if self.family == NUMBER:
            return "u"
        if self.family == FLOAT:
            return "r"
        if isinstance(d, T.BooleanType):
            return "b"
        if isinstance(d, T.DateType):
            return "dt"
        if isinstance(d, T.TimestampNTZType):
            return "ntz"
        if isinstance(d, T.TimestampType):
            return "ltz"
        return "s"


def type_label(dtype: T.DataType) -> str | None:
    """The profile type name of a Spark type, or None when the type is not profiled."""
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType, T.BinaryType)):
        return None
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        return "NUMBER"
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return "FLOAT"
    if isinstance(dtype, (T.StringType, T.CharType, T.VarcharType)):
        return "TEXT"
    if isinstance(dtype, T.BooleanType):
        return "BOOLEAN"
    if isinstance(dtype, T.DateType):
        return "DATE"
    if isinstance(dtype, T.TimestampNTZType):
        return "TIMESTAMP_NTZ"
    if isinstance(dtype, T.TimestampType):
        return "TIMESTAMP_LTZ"
    if isinstance(dtype, T.VariantType):
        return "VARIANT"
    return dtype.typeName().upper()


def schema_columns(df: DataFrame) -> list[ColumnSpec]:
    """Descriptors of every profiled column of `df`, from its schema.

    Ordinals are positions in the schema, so excluded columns leave gaps. Defaults come from the
    field metadata Spark keeps for column defaults; nullability from the schema.
    """
    specs = []
    for i, f in enumerate(df.schema.fields, start=1):
        label = type_label(f.dataType)
        if label is None:
            continue
        meta = f.metadata or {}
        default = meta.get("CURRENT_DEFAULT")
        specs.append(
            ColumnSpec(
                field=f.name,
                column_name=f.name.upper(),
                ordinal=i,
                dtype=f.dataType,
                data_type=label,
                column_default=default,
                is_nullable="YES" if f.nullable else "NO",
            )
        )
    return specs


def apply_catalog(df: DataFrame, catalog_rows: list) -> list[ColumnSpec]:
    """Descriptors of `df`'s columns as the catalog declares them.

    `catalog_rows` are the catalog's column rows for one table (attributes column_name,
    ordinal_position, column_default, is_nullable, data_type), already limited to profilable
    types. Catalog columns are matched to DataFrame columns ignoring case; a catalog column the
    DataFrame lacks is an error, and DataFrame columns the catalog does not list are not profiled.
    """
    by_name = {s.field.upper(): s for s in _all_fields(df)}
    specs = []
    for row in catalog_rows:
        if row["data_type"] in EXCLUDED_TYPES:
            continue
        name = row["column_name"]
        base = by_name.get(name.upper())
        if base is None:
            raise ValueError(f"column {name} is in the catalog but not in the table")
        specs.append(
            replace(
                base,
                column_name=name.upper(),
                ordinal=int(row["ordinal_position"]),
                data_type=row["data_type"],
                column_default=row["column_default"],
                is_nullable=row["is_nullable"],
            )
        )
    return sorted(specs, key=lambda s: s.ordinal)


def _all_fields(df: DataFrame) -> list[ColumnSpec]:
    out = []
    for i, f in enumerate(df.schema.fields, start=1):
        out.append(ColumnSpec(f.name, f.name.upper(), i, f.dataType, type_label(f.dataType) or "", None,
                              "YES" if f.nullable else "NO"))
    return out
