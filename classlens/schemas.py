"""Schemas of the raw extracts and of the stored tables.

Extracts are checked against their schema before a job writes anything. Stored tables are read
back with theirs, so partition columns keep their types and a missing table reads as empty
with the right columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from classlens.config import ADOPTION_FIELDS, OPTIONAL_REGISTRY_COLUMNS, REGISTRY_COLUMNS

_S = T.StringType()

REGISTRY_TABLE = T.StructType(
    [T.StructField(c, T.IntegerType() if c == "school_year" else _S) for c in REGISTRY_COLUMNS]
    + [T.StructField("edition", T.IntegerType()), T.StructField("source_file", _S)]
)

ADOPTION_TABLE = T.StructType(
    [T.StructField(c, T.IntegerType() if c == "grade" else _S) for c in ADOPTION_FIELDS]
    + [
        T.StructField("edition", T.IntegerType()),
        T.StructField("source_file", _S),
        T.StructField("published_at", T.TimestampType()),
    ]
)

ENROLMENT_TABLE = T.StructType(
    [
        T.StructField("school_year", T.IntegerType()),
        T.StructField("school_code", _S),
        T.StructField("students", T.LongType()),
        T.StructField("participants", T.LongType()),
        T.StructField("quality_flag", _S),
        T.StructField("source_file", _S),
    ]
)

RAW_REGISTRY = T.StructType(
    [
        T.StructField(c, T.IntegerType() if c == "school_year" else _S)
        for c in REGISTRY_COLUMNS[:-1] + OPTIONAL_REGISTRY_COLUMNS
    ]
    + [T.StructField("source_file", _S), T.StructField("published_at", T.TimestampType())]
)

RAW_ADOPTIONS = ADOPTION_TABLE

RAW_ENROLMENT = T.StructType(
    [
        T.StructField("school_year", T.IntegerType()),
        T.StructField("school_code", _S),
        T.StructField("students", _S),
        T.StructField("participants", _S),
        T.StructField("source_file", _S),
        T.StructField("published_at", T.TimestampType()),
    ]
)

LOAD_LOG = T.StructType(
    [
        T.StructField("edition", T.IntegerType()),
        T.StructField("dataset", _S),
        T.StructField("source_file", _S),
        T.StructField("n_rows", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def require_schema(rows: DataFrame, schema: T.StructType, name: str) -> None:
    """Raise ValueError unless ``rows`` has exactly the columns of ``schema``, in any order,
    each with its type; times may come with or without a zone."""
    def types(of: T.StructType) -> dict[str, str]:
        return {f.name: f.dataType.simpleString().removesuffix("_ntz") for f in of}

    wanted, given = types(schema), types(rows.schema)
    faults = [f"{c} is missing" for c in wanted if c not in given]
    faults += [f"{c} is unknown" for c in given if c not in wanted]
    faults += [f"{c} is {given[c]} instead of {wanted[c]}"
               for c in wanted if given.get(c, wanted[c]) != wanted[c]]
    if faults or len(rows.columns) != len(given):
        raise ValueError(f"{name}: {'; '.join(faults) or 'a column name is repeated'}")
