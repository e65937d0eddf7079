"""Reading the inputs.

Every table lives as ``<folder>/<name>.parquet`` (a file or a directory of
part files). Reads always use the declared schema, so Catalyst can prune
nested fields and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from journeys.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _check_stored_schema(stored: T.StructType, declared: T.StructType, path: str) -> None:
    stored_fields = {f.name.lower(): f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        have = stored_fields.get(field.name.lower())
        if have is None:
            problems.append(f"missing column {field.name}")
        elif have.simpleString().lower() != field.dataType.simpleString().lower():
            problems.append(
                f"column {field.name} is {have.simpleString()}, declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    With ``strict`` the stored Parquet schema is compared first (footer reads
    only) and a missing or retyped column raises :class:`SchemaMismatch`;
    otherwise a missing column would silently read as NULL.
    """
    declared = TABLES[name]
    path = table_path(folder, name)
    if strict:
        _check_stored_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog (a view or a metastore table)."""
    return spark.table(name)


def session_export(spark: SparkSession, folder: str, *, strict: bool = False) -> DataFrame:
    return read_table(spark, folder, "session_export", strict=strict)


def backend_orders(spark: SparkSession, folder: str, *, strict: bool = False) -> DataFrame:
    return read_table(spark, folder, "backend_orders", strict=strict)


def visitor_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "visitor_requests")


def custom_dimension_defs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "custom_dimension_defs")


def order_status_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_status_codes")
