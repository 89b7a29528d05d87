"""Schema inference and validation for deliveries, without reading any rows."""

from collections.abc import Iterable, Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from panelkit.session import create_local_dataframe
from panelkit.sources.filesystem import FileSystem
from panelkit.sources.folders import (
    RECURSIVE_READ_OPTIONS,
    get_path_depth,
    get_partition_column_exprs,
    with_partition_columns,
)
from panelkit.sources.lineage import SOURCE_FILE, uri_pattern
from panelkit.sources.tables import COUNTS_SCHEMA

# Each type can be widened to any later type in the same chain.
TYPE_WIDENING_CHAINS = (["tinyint", "smallint", "int", "bigint"], ["float", "double"])


class DeliveryError(ValueError):
    """Raised when a delivery cannot be loaded as is."""


class MissingColumnsError(DeliveryError):
    """Raised when a delivery lacks required columns. ``missing`` lists them in sorted order."""

    def __init__(self, missing: Sequence[str]) -> None:
        super().__init__(f"Missing columns: {', '.join(missing)}")
        self.missing = list(missing)


def read_delivery(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read a Parquet file, directory or glob with a merged schema, including partition columns.

    Numeric columns whose width differs between files use the widest type. Any other type conflict
    raises :class:`DeliveryError`. With ``strict=False`` the first type is used instead, so that
    the schema can still be inspected.
    """
    if not FileSystem(spark, path).matches(path):
        raise FileNotFoundError(f"There is no delivery at {path}")
    fields_by_name: dict[str, list[StructField]] = {}
    for field in _read_footer_fields(spark, [path]):
        fields_by_name.setdefault(field.name.lower(), []).append(field)
    schema = [
        StructField(fields[0].name, _resolve_common_type(fields, strict))
        for fields in fields_by_name.values()
    ]
    df = spark.read.schema(StructType(schema)).parquet(path, **RECURSIVE_READ_OPTIONS)
    if partition_columns := get_partition_column_exprs(df, path).keys() - set(
        df.columns
    ):
        schema += [
            field
            for field in StructType.fromDDL(COUNTS_SCHEMA)
            if field.name in partition_columns
        ]
        df = spark.read.schema(StructType(schema)).parquet(
            path, **RECURSIVE_READ_OPTIONS
        )
    return with_partition_columns(df, path)


def _read_footer_fields(spark: SparkSession, paths: list[str]) -> list[StructField]:
    """Read fields from Parquet footers, recursively bisecting the file list on merge conflicts."""
    try:
        return spark.read.parquet(
            *paths, mergeSchema=True, **RECURSIVE_READ_OPTIONS
        ).schema.fields
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    listing_df = spark.read.schema("any int").parquet(*paths, **RECURSIVE_READ_OPTIONS)
    files = sorted(map(uri_pattern, listing_df.inputFiles()))
    mid = len(files) // 2
    return _read_footer_fields(spark, files[:mid]) + _read_footer_fields(
        spark, files[mid:]
    )


def _resolve_common_type(fields: Sequence[StructField], strict: bool) -> DataType:
    types = {field.dataType.simpleString(): field.dataType for field in fields}
    for chain in TYPE_WIDENING_CHAINS:
        if types.keys() <= set(chain):
            return types[max(types, key=chain.index)]
    if strict and len(types) > 1:
        raise DeliveryError(
            f"Column {fields[0].name} has several types: {', '.join(types)}"
        )
    return fields[0].dataType


def find_missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return required columns missing from ``df`` (case-insensitive), lowercased and sorted."""
    return sorted(
        {name.lower() for name in required} - {name.lower() for name in df.columns}
    )


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise :class:`MissingColumnsError` if any required column is missing."""
    if missing := find_missing_columns(df, required):
        raise MissingColumnsError(missing)


def require_uniform_columns(
    fingerprints_df: DataFrame, path: str, required: Iterable[str]
) -> None:
    """Raise if any file lacks a required column in both its schema and its partition path.

    Spark would read that column as nulls. ``fingerprints_df`` must cover all files under ``path``.
    """
    segments = f"split({SOURCE_FILE}, '/+')"
    is_partition_dir = f"i >= {get_path_depth(fingerprints_df, path)} AND i < size({segments}) - 1 AND contains(part, '=')"
    partition_keys = f"transform(filter({segments}, (part, i) -> {is_partition_dir}), f -> substring_index(f, '=', 1))"
    present_columns = F.expr(
        f"transform(columns || {partition_keys}, name -> lower(name))"
    )
    missing_column = F.explode(
        F.array_except(F.lit([name.lower() for name in required]), present_columns)
    )
    if missing := sorted(
        name for [name] in fingerprints_df.select(missing_column).distinct().collect()
    ):
        raise MissingColumnsError(missing)


def describe_columns(
    spark: SparkSession, deliveries: Mapping[str, DataFrame], required: Sequence[str]
) -> DataFrame:
    """Return one row per delivery and column, marked ``present``, ``missing`` or ``extra``."""
    required_names = {name.lower() for name in required}
    rows = []
    for table, df in deliveries.items():
        missing = find_missing_columns(df, required_names)
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1):
            status = "present" if name.lower() in required_names else "extra"
            rows.append(
                (table, name.lower(), status, ordinal, data_type.lower(), not missing)
            )
        rows.extend((table, name, "missing", None, None, False) for name in missing)
    return create_local_dataframe(
        spark,
        rows,
        "source_table string, column_name string, status string, ordinal int, data_type string,"
        " loadable boolean",
    )
