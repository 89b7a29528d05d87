"""Recursive file lookup and partition discovery for any directory layout.

By default Spark descends only into ``column=value`` directories, and silently skips all other files
when it finds one. Reads are therefore always recursive, and partition columns are parsed from each
file's path. Values remain strings unless a type is declared, which preserves codes such as ``06``.
"""

import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.text import literal_sql
from panelkit.sources.filesystem import FileSystem

RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true"}

# Placeholder for a null partition value in directory names.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_path_depth(df: DataFrame, path: str) -> int:
    """Count the slash-separated segments of the fully qualified path, including its scheme."""
    return len(re.split("/+", FileSystem(df.sparkSession, path).qualified(path)))


def percent_decode_sql(expr: str) -> str:
    """Build SQL that percent-decodes a string, leaving unescaped or malformed input unchanged."""
    return f"coalesce(try_url_decode(replace({expr}, '+', '%2B')), {expr})"


def get_partition_column_exprs(df: DataFrame, path: str) -> dict[str, str]:
    """Return a SQL expression for each partition column of the files ``df`` reads under ``path``.

    Files outside a matching partition directory keep their own column value. A stream's files are
    not known in advance, so each of its columns is treated as a potential partition column.
    """
    files = [] if df.isStreaming else df.inputFiles()
    if not df.isStreaming and not any("=" in file for file in files):
        return {}
    depth = get_path_depth(df, path)
    fields = {field.name.lower(): field for field in df.schema}
    partition_key_counts = Counter(fields.keys() if df.isStreaming else ())
    for file in files:
        directories = re.split("/+", file)[depth:-1]
        partition_key_counts.update(
            {key[0].lower() for d in directories if (key := re.match(r"\w+(?==)", d))}
        )

    column_exprs = {}
    for key in sorted(partition_key_counts):
        pattern = literal_sql(f"(?iu)^(?:[^/]+/+){{{depth}}}(?:.*/)?{key}=([^/]*)/")
        # Decode twice: values are escaped in the directory name and again in the URI.
        decoded_expr = percent_decode_sql(
            percent_decode_sql(f"regexp_extract(_metadata.file_path, {pattern})")
        )
        field = fields.get(key)
        data_type = field.dataType.simpleString() if field else "string"
        value_expr = (
            f"CAST(nullif({decoded_expr}, '{HIVE_DEFAULT_PARTITION}') AS {data_type})"
        )
        if partition_key_counts[key] != len(files):
            in_partition_expr = f"contains(_metadata.file_path, '=') AND _metadata.file_path RLIKE {pattern}"
            value_expr = f"IF({in_partition_expr}, {value_expr}, {f'`{key}`' if field else 'NULL'})"
        column_exprs[field.name if field else key] = value_expr
    return column_exprs


def with_partition_columns(df: DataFrame, path: str) -> DataFrame:
    """Add the columns from :func:`get_partition_column_exprs` to a DataFrame read from ``path``."""
    columns = {
        name: F.expr(sql) for name, sql in get_partition_column_exprs(df, path).items()
    }
    return df.withColumns(columns) if columns else df
