"""Table sources: one file or folder per table, Parquet by default.

A dataset folder holds one ``<table>.parquet`` per table. Readers are lazy; the
scan only reads the columns and row groups a query needs (Parquet pushdown).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from crashlens.schema import COLUMN_TYPES, CONFIG_TABLE_NAMES, REQUIRED_COLUMNS


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from a dataset folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, data_dir, n) for n in names)


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw CSV file (or folder of CSV parts) with a header row and
    column types inferred from the text.

    Inference costs one extra pass over the file; production loads should pass
    a schema instead. A missing path raises Spark's path-not-found error.
    """
    return spark.read.csv(path, header=True, inferSchema=True)


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw CSV export as text and type the known columns by name.

    Casting by name (not by position, and not by inference) keeps ZIP codes
    and labels as text and turns junk in numeric columns into null instead
    of failing the read."""
    raw = spark.read.csv(path, header=True, inferSchema=False)
    return raw.select(
        *[
            F.col(c).try_cast(COLUMN_TYPES[c]).alias(c) if c in COLUMN_TYPES else F.col(c)
            for c in raw.columns
        ]
    )


def _reader(spark: SparkSession, fmt: str | None, path: str) -> DataFrame:
    if fmt is None:
        fmt = "parquet" if path.rstrip("/").endswith(".parquet") else "csv"
    if fmt == "csv":
        return read_text_table(spark, path)
    if fmt == "parquet":
        return spark.read.parquet(path)
    return spark.read.format(fmt).load(path)


def check_columns(df: DataFrame, table: str, required) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"table {table!r} lacks required column(s): {', '.join(missing)}")


def load_crash_tables(
    spark: SparkSession, paths: Mapping[str, str], fmt: str | None = "csv"
) -> dict[str, DataFrame]:
    """Bind the six configured crash tables to their paths.

    ``paths`` maps the configured names (Charges, Damages, Endorse,
    Primary_Person, Units, Restrict) to file paths. Without a format, paths that
    end in ``.parquet`` are Parquet and all others CSV. Columns are matched by name,
    values are kept exactly as read (CSV text is typed by column name, see
    :func:`read_text_table`), extra columns are kept. Raises ValueError
    naming the table when a name or path is missing, or naming the column when a
    required column is absent.
    """
    tables: dict[str, DataFrame] = {}
    for config_name, table in CONFIG_TABLE_NAMES.items():
        path = paths.get(config_name)
        if not path:
            raise ValueError(f"no path configured for table {config_name!r}")
        try:
            df = _reader(spark, fmt, path)
        except AnalysisException as e:
            raise ValueError(f"table {config_name!r} cannot be read from {path!r}: {e}") from e
        check_columns(df, config_name, REQUIRED_COLUMNS[table])
        tables[table] = df
    return tables


def table_row_counts(tables: Mapping[str, DataFrame], names: Mapping[str, str]) -> DataFrame:
    """One row per configured name with the number of rows read.

    All counts are computed in a single job: each table contributes one
    partial-aggregated count row, then the rows are unioned.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(config_name).alias("table_name"), "row_count"
        )
        for config_name, df in ((c, tables[t]) for c, t in names.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def crash_tables_load(
    spark: SparkSession, paths: Mapping[str, str], fmt: str = "csv"
) -> DataFrame:
    """Load and validate the six configured tables; return their row counts."""
    tables = load_crash_tables(spark, paths, fmt)
    return table_row_counts(tables, CONFIG_TABLE_NAMES)


def dataset_paths(data_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Configured table paths of a dataset folder."""
    return {c: table_path(data_dir, t, fmt) for c, t in CONFIG_TABLE_NAMES.items()}


def crash_tables_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six tables of a Parquet dataset folder and count their rows."""
    return crash_tables_load(spark, dataset_paths(data_dir), fmt="parquet")
