"""Loading staged files into the typed raw zone.

Staged files sit under one prefix per table, as CSV (no header, declared
column order) or Parquet.  A load reads them with the declared schema and
rejects files whose columns do not fit; the raw zone keeps every row as
delivered (repeats, NULLs, odd case and white space).  The menu document is
stored parsed; a document that does not parse is stored as NULL and its row
also goes to a quarantine with the reason.

:class:`RawZoneLoader` loads incrementally.  It keeps a list of the files it has loaded, so a later run takes
only new ones.  A batch of files is written to a folder of its own and counts only once its files are on that
list: a load that stops in between leaves nothing behind that readers see, and the next run writes the same
folder again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType, StringType,
    StructType, TimestampNTZType)

from quiosque.operators.documents import parse_document
from quiosque.sources.schemas import RAW_TABLES, schema_of
from quiosque.sources.store import exists, write_table
from quiosque.sources.tables import conform, table_path

MENU_DOCUMENT = "menu_item_health_metrics_obj"

# Stored types a declared type accepts without loss.
_ACCEPTS = {
    LongType: (LongType, IntegerType, ShortType),
    IntegerType: (IntegerType, ShortType),
    DoubleType: (DoubleType, FloatType, LongType, IntegerType),
    StringType: (StringType,),
    DateType: (DateType,),
    TimestampNTZType: (TimestampNTZType,),
}


class SchemaMismatch(ValueError):
    """Staged files whose columns do not fit the declared schema."""


def check_fits(df: DataFrame, table: str) -> None:
    """Raise :class:`SchemaMismatch` unless names and types fit the declaration."""
    declared = schema_of(table)
    stored = {f.name.lower(): f.dataType for f in df.schema.fields}
    wanted = {f.name.lower(): f.dataType for f in declared.fields}
    if set(stored) != set(wanted):
        raise SchemaMismatch(f"{table}: columns {sorted(set(stored) ^ set(wanted))} do not fit")
    for name, want in wanted.items():
        got = stored[name]
        if isinstance(want, DecimalType):
            ok = isinstance(got, DecimalType) and got.scale <= want.scale and (
                got.precision - got.scale <= want.precision - want.scale)
        else:
            ok = isinstance(got, _ACCEPTS.get(type(want), (type(want),)))
        if not ok:
            raise SchemaMismatch(f"{table}.{name}: stored as {got.simpleString()}, "
                                 f"declared {want.simpleString()}")


# A quoted empty value is an empty text and a missing one is NULL.  Spark's reader gives both the same value
# unless quoted ones come back as a text of their own.
_EMPTY = "\u0001empty\u0001"
_CSV = {"header": "false", "quote": '"', "escape": '"', "lineSep": "\n"}
_BAD_ROW = "_bad_row"


def read_csv(spark: SparkSession, paths: str | list[str], table: str, line_breaks: bool = True,
             keep_bad_rows: bool = False) -> DataFrame:
    """Typed rows of CSV files without a header; a row that does not fit fails the read.

    ``keep_bad_rows`` returns such rows instead, with their text in a column of its own.  Values may hold
    line breaks; without them (``line_breaks=False``) large files are split over tasks.
    """
    schema = StructType([*schema_of(table).fields])
    reader = spark.read.options(**_CSV, emptyValue=_EMPTY, multiLine=line_breaks,
                                mode="PERMISSIVE" if keep_bad_rows else "FAILFAST")
    if keep_bad_rows:
        schema = schema.add(_BAD_ROW, StringType())
        reader = reader.option("columnNameOfCorruptRecord", _BAD_ROW)
    rows = reader.schema(schema).csv(paths)
    return rows.withColumns({f.name: F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name))
                             for f in schema_of(table).fields if isinstance(f.dataType, StringType)})


def write_csv(df: DataFrame, folder: str) -> None:
    """Add ``df`` to a folder of CSV files that :func:`read_csv` reads back unchanged."""
    (df.write.mode("append").options(**_CSV, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                                     timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(folder))


def read_staged(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Typed rows of one table's staged files."""
    if fmt == "csv":
        return read_csv(spark, path, table)
    df = spark.read.parquet(path)
    check_fits(df, table)
    return conform(df, table)


def to_raw(df: DataFrame, table: str) -> DataFrame:
    """Raw-zone form of a table: the menu document parsed to a variant."""
    if table != "menu":
        return df
    return df.withColumn(MENU_DOCUMENT, parse_document(MENU_DOCUMENT))


def unparseable_documents(menu: DataFrame) -> DataFrame:
    """Menu rows whose document text does not parse, with the reason."""
    return (menu.where(F.col(MENU_DOCUMENT).isNotNull() & parse_document(MENU_DOCUMENT).isNull())
            .withColumn("reason", F.lit("menu_item_health_metrics_obj is not valid JSON")))


def load_table(spark: SparkSession, path: str, table: str, raw_root: str,
               fmt: str = "parquet") -> tuple[int, int, int]:
    """Load one table; returns (rows read, rows written, rows quarantined)."""
    staged = read_staged(spark, path, table, fmt)
    seen = Observation(f"load_{table}")
    observed = staged.observe(seen, F.count(F.lit(1)).alias("rows"))
    target = f"{raw_root}/{table}"
    write_table(to_raw(observed, table), target)
    rows_read = int(seen.get["rows"])
    quarantined = 0
    if table == "menu":
        bad = Observation("menu_quarantine")
        write_table(unparseable_documents(staged).observe(bad, F.count(F.lit(1)).alias("rows")),
                    f"{raw_root}/_quarantine/menu")
        quarantined = int(bad.get["rows"])
    written = spark.read.parquet(target).count()
    return rows_read, written, quarantined


def load_raw_zone(spark: SparkSession, staged: dict[str, str], raw_root: str,
                  fmt: str = "parquet") -> DataFrame:
    """Load every staged table; one summary row per table."""
    summary = [(t, *load_table(spark, path, t, raw_root, fmt)) for t, path in staged.items()]
    return spark.createDataFrame(
        summary, "table_name string, rows_read bigint, rows_written bigint, "
                 "rows_quarantined bigint")


class RawZoneLoader:
    """Incremental loads of staged folders into the raw zone: each file once, and only files that fit."""

    def __init__(self, spark: SparkSession, raw_root: str):
        self.spark, self.raw_root = spark, raw_root.rstrip("/")

    def _batch_folder(self, table: str, batch: int) -> str:
        return f"{self.raw_root}/{table}/batch-{batch:08d}"

    def _loaded(self, table: str) -> DataFrame | None:
        """Loaded files (file, batch), or None before the first load."""
        path = f"{self.raw_root}/_loaded/{table}"
        return self.spark.read.schema("file string, batch int").parquet(path) if exists(self.spark, path) else None

    def _batches(self, table: str) -> list[int]:
        loaded = self._loaded(table)
        return [] if loaded is None else sorted(r.batch for r in loaded.select("batch").distinct().collect())

    def read_table(self, table: str) -> DataFrame:
        folders = [self._batch_folder(table, batch) for batch in self._batches(table)]
        if not folders:
            return to_raw(self.spark.createDataFrame([], schema_of(table)), table)
        return self.spark.read.parquet(*folders)

    def _new_files(self, table: str, staged_folder: str) -> list[str]:
        # the reader lists the files; none is opened
        files = [unquote(f) for f in self.spark.read.text(staged_folder).inputFiles()]
        loaded = self._loaded(table)
        if loaded is None:
            return sorted(files)
        listed = self.spark.createDataFrame([(f,) for f in files], "file string")
        return sorted(r.file for r in listed.join(loaded, "file", "left_anti").collect())

    def _misfits(self, table: str, files: list[str], fmt: str) -> dict[str, str]:
        """Files whose columns do not fit, with the reason."""
        if fmt == "csv":
            # whether a row fits shows only when all its columns are read, which keeping the rows ensures
            rows = (read_csv(self.spark, files, table, keep_bad_rows=True)
                    .withColumn("file", F.input_file_name()).persist())
            bad = rows.where(F.col(_BAD_ROW).isNotNull()).groupBy("file").agg(F.count("*").alias("n")).collect()
            rows.unpersist()
            return {unquote(r.file): f"{r.n} rows do not fit" for r in bad}

        def reason(file: str) -> str | None:
            try:
                check_fits(self.spark.read.parquet(file), table)
            except SchemaMismatch as misfit:
                return str(misfit)
            return None
        with ThreadPoolExecutor(16) as pool:            # only footers are read
            return {f: why for f, why in zip(files, pool.map(reason, files)) if why}

    def _write_batch(self, table: str, files: list[str], fmt: str, batch: int) -> int:
        rows = (read_csv(self.spark, files, table) if fmt == "csv"
                else self.spark.read.schema(schema_of(table)).parquet(*files))
        seen = Observation(f"batch_{table}_{batch}")
        write_table(to_raw(rows, table).observe(seen, F.count(F.lit(1)).alias("rows")), self._batch_folder(table, batch))
        if table == "menu":
            write_table(unparseable_documents(rows), f"{self.raw_root}/_quarantine/menu/batch-{batch:08d}")
        return int(seen.get["rows"])

    def _record(self, table: str, files: list[str], batch: int) -> None:
        """From here on the batch counts as loaded."""
        rows = self.spark.createDataFrame([(f, batch) for f in files], "file string, batch int")
        write_table(rows.coalesce(1), f"{self.raw_root}/_loaded/{table}", mode="append")

    def _load_batch(self, table: str, files: list[str], fmt: str, batch: int) -> tuple[int, dict[str, str]]:
        """Load the files that fit; returns their rows and the other files."""
        misfits = self._misfits(table, files, fmt) if fmt == "parquet" else {}
        fitting = [f for f in files if f not in misfits]
        try:
            rows = self._write_batch(table, fitting, fmt, batch) if fitting else 0
        except (PySparkException, Py4JJavaError):
            # a CSV file is only known to fit once it is read, so look for misfits when a load fails
            misfits = misfits or self._misfits(table, files, fmt)
            fitting = [f for f in files if f not in misfits]
            if len(fitting) == len(files):
                raise
            rows = self._write_batch(table, fitting, fmt, batch) if fitting else 0
        if fitting:
            self._record(table, fitting, batch)
        return rows, misfits

    def load(self, table: str, staged_folder: str, fmt: str = "parquet",
             max_files_per_batch: int | None = None) -> int:
        """Load files not loaded before; returns the rows this run appended.

        None of the rows of a file whose columns do not fit are loaded.  The other files are; then
        :class:`SchemaMismatch` names those left out, and a later run tries them again.
        """
        files, appended, left_out = self._new_files(table, staged_folder), 0, {}
        batch = max(self._batches(table), default=-1) + 1
        size = max_files_per_batch or max(1, len(files))
        for start in range(0, len(files), size):
            rows, misfits = self._load_batch(table, files[start:start + size], fmt, batch)
            appended, batch, left_out = appended + rows, batch + 1, left_out | misfits
        if left_out:
            raise SchemaMismatch(f"{table}: not loaded: " + "; ".join(f"{f}: {why}" for f, why in left_out.items()))
        return appended


def reload_summary(spark: SparkSession, loader: RawZoneLoader, staged: dict[str, str],
                   added_by_rerun: dict[str, int]) -> DataFrame:
    rows = [(t, spark.read.parquet(folder).count(), loader.read_table(t).count(),
             added_by_rerun[t]) for t, folder in staged.items()]
    return spark.createDataFrame(rows, "table_name string, rows_in_files bigint, "
                                       "rows_in_table bigint, rows_added_by_rerun bigint")


# --- job over a data folder ----------------------------------------------------

def raw_zone_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the eight raw tables' staged files (the data folder's files)."""
    from quiosque.session import new_workspace
    staged = {t: table_path(data_dir, t) for t in RAW_TABLES}
    return load_raw_zone(spark, staged, f"{new_workspace(spark, 'raw_zone')}/raw")
