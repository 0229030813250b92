"""Helpers shared by the corpus operators: tables, row-wise text measures, global ranks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextvars import ContextVar

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from window_metrics.plans.workspace import fresh_folder
from window_metrics.sources.tables import table_path

#: What tells documents apart: an id may be null or repeated with another text.
DOCUMENT = ["_id", "_hash"]
SAME_DOCUMENT = "_id <=> _of and _hash = _of_hash"

#: Rows that one bucket of a global ranking aims at, and the most buckets it uses.
BUCKET_ROWS = 1_000
MOST_BUCKETS = 100_000


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


#: Whether Spark deletes a query's shuffle files when it ends, instead of when the driver next collects garbage.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Tables that the innermost running ``distilled`` has to delete.
_passing: ContextVar[list[str] | None] = ContextVar("passing tables", default=None)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Cuts the lineage: later jobs read files that every executor reaches, so a
    lost executor costs no recomputation of what came before.  Shuffle files go
    once the table is written, as nothing reads them again.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    passing = _passing.get()
    if passing is not None:
        passing.append(path)
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def shuffled(rows: DataFrame) -> DataFrame:
    """The same rows, to be joined by a shuffle however small Spark takes them to be.

    Its guess comes from compressed files and leaves out what ``explode`` adds, so
    rows that grow with the corpus could end up as one broadcast in the driver.
    """
    return rows.hint("merge")


def distilled(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """What ``build`` returns, written; the tables that were written on the way are deleted.

    Nothing but the result may be read from them afterwards.
    """
    outer = _passing.set([])
    try:
        made = build()
        passing = _passing.get()
    finally:
        _passing.reset(outer)
    result = written(made, name)
    jvm = result.sparkSession.sparkContext._jvm
    for path in passing:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(result.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return result


def utf8(text: str | Column) -> Column:
    """The text's UTF-8 bytes; a null text is empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def identified(docs: DataFrame, id_column: str, text_column: str, *columns: str) -> DataFrame:
    """``text`` as UTF-8 bytes with the columns of DOCUMENT and those named."""
    return docs.select(F.col(id_column).alias("_id"), utf8(text_column).alias("text"), *columns).withColumn("_hash", F.xxhash64("text"))


def squeezed(texts: DataFrame) -> DataFrame:
    """``text`` compressed, for a join that shuffles whole documents; ``expanded`` undoes it inside a Python function."""

    @F.pandas_udf("binary")
    def squeeze(values: pd.Series) -> pd.Series:
        codec = zstandard.ZstdCompressor(level=1)
        return pd.Series([codec.compress(text) for text in values], dtype=object)

    return texts.withColumn("text", squeeze("text"))


def expanded(values: Iterable[bytes]) -> Iterator[bytes]:
    """The texts that ``squeezed`` compressed, one at a time."""
    return map(zstandard.ZstdDecompressor().decompress, values)


def other(rows: DataFrame) -> DataFrame:
    """The same rows with their DOCUMENT columns renamed, to join by SAME_DOCUMENT."""
    return rows.withColumnsRenamed({"_id": "_of", "_hash": "_of_hash"})


def measured(docs: DataFrame, measure: Callable[[bytes], tuple], schema: str, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and the fields of ``measure(text bytes)``.

    Only the two named columns are read, so other columns may have any names.
    The id stays in the JVM and may be null or repeated.
    """
    names = [field.split()[0] for field in schema.split(",")]

    @F.pandas_udf(schema)
    def measure_all(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(text) for text in texts], columns=names, dtype=object)

    rows = docs.select(F.col(id_column), measure_all(utf8(text_column)).alias("_measured"))
    return rows.select(id_column, "_measured.*")


def unit_hash(*columns: str | Column, seed: int = 0) -> Column:
    """A number in [0, 1), evenly spread, fixed by the columns' values and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def ranked(df: DataFrame, rows: int, groups: Iterable[str], key: str, ties: Iterable[str], rank: str) -> DataFrame:
    """Add each row's place (from 0) in its group, in order of ``key`` and then ``ties``.

    ``key`` is evenly spread over [0, 1) in every group, so rows are dealt into
    buckets of neighbouring keys and ranked per bucket; the buckets' counts,
    summed up, give the rest.  No group passes through one task, however large.
    Group columns must not be null.  ``rows`` is about the number of rows.
    """
    groups = list(groups)
    buckets = min(MOST_BUCKETS, 1 + rows // BUCKET_ROWS)
    dealt = df.withColumn("_bucket", F.floor(F.col(key) * buckets).cast("int"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        dealt.groupBy(*groups, "_bucket")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(*groups, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    )
    place = F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy(key, *ties))
    return (
        dealt.withColumn("_place", place)
        .join(counts, [*groups, "_bucket"])
        .withColumn(rank, F.col("_before") + F.col("_place") - 1)
        .drop("_bucket", "_place", "_before")
    )
