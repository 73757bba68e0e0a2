"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velostar.operators import shared_dir

#: Texts are handed to a column function in slices of about this many bytes, to bound a worker's memory.
SLICE_BYTES = 8 << 20


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """`df` written to the shared checkpoint folder and read from there, so that later stages
    neither recompute it nor lose it with an executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def schema_with(df: DataFrame, ddl: str) -> StructType:
    """The schema of `df` with the columns of `ddl` at its end; these replace columns of the same name."""
    added = StructType.fromDDL(ddl)
    names = {f.name.lower() for f in added}
    return StructType([f for f in df.schema if f.name.lower() not in names] + list(added))


def slices(batch: pa.RecordBatch, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about `max_bytes`; a single larger row stays whole."""
    rows = max(1, batch.num_rows * max_bytes // max(batch.nbytes, 1))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def with_python_columns(
    df: DataFrame, ddl: str, prepare: Callable[[], Callable[[pa.RecordBatch], dict[str, Iterable]]], keep: str | None = None
) -> DataFrame:
    """Add the columns of `ddl`, computed a batch at a time, behind the untouched columns of `df`.

    `prepare` runs once per task and returns the function from a batch to the new columns. With
    `keep`, only rows whose new boolean column of that name is true stay, and no column is added.
    """
    added = StructType.fromDDL(ddl)
    schema = df.schema if keep else schema_with(df, ddl)
    kept = [f.name for f in schema if keep or f.name not in added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        columns = prepare()
        for batch in batches:
            for part in slices(batch):
                new = columns(part)
                if keep:
                    yield part.filter(pa.array(new[keep], pa.bool_()))
                    continue
                arrays = [part.column(part.schema.get_field_index(n)) for n in kept]
                arrays += [pa.array(new[n], arrow.field(n).type) for n in added.names]
                yield pa.RecordBatch.from_arrays(arrays, names=[*kept, *added.names])

    return df.mapInArrow(run, schema)


def unit_hash(*columns) -> Column:
    """A number in (0, 1] that the given values decide, evenly spread over different values."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) + F.lit(1)) / F.lit(float(1 << 53))


def if_small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """`df`, a few numbers or short strings a row, marked for broadcast if it has at most `rows` rows;
    beyond that a join shuffles."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
