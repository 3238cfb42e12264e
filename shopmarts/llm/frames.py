"""Helpers shared by the text operators: batched column maps, stored steps, global order."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import shopmarts
from shopmarts.sources.sinks import run_folder

#: Text handled at once inside a task, so that a batch of long documents stays small in memory.
PIECE_BYTES = 4 << 20

ARROW_TYPES = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()),
}


PACKAGE_FILE = "shopmarts-code.zip"


def share_package(spark: SparkSession) -> None:
    """Let Spark hand this package to its Python workers, once per application."""
    context = spark.sparkContext
    if any(f.endswith(PACKAGE_FILE) for f in context.listFiles):
        return
    root = os.path.dirname(os.path.abspath(shopmarts.__file__))
    path = os.path.join(tempfile.mkdtemp(prefix="code-"), PACKAGE_FILE)
    with zipfile.ZipFile(path, "w") as archive:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    file = os.path.join(folder, name)
                    archive.write(file, os.path.relpath(file, os.path.dirname(root)))
    context.addPyFile(path)


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: StructType | str) -> DataFrame:
    """``mapInArrow`` with this package at hand in the workers."""
    share_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def column(name: str) -> Column:
    """The column of exactly this name, dots and back quotes included."""
    return F.col("`" + name.replace("`", "``") + "`")


def stored(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` to the session's shared storage and read it back.

    Later steps then restart from the stored copy when an executor is lost.
    """
    path = run_folder(df.sparkSession, f"llm/{step}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def pieces(batch: pa.RecordBatch, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``limit`` bytes, one row at least."""
    if not batch.num_rows:
        return
    rows = max(1, int(batch.num_rows * limit / max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, rows):
        part = batch.slice(start, rows)
        if part.num_rows > 1 and part.get_total_buffer_size() and part.nbytes > 4 * limit:
            yield from pieces(part, limit)
        else:
            yield part


def map_rows(df: DataFrame, inputs: Sequence[str], fields: dict[str, str],
             compute: Callable[..., Sequence], keep: Sequence[str] | None = None) -> DataFrame:
    """Add the columns ``fields`` (name -> type), computed from the ``inputs`` of many rows at once.

    ``compute`` takes one Python list per input and returns one sequence per
    field.  ``keep`` names the columns carried through (default: all); an
    input column named like a new field is replaced by it.
    """
    keep = [c for c in (df.columns if keep is None else keep) if c not in fields]
    source = df.select(*[column(c).alias(f"k{i}") for i, c in enumerate(keep)],
                       *[column(c).alias(f"x{i}") for i, c in enumerate(inputs)])
    schema = StructType([df.schema[c] for c in keep])
    for name, kind in fields.items():
        schema = schema.add(name, StructType.fromDDL(f"x {kind}")["x"].dataType)
    names, types, n = [*keep, *fields], [ARROW_TYPES[k] for k in fields.values()], len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                made = compute(*[part.column(n + i).to_pylist() for i in range(len(inputs))])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:n], *[pa.array(v, t) for v, t in zip(made, types)]], names)

    return map_batches(source, run, schema)


def hash_share(*columns: Column | str) -> Column:
    """A number in [0, 1) that depends on the columns' values alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / F.lit(float(1 << 30))


def shuffle_parts(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
