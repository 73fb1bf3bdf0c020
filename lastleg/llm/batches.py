"""Utilities for running vectorized code over size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lastleg.llm.rows import named, columns_except
from lastleg.sources.scratch import create_scratch_folder

# Processing text needs many times its size in memory, so each task handles only about this many bytes at a time.
SLICE_BYTES = 2**20

Batches = Iterator[pa.RecordBatch]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields columns, as arrays or lists, in schema order."""
    _ship_library(df.sparkSession)
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def apply_and_cast(batches: Batches) -> Batches:
        for columns in func(batches):
            arrays = [
                _as_array(values, field.type)
                for values, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        # Python workers are reused and would otherwise retain freed buffers while idle.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_and_cast, schema)


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Sequence],
    schema: str,
    drop: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed by calling ``func`` with one array per column in ``inputs``.

    New columns replace existing ones of the same name. Columns in ``drop`` are dropped without being copied to Python.
    """
    new_schema = StructType.fromDDL(schema)
    passthrough = columns_except(df, [*new_schema.names, *drop])
    input_df = df.select(
        *(
            column.alias(f"_{i}")
            for i, column in enumerate([*inputs, *map(named, passthrough)])
        )
    )
    num_inputs = len(inputs)

    def compute_columns(batches: Batches) -> Iterator[list]:
        for batch in slices(batches, "_0", slice_bytes):
            yield [*batch.columns[num_inputs:], *func(*batch.columns[:num_inputs])]

    return map_batches(
        input_df,
        compute_columns,
        StructType([*(df.schema[name] for name in passthrough), *new_schema]),
    )


def slices(batches: Batches, column: str, target_size: int = SLICE_BYTES) -> Batches:
    """Split batches by row into slices with about ``target_size`` string bytes or list elements in ``column``."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        yield from runs(
            batch,
            np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // target_size,
        )


def align_batches_to_groups(batches: Batches, key_column: str) -> Batches:
    """Rebatch input sorted by an integer key column so that no group spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key_column].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (
            buffered and buffered[-1][key_column][-1].as_py() != keys[0]
        ):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def iter_groups(batches: Batches, key_column: str) -> Batches:
    """Like :func:`align_batches_to_groups`, but yield one batch per key."""
    for batch in align_batches_to_groups(batches, key_column):
        yield from runs(batch, batch[key_column].to_numpy())


def runs(batch: pa.RecordBatch, *keys: np.ndarray) -> Batches:
    """Split a batch into runs of consecutive rows with equal keys."""
    for start, end in pairwise([*find_run_starts(*keys), len(batch)]):
        yield batch.slice(start, end - start)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, and their offsets. Strings must be non-null."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of :func:`get_string_buffers`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """View each row of a contiguous matrix as one binary value, so that Arrow can hash and compare entire rows."""
    return pa.Array.from_buffers(
        pa.binary(matrix[0].nbytes), len(matrix), [None, pa.py_buffer(matrix)]
    )


def as_one_list(values: pa.Array | np.ndarray) -> pa.Array:
    """Wrap all values in a single-row list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def _as_array(values: pa.Array | Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once, unless it was loaded from an archive, which spark-submit distributes."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    target = create_scratch_folder(spark, "code") / "lastleg-library.zip"
    target.create_bytes(zip_buffer.getvalue())
    sc.addPyFile(target.path)
    _contexts_with_library.add(sc)
