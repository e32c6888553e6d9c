"""What the training-data operators share: word splitting and Arrow helpers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.session import stored


def words_of(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, as UTF-8; a null text has none."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit value for each word, comparable within one Python process only."""
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def per_value(fn: Callable[[object], object], ddl: str, *columns: Column | str) -> Column:
    """``fn`` applied to each row's values of ``columns`` in Arrow batches, as a column of type ``ddl``.

    Struct types take tuples in field order. The column counts as nondeterministic so that
    filters on it are not pushed below it, which would run ``fn`` twice.
    """
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import DataType

    kind = to_arrow_type(DataType.fromDDL(ddl))

    @F.arrow_udf(ddl)
    def call(*arrays: pa.Array) -> pa.Array:
        rows = list(map(fn, *(a.to_pylist() for a in arrays)))
        if not pa.types.is_struct(kind):
            return pa.array(rows, kind)
        fields = zip(*rows, strict=True) if rows else [[] for _ in kind]
        return pa.StructArray.from_arrays([pa.array(list(v), f.type) for v, f in zip(fields, kind, strict=True)], fields=list(kind))

    return call.asNondeterministic()(*columns)


def row_hash(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes that tell rows apart. Spark's hash skips nulls, so it is told where they are."""
    nulls = F.concat(*[F.when(F.col(f"`{c}`").isNull(), "1").otherwise("0") for c in columns])
    return [F.xxhash64(F.lit(i), nulls, *[f"`{c}`" for c in columns]) for i in range(2)]


def stored_alone(df: DataFrame, job: str) -> DataFrame:
    """``df`` stored and read back, and the shuffle files of the jobs so far removed from the executors' disks.

    Spark removes them once the driver's garbage collector finds that no plan needs them, which on a
    large heap may be long after the last use. For steps that shuffle much.
    """
    out = stored(df, job)
    df.sparkSession._jvm.System.gc()
    return out


def free_name(df: DataFrame, wish: str) -> str:
    """``wish``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish
