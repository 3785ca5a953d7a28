"""New columns from whole texts, in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .words import text_slices


def add_columns(rows: DataFrame, compute: Callable[[pa.RecordBatch], Mapping[str, pa.Array]], fields: str,
                text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with columns that ``compute`` makes from batches of whole rows.

    ``fields`` declares the new columns (``"n_words long"``). They replace input
    columns of the same name; columns in ``drop`` are read but not returned.
    Batches hold a bounded amount of text, so memory does not grow with the table.
    """
    made = StructType.fromDDL(fields)
    gone = {name.lower() for name in (*made.fieldNames(), *drop)}
    kept = [field for field in rows.schema.fields if field.name.lower() not in gone]
    names = [field.name for field in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch, text):
                new = compute(piece)
                yield pa.RecordBatch.from_arrays([*(piece.column(name) for name in names), *new.values()],
                                                 names=[*names, *new])

    return rows.mapInArrow(run, StructType([*kept, *made.fields]))



def among_lowest(key: str, rows: int, total: Column | int) -> Column:
    """Whether the hash of ``key`` is low enough to be among the lowest ``rows`` of ``total`` different keys.

    About twice as many pass. A sample of the lowest hashes is then ranked from few
    rows, not from ``rows`` of every partition. All pass where ``total`` is small.
    """
    return F.xxhash64(key) / 2.0**64 + 0.5 <= F.lit(2.0 * rows) / F.greatest(F.lit(total), F.lit(1))
