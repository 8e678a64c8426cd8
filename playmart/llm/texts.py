"""Values computed from whole texts inside tasks, a batch of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Lower-cases A-Z and leaves every other byte of UTF-8 text as it is.
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def with_text_values(
    df: DataFrame,
    text: str,
    fields: str,
    make: Callable[[], Callable[..., tuple]],
    keep: list[str] | None = None,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """Append columns that a Python function derives from each text.

    ``make`` runs once per task and returns the function, which gets the text's
    UTF-8 bytes (empty for null) and the values of the columns in ``also``, and
    returns one value for each of ``fields`` (DDL).  ``keep`` names the columns
    to carry along, all by default; existing columns named like a new one are
    replaced.
    """
    added = T.StructType.fromDDL(fields)
    kept = [c for c in (df.columns if keep is None else keep) if c not in added.names]
    schema = T.StructType([df.schema[c] for c in kept] + added.fields)
    arrow_types = [to_arrow_type(f.dataType) for f in added.fields]
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value = make()
        for batch in batches:
            data = batch.column(text).cast(pa.binary())
            extra = [batch.column(c) for c in also]
            rows = [
                value(data[i].as_py() or b"", *(e[i].as_py() for e in extra))
                for i in range(len(batch))
            ]
            columns = list(zip(*rows, strict=True)) or [()] * len(arrow_types)
            arrays = [batch.column(c) for c in kept]
            arrays += [pa.array(c, type=t) for c, t in zip(columns, arrow_types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    needed = list(dict.fromkeys([*kept, text, *also]))
    return df.select(*needed).mapInArrow(run, schema)
