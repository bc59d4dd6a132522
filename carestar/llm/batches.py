"""Running a function over Arrow batches of one id column and one content column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

# Rows handled at once: texts of a batch are held in memory several times over.
BATCH_ROWS = 500


def map_texts(
    docs: DataFrame,
    function: Callable[[pa.Array], dict[str, object]],
    fields: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Apply ``function`` to whole texts, batch by batch, and return the id plus its columns.

    ``fields`` is the DDL of the returned columns. A null text is passed on as an empty one. Only
    the id and the text are read, so other columns of ``docs`` may have any name.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    added = _parse_datatype_string(fields)
    schema = StructType([docs.select(id_col).schema[0], *added.fields])
    arrow = to_arrow_schema(schema)
    names = added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                columns = function(part.column(1))
                arrays = [pa.array(columns[n], type=arrow.field(n).type) for n in names]
                yield pa.RecordBatch.from_arrays([part.column(0).cast(arrow.field(0).type), *arrays], schema=arrow)

    return source.mapInArrow(run, schema)
