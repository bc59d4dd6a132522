"""Small intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from carestar.session import checkpoint_dir, work_root


def stored(table: DataFrame) -> DataFrame:
    """``table`` written once under the session's shared folder and read back.

    The planner then knows its real size, so it broadcasts it exactly when it is small enough.
    """
    path = f"{work_root(table.sparkSession)}/llm/{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def checkpointed(table: DataFrame) -> DataFrame:
    """``table`` computed once into the shared checkpoint folder, so that a lost executor costs no rerun."""
    checkpoint_dir(table.sparkSession)
    return table.checkpoint()
