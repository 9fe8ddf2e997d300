"""Looking into physical plans."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Steps that pair every row with every other, or that call Python once per row.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def get_physical_plan(rows: DataFrame) -> str:
    """The physical plan; after the rows have been collected, the one that really ran."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
