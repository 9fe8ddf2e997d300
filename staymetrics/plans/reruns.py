"""Rerun individual batch stages or reload archived runs from stored data."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from staymetrics.analytics.metrics import METRICS
from staymetrics.plans import stages
from staymetrics.plans.journal import started_runs
from staymetrics.plans.stages import Extracts
from staymetrics.plans.workflow import (
    EXTRACT,
    OUTPUTS,
    RUNS_FOLDER,
    BatchRun,
    succeeded,
)
from staymetrics.schemas import CURATED, PRESENTATION, RAW, SOURCE_TABLES
from staymetrics.sources.tables import Source
from staymetrics.sources.warehouse import MissingInput, Warehouse

SINGLE_STAGES = (EXTRACT, RAW, CURATED, PRESENTATION)

_STAGE_LOADERS = {RAW: stages.load_raw, CURATED: stages.load_curated}


def run_stage(
    spark: SparkSession,
    stage: str,
    folder: str,
    warehouse: Warehouse,
    source: Source | None = None,
) -> None:
    """Overwrite the tables of one stage, reading only that stage's input.

    Only ``extract`` requires ``source``; it starts a new run that a batch can resume. If any input
    is missing or partially written, :class:`MissingInput` is raised before anything is modified.
    """
    if stage == EXTRACT:
        if source is None:
            raise MissingInput("the extract stage needs a source")
        run_id = f"{EXTRACT}_{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
        BatchRun(spark, source, warehouse, folder, run_id).run(
            (EXTRACT, OUTPUTS[EXTRACT][-1])
        )
    elif stage == PRESENTATION:
        for table in {table for _, inputs in METRICS.values() for table in inputs}:
            warehouse.read(CURATED, table.name)
        succeeded(stages.load_presentation(spark, warehouse))
    else:
        succeeded(
            _STAGE_LOADERS[stage](latest_extracts(spark, folder, warehouse), warehouse)
        )


def reload_run(
    spark: SparkSession, run_id: str, folder: str, warehouse: Warehouse
) -> None:
    """Rebuild all three layers from a run's archived extracts, leaving the archive unchanged.

    An unknown or partially archived run raises :class:`MissingInput` before any layer is modified.
    """
    archived_extracts = BatchRun(
        spark, None, warehouse, folder, run_id
    ).archive.extracts(run_id)
    for load_stage in _STAGE_LOADERS.values():
        succeeded(load_stage(archived_extracts, warehouse))
    succeeded(stages.load_presentation(spark, warehouse))


def latest_extracts(spark: SparkSession, folder: str, warehouse: Warehouse) -> Extracts:
    """Return the last started run's extracts, raising :class:`MissingInput` if incomplete."""
    for run_id in started_runs(spark, f"{folder}/{RUNS_FOLDER}")[-1:]:
        run = BatchRun(spark, None, warehouse, folder, run_id)
        if len(run.journal.finished(EXTRACT)) == len(SOURCE_TABLES):
            return run.extracts
    raise MissingInput(f"{folder} holds no finished extract")
