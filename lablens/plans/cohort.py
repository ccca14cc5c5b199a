"""Cohorts of batches and processes near a molecular-weight target.

Both sides of the lab pick their working set the same way: the complex's
computed MW within a tolerance of a target, and not a plate-scale run. The
optional narrowing filters (project, format, names, recency) are off by
default. All of them are column predicates, so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lablens.functions.predicates import MW_TOLERANCE, PLATE_VOLUMES, excluding, in_token_list, within

DEFAULT_MW_TARGET = 150000.0
DEFAULT_RECENT_DAYS = 1095


def cohort_predicate(
    mw_target: float,
    tolerance: float = MW_TOLERANCE,
    mw_col: str = "final_protein_complex_mw_computed",
    volume_col: str = "volume_ml",
    excluded_volumes=PLATE_VOLUMES,
) -> Column:
    """MW within the band (ends included) and volume not a plate size.

    NULL MW or NULL volume fails, as it would in SQL.
    """
    return within(mw_col, mw_target, tolerance) & excluding(volume_col, excluded_volumes)


def narrowing_predicate(
    project: str | None = None,
    fmt: str | None = None,
    names: str | None = None,
    name_col: str = "name",
    days: int | None = None,
    as_of: dt.datetime | None = None,
    ts_col: str = "created_at",
    by_date: bool = False,
) -> Column | None:
    """The optional cohort filters; None when none is requested.

    ``project`` and ``fmt`` compare exactly. ``names`` is a space-separated
    list (None keeps all, '' keeps none). ``days`` keeps rows created at or
    after ``as_of`` minus that many days: to the microsecond, or, with
    ``by_date``, from the start of that calendar day.
    """
    preds: list[Column] = []
    if project is not None:
        preds.append(F.col("project") == F.lit(project))
    if fmt is not None:
        preds.append(F.col("format") == F.lit(fmt))
    name_pred = in_token_list(name_col, names)
    if name_pred is not None:
        preds.append(name_pred)
    if days is not None:
        if as_of is None:
            raise ValueError("a recency filter needs an explicit as_of")
        ts = F.col(ts_col)
        # Export timestamps have no zone; a zoned literal would move with the session's or the driver's zone.
        instant = F.lit(as_of.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
        if by_date:
            preds.append(F.to_date(ts) >= F.date_sub(F.to_date(instant), days))
        else:
            preds.append(ts >= instant - F.make_dt_interval(F.lit(days)))
    if not preds:
        return None
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def batch_cohort(source_batch: DataFrame, mw_target: float = DEFAULT_MW_TARGET,
                 tolerance: float = MW_TOLERANCE, **narrowing) -> DataFrame:
    """Batches of the cohort, all columns kept."""
    df = source_batch.where(cohort_predicate(mw_target, tolerance))
    extra = narrowing_predicate(**narrowing)
    return df if extra is None else df.where(extra)


def process_cohort(source_process: DataFrame, mw_target: float = DEFAULT_MW_TARGET,
                   tolerance: float = MW_TOLERANCE, **narrowing) -> DataFrame:
    """Processes of the cohort, all columns kept."""
    df = source_process.where(cohort_predicate(mw_target, tolerance))
    extra = narrowing_predicate(**narrowing)
    return df if extra is None else df.where(extra)


def batch_cohort_report(source_batch: DataFrame, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    return batch_cohort(source_batch, mw_target).select(
        "id", "name", "final_protein_complex_mw_computed", "volume_ml", "format", "project"
    )


def process_cohort_report(source_process: DataFrame, mw_target: float = DEFAULT_MW_TARGET,
                          **narrowing) -> DataFrame:
    return process_cohort(source_process, mw_target, **narrowing).select(
        "id",
        F.col("name").alias("process"),
        F.col("entity").alias("spentity"),
        "format",
        F.col("created_at").alias("process_registered_at"),
    )


def cohort_members(source_batch: DataFrame, source_process: DataFrame,
                   mw_target: float = DEFAULT_MW_TARGET, project: str | None = None,
                   fmt: str | None = None, names: str | None = None) -> DataFrame:
    """Batches and processes of both cohorts, optionally narrowed.

    Processes have no project, so asking for one leaves no process.
    """
    batches = batch_cohort(source_batch, mw_target, project=project, fmt=fmt, names=names).select(
        "id", "name", F.lit("batch").alias("kind"))
    processes = process_cohort(source_process, mw_target, fmt=fmt, names=names).select(
        "id", "name", F.lit("process").alias("kind"))
    if project is not None:
        processes = processes.where(F.lit(False))
    return batches.unionByName(processes)


def recent_batches(source_batch: DataFrame, mw_target: float = DEFAULT_MW_TARGET,
                   days: int = DEFAULT_RECENT_DAYS, as_of: dt.datetime | None = None) -> DataFrame:
    """Cohort batches created within ``days`` x 24 h before ``as_of`` (or later)."""
    return batch_cohort(source_batch, mw_target, days=days, as_of=as_of).select("id", "name", "created_at")


def recent_processes(source_process: DataFrame, mw_target: float = DEFAULT_MW_TARGET,
                     days: int = DEFAULT_RECENT_DAYS, as_of: dt.datetime | None = None) -> DataFrame:
    """Cohort processes registered on or after the date ``days`` before ``as_of``."""
    return process_cohort(source_process, mw_target, days=days, as_of=as_of, by_date=True).select(
        "id", F.col("name").alias("process"), F.col("created_at").alias("process_registered_at"))
