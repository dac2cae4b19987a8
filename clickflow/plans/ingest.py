"""Loading daily exports into the warehouse: one file, the whole backlog, or a given set.

A load is one Spark plan per run: scan the files (columns by header name), enrich every hit,
roll hits up into per-file sessions (one shuffle), number them per file, and overwrite those
files' session partitions. Only then is each file read recorded in the ledger. A run that
stops between the two is repaired by the next run: the file is still pending, its partition
is replaced, and no session is stored twice.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.config import LoadSettings
from clickflow.operators.hits import enrich_hits
from clickflow.operators.sessions import session_groups, with_session_row_id
from clickflow.schema import STORED_SESSION_SCHEMA
from clickflow.sources.csv_scan import scan_access_csv, scan_with_faults, with_line_numbers
from clickflow.sources.listing import discover_log_files, list_export_folder, pending_files
from clickflow.warehouse.quarantine import write_quarantine
from clickflow.warehouse.sessions_store import write_sessions
from clickflow.warehouse.tables import (
    SESSION_TABLE,
    Warehouse,
    create_tables,
    drop_tables,
    read_ledger,
    record_loaded_files,
    refresh_partitions,
    replace_by_nothing,
)

AUDIT_SCHEMA = "source_file string, hits_read bigint, hits_with_ip bigint, sessions_written bigint"


@dataclass
class LoadResult:
    """What a load run read and wrote: files in load order and per-file counts."""

    files: list[str] = field(default_factory=list)
    audit: list[tuple[str, int, int, int]] = field(default_factory=list)

    def audit_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.audit, AUDIT_SCHEMA)


@dataclass(frozen=True)
class PendingFile:
    file_name: str
    path: str
    header: list[str] | None


def load_files(
    spark: SparkSession,
    warehouse: Warehouse,
    files: list[PendingFile],
    settings: LoadSettings = LoadSettings(),
    loaded_at=None,
) -> LoadResult:
    """Loads the given files: sessions written per file partition, then ledger rows.

    Every file read is recorded, including header-only files that yield no sessions. With
    ``settings.quarantine``, damaged lines go to the quarantine table and the sessions are those of the
    others; both come from one stored scan, so each line is in exactly one place.
    """
    if not files:
        return LoadResult()
    headers = {f.path: f.header for f in files if f.header is not None}
    paths, names = [f.path for f in files], [f.file_name for f in files]
    if settings.quarantine:
        lines = with_line_numbers(scan_with_faults(spark, paths, headers, settings))
        write_quarantine(spark, warehouse, lines.where(F.col("fault").isNotNull()), names)
        hits = lines.where(F.col("fault").isNull()).drop("line_no", "fault", "field", "found")
    else:
        hits = scan_access_csv(spark, paths, headers, settings)
    # All groups, the no-IP ones included: they give the lines-read audit and are dropped
    # before the write. They are numbered after every real session of their file, so the ids
    # of stored sessions are unaffected; the numbering's checkpoint serves audit and write.
    groups = session_groups(enrich_hits(hits, settings), "hit_order", settings.wrap_days)
    numbered = with_session_row_id(groups)
    per_file = {
        r["source_file"]: r
        for r in numbered.groupBy("source_file")
        .agg(
            F.sum("num_pages_accessed").alias("hits_read"),
            F.sum(F.when(F.col("ip_address").isNotNull(), F.col("num_pages_accessed"))).alias("hits_with_ip"),
            F.count_if(F.col("ip_address").isNotNull()).alias("sessions"),
        )
        .collect()
    }
    write_sessions(spark, warehouse, numbered.where(F.col("ip_address").isNotNull()))
    without = [name for name in names if name not in per_file or not per_file[name]["sessions"]]
    replace_by_nothing(spark, warehouse, SESSION_TABLE, STORED_SESSION_SCHEMA, without)
    refresh_partitions(spark, warehouse)
    record_loaded_files(spark, warehouse, names, loaded_at)
    audit = []
    for name in names:
        r = per_file.get(name)
        audit.append(
            (name, int(r["hits_read"]), int(r["hits_with_ip"] or 0), int(r["sessions"]))
            if r is not None
            else (name, 0, 0, 0)
        )
    return LoadResult(files=names, audit=audit)


def pending_in_folder(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse,
    settings: LoadSettings = LoadSettings(),
    max_files: int | None = None,
    listing: DataFrame | None = None,
) -> list[PendingFile]:
    """Pending loadable files of the export folder, in load order (bounded by file count)."""
    listed = listing if listing is not None else list_export_folder(spark, folder)
    if "path" not in listed.columns:
        base = folder.rstrip("/")
        listed = listed.withColumn("path", F.concat(F.lit(base + "/"), F.col("file_name")))
    pending = pending_files(
        discover_log_files(listed, settings.file_pattern), read_ledger(spark, warehouse), settings.file_pattern
    )
    if max_files is not None:
        pending = pending.where(F.col("load_order") <= max_files)
    rows = pending.select("file_name", "path", "header", "load_order").orderBy("load_order").collect()
    return [
        PendingFile(r["file_name"], r["path"], r["header"].split(",") if r["header"] is not None else None)
        for r in rows
    ]


def ingest_backlog(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse,
    settings: LoadSettings = LoadSettings(),
    max_files: int | None = None,
    listing: DataFrame | None = None,
    loaded_at=None,
) -> LoadResult:
    """Loads every pending file (or the first ``max_files``) in one run. A rerun loads nothing."""
    files = pending_in_folder(spark, folder, warehouse, settings, max_files, listing)
    return load_files(spark, warehouse, files, settings, loaded_at)


def ingest_next_file(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse,
    settings: LoadSettings = LoadSettings(),
    listing: DataFrame | None = None,
    loaded_at=None,
) -> LoadResult:
    """Loads the first pending file end to end; with nothing pending it changes nothing."""
    return ingest_backlog(spark, folder, warehouse, settings, 1, listing, loaded_at)


def rebuild_warehouse(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse,
    settings: LoadSettings = LoadSettings(),
    listing: DataFrame | None = None,
    loaded_at=None,
) -> LoadResult:
    """Starts over, as after changed page rules: drops all tables, creates them anew and loads every file.

    Nothing of the old tables is left, sessions of files that have gone included. A run that stopped half-way
    is repaired by another one. Only a warehouse from ``managed_warehouse`` can be rebuilt, as the data of
    external tables would stay.
    """
    if not warehouse.managed:
        raise ValueError(f"the data at {warehouse.root} doesn't belong to the catalog; use a managed warehouse")
    drop_tables(spark, warehouse)
    create_tables(spark, warehouse)
    return ingest_backlog(spark, folder, warehouse, settings, listing=listing, loaded_at=loaded_at)
