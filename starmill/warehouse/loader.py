"""Load extracts into the persisted star schema."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.concurrency import run_concurrently
from starmill.operators.frames import conform_to_schema, create_local_df, union_all
from starmill.operators.integrity import ConstraintViolation
from starmill.operators.upsert import INSERTED, REJECTED, UPDATED
from starmill.plans import models
from starmill.plans.models import ModelOptions
from starmill.schema import (
    DIM_DATE,
    FACT_ORDER_ITEMS,
    REAL,
    STAR_TABLES,
    TABLES,
    TEXT,
    WHOLE,
    Table,
)
from starmill.sources.extract import (
    SourceCounts,
    Extract,
    count_source_rows,
    validate_extract,
)
from starmill.storage.parquet import Part, observe_counts
from starmill.storage.store import TableStore
from starmill.warehouse.constraints import (
    VIOLATION_COLUMNS,
    staged_violations,
    find_rows_missing_ids,
)
from starmill.warehouse.feed import CHANGE_FEED, feed_columns, feed_of, read_feed
from starmill.warehouse.ledger import find_missing_loads, next_load_no, record_load
from starmill.warehouse.lineage import STAGED_FILES, record_lineage, stage_files
from starmill.warehouse.merge import draft_of, merge_table
from starmill.warehouse.staging import write_staging

log = logging.getLogger(__name__)

# Load metadata tables.
AUDIT = "load_audit"
QUARANTINE = "quarantine"
VIOLATIONS = "violations"

# Tables that a load modifies through draft copies.
_DRAFT_TABLES = (*TABLES, *map(feed_of, STAR_TABLES), QUARANTINE)

# Every input row has one of these outcomes. rows_folded counts rows deduplicated by key within a load or aggregated.
OUTCOME_COUNTS = (
    "rows_unidentified",
    "rows_folded",
    "rows_rejected",
    "rows_unchanged",
    "rows_inserted",
    "rows_updated",
)
AUDIT_COUNTS = ("rows_read", "rows_staged", *OUTCOME_COUNTS, "row_count")
AUDIT_COLUMNS = {
    "load_no": WHOLE,
    "table_name": TEXT,
    **dict.fromkeys(AUDIT_COUNTS, WHOLE),
}


class LoadRejectedError(ConstraintViolation):
    """A strict load violates constraints. It remains staged, and the ``violations`` table lists the invalid rows."""


class LoadPending(RuntimeError):
    """Another load is staged and must be finished or abandoned first."""


class NothingPending(RuntimeError):
    """There is no staged load to finish or abandon."""


@dataclass(frozen=True)
class LoadOptions(ModelOptions):
    """Load options, in addition to the cleaning and modelling options."""

    strict: bool = False
    """Reject the entire load if any row violates a constraint, instead of quarantining that row."""
    tables: Sequence[Table] = STAR_TABLES
    """The tables to load, parents before children. Other tables are left unchanged."""


DEFAULT_LOAD_OPTIONS = LoadOptions()


class PendingLoad(TypedDict):
    """Persisted state of a load between staging and publishing."""

    load_no: int
    numbered: bool
    """Whether the caller supplied the load number."""
    origin: str
    """Fingerprint of the load options and source row counts."""
    unchecked: bool
    """Whether the load is strict and has not yet passed validation."""
    merged: list[str]
    """The tables whose staged rows have been merged into their drafts."""
    counts: dict[str, dict[str, int]]
    """The audit counts collected so far for each staged table."""


class Warehouse:
    """The star schema stored at ``location``.

    A load is staged, merged into drafts of the dimensions and then the fact table, and published by atomically swapping
    in all drafts. Each step is committed at the location, so readers never see a partial load, and after an
    interruption any process can resume it with ``finish`` without repeating completed steps.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.store = TableStore(spark, location)
        self._create_absent_tables()

    def read(self, name: str) -> DataFrame:
        """Read a published table, a staging table, or one of ``load_audit``, ``quarantine`` and ``violations``."""
        return self.store.read(name).drop(*self.store.tables[name].partition_by)

    def of_last_load(self, name: str) -> DataFrame:
        """Return the rows that the last published load added to a metadata table, such as ``load_audit``."""
        return (
            self.read(name).filter(F.col("load_no") == self.last_load).drop("load_no")
        )

    def changes(self, after_load: int | None = None) -> DataFrame:
        """Return one row per key inserted or updated by each published load, optionally only after ``after_load``."""
        feed_df = read_feed(self.store)
        return (
            feed_df
            if after_load is None
            else feed_df.filter(F.col("load_no") > after_load)
        )

    def create_views(self) -> None:
        """Register a snapshot of the published tables as temporary views of the same names for ``spark.sql``.

        The fact view also exposes ``purchase_month``; filtering on it enables partition pruning.
        """
        drafts = set(map(draft_of, self.store.tables))
        for name in self.store.tables.keys() - drafts:
            self.store.read(name).createOrReplaceTempView(name)
        self.changes().createOrReplaceTempView(CHANGE_FEED)

    @property
    def last_load(self) -> int | None:
        """The number of the most recently published load."""
        return self.store.notes.get("last_load")

    @property
    def next_load(self) -> int:
        return next_load_no(self.store)

    @property
    def pending_load(self) -> int | None:
        """The number of the load that is staged but not yet published."""
        return self.store.notes.get("pending", {}).get("load_no")

    def require_idle(self) -> None:
        if self.pending_load is not None:
            raise LoadPending(
                f"Load {self.pending_load} has to be finished or abandoned first"
            )

    def load(
        self,
        extract: Extract,
        load_no: int | None = None,
        options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    ) -> None:
        """Stage, merge and publish an extract. Reloading the same extract is idempotent."""
        self.stage(extract, load_no, options)
        self.finish()

    def catch_up(
        self, extract: Extract, options: LoadOptions = DEFAULT_LOAD_OPTIONS
    ) -> None:
        """Apply each of an extract's numbered loads, in order, to the tables that are missing it.

        Raises ``LoadOutOfOrder`` if a table is missing a load but has a later one. Use ``load`` to apply it anyway.
        """
        for load_no, load_extract, table_names in find_missing_loads(
            self.store, extract, [table.name for table in options.tables]
        ):
            self.load(
                load_extract,
                load_no,
                replace(options, tables=[TABLES[name] for name in table_names]),
            )

    def stage(
        self,
        extract: Extract,
        load_no: int | None = None,
        options: LoadOptions = DEFAULT_LOAD_OPTIONS,
        files: DataFrame | None = None,
    ) -> None:
        """Clean and model an extract into the staging tables, creating any missing tables.

        ``load_no`` defaults to the next load number. Restaging the pending load is a no-op, or raises
        ``LoadPending`` if its rows or options have changed. If ``files``, the report on the extract's expected
        source files, is provided, file lineage is published with the load.
        """
        tables = options.tables
        has_load_no = load_no is not None
        sources = models.get_required_sources(tables, options)
        validate_extract(extract, sources)
        if has_load_no and load_no == self.pending_load:
            fingerprint_matches = (
                _load_fingerprint(count_source_rows(extract, sources), options)
                == self._pending["origin"]
            )
            if not (
                fingerprint_matches
                and all(self._is_staged(extract, table, options) for table in tables)
            ):
                raise LoadPending(
                    f"Load {load_no} was staged with other rows or options; finish or abandon it first"
                )
            return
        self.require_idle()
        load_no = load_no if has_load_no else self.next_load
        with self.store.transaction():
            self._create_absent_tables()
            for name in _DRAFT_TABLES:
                self.store.clone(name, draft_of(name))
            staging_task = partial(self._stage_sources, extract, load_no, options)
            lineage_tasks = (
                [] if files is None else [partial(stage_files, self.store, files)]
            )
            source_counts, *_ = run_concurrently(
                self.store.spark, [staging_task, *lineage_tasks]
            )
            counts = {
                table.name: {
                    "rows_read": source_counts[table.source.name].rows,
                    "rows_unidentified": source_counts[table.source.name].unidentified,
                    "rows_staged": self.store.row_count(table.staging),
                }
                for table in tables
            }
            self.store.notes["pending"] = PendingLoad(
                load_no=load_no,
                numbered=has_load_no,
                origin=_load_fingerprint(source_counts, options),
                unchecked=options.strict,
                merged=[],
                counts=counts,
            )

    def finish(self) -> None:
        """Run the remaining steps of the pending load and publish it."""
        self.merge_dimensions()
        self._merge([FACT_ORDER_ITEMS])
        self._publish()

    def merge_dimensions(self) -> None:
        """Merge the pending load's dimensions, parents first. Raises ``LoadRejectedError`` for an invalid strict load."""
        if self._pending["unchecked"]:
            self._check_strictly()
        self._merge([table for table in STAR_TABLES if table is not FACT_ORDER_ITEMS])

    def abandon(self) -> None:
        """Discard the pending load, leaving the published tables unchanged."""
        with self.store.transaction():
            for name in _DRAFT_TABLES:
                self.store.drop(draft_of(name))
            self._clear_staging()

    @property
    def _pending(self) -> PendingLoad:
        if self.pending_load is None:
            raise NothingPending(f"No load is staged at {self.store.location}")
        return self.store.notes["pending"]

    def _create_absent_tables(self) -> None:
        if self.store.tables.keys() >= set(_DRAFT_TABLES):
            return
        for table in STAR_TABLES:
            partition_columns = table.partition_columns
            self.store.create(
                table.name,
                {**table.columns, **partition_columns},
                table.key,
                list(partition_columns),
            )
            self.store.create(feed_of(table), feed_columns(table))
            if table.staging not in self.store.tables:
                self.store.create(table.staging, table.columns)
        for name, columns in {
            AUDIT: AUDIT_COLUMNS,
            QUARANTINE: VIOLATION_COLUMNS,
            VIOLATIONS: VIOLATION_COLUMNS,
        }.items():
            self.store.create(name, columns)

    def _stage_sources(
        self, extract: Extract, load_no: int, options: LoadOptions
    ) -> dict[str, SourceCounts]:
        """Write the staging tables, quarantine rows with missing IDs, and return the row counts of each source.

        A source needs no separate counting pass if its total can be derived from its staged and quarantined rows.
        """
        tables = options.tables
        sources = models.get_required_sources(options.tables, options)
        sources_to_count = [
            source for source in sources if source not in models.RAW_ROW_COUNT_EXPRS
        ]
        source_counts = (
            count_source_rows(extract, sources_to_count) if sources_to_count else {}
        )
        sizes = {name: counts.rows for name, counts in source_counts.items()}
        sources_with_all_ids = {
            name for name, counts in source_counts.items() if not counts.unidentified
        }
        tables_to_check = [
            table for table in tables if table.source.name not in sources_with_all_ids
        ]

        def quarantine_rows_missing_ids() -> dict[str, int]:
            if not tables_to_check:
                return {}
            missing_ids_df, observation = observe_counts(
                find_rows_missing_ids(extract, tables_to_check, load_no),
                "table_name",
                TABLES,
            )
            self.store.append(draft_of(QUARANTINE), missing_ids_df)
            return observation.get

        staging_task = partial(
            write_staging,
            self.store,
            extract,
            tables,
            options,
            {DIM_DATE: models.purchase_days},
            sizes,
        )
        valid_id_counts, missing_id_counts = run_concurrently(
            self.store.spark, [staging_task, quarantine_rows_missing_ids]
        )
        for table, row_count in valid_id_counts.items():
            source_counts[table.source.name] = SourceCounts(
                row_count + missing_id_counts[table.name], missing_id_counts[table.name]
            )
        return {source.name: source_counts[source.name] for source in sources}

    def _is_staged(self, extract: Extract, table: Table, options: LoadOptions) -> bool:
        """Return whether the extract matches the staged rows by checksum. Floats are rounded, as means can vary slightly."""
        df = models.clean_source(extract, table.source, options)
        df = conform_to_schema(
            models.purchase_days(df) if table is DIM_DATE else df, table.columns
        )
        values = (
            F.round(name, 8) if dtype == REAL else F.col(name)
            for name, dtype in table.columns.items()
        )
        checksum = F.sum(F.hash(*values, *map(F.isnull, table.columns)))
        return (
            df.agg(checksum).first()[0]
            == self.read(table.staging).agg(checksum).first()[0]
        )

    def _check_strictly(self) -> None:
        load_no = self.pending_load
        checks = (
            partial(staged_violations, self.store, TABLES[name], load_no)
            for name in self._pending["counts"]
        )
        with self.store.transaction():
            self.store.overwrite(
                VIOLATIONS, union_all(run_concurrently(self.store.spark, checks))
            )
            self._pending["unchecked"] = self.store.row_count(VIOLATIONS) > 0
        if violation_count := self.store.row_count(VIOLATIONS):
            raise LoadRejectedError(
                f"Load {load_no} has {violation_count} rows that break constraints; see the table {VIOLATIONS}"
            )

    def _merge(self, requested_tables: Sequence[Table]) -> None:
        """Merge tables concurrently, each as soon as its parent is merged. Each may have at most one parent among them."""
        load_no = self.pending_load
        unmerged = self._pending["counts"].keys() - self._pending["merged"]
        tables = [table for table in requested_tables if table.name in unmerged]
        results: dict[Table, dict[str, Part]] = {}

        def merge_with_children(parent: Table) -> None:
            results[parent] = merge_table(self.store, parent, load_no)
            merge_all([table for table in tables if parent in table.parents.values()])

        def merge_all(ready_tables: list[Table]) -> None:
            run_concurrently(
                self.store.spark,
                (partial(merge_with_children, table) for table in ready_tables),
            )

        if tables:
            with self.store.transaction():
                merge_all(
                    [
                        table
                        for table in tables
                        if not set(tables) & set(table.parents.values())
                    ]
                )
                for table in tables:
                    self._record_merge(table, results[table])

    def _record_merge(self, table: Table, parts: dict[str, Part]) -> None:
        self.store.attach(draft_of(QUARANTINE), parts[REJECTED])
        for outcome in (INSERTED, UPDATED):
            self.store.attach(draft_of(feed_of(table)), parts[outcome])
        counts = self._pending["counts"][table.name]
        counts |= {f"rows_{outcome}": part.rows for outcome, part in parts.items()}
        candidate_count = sum(part.rows for part in parts.values())
        counts["rows_folded"] = (
            counts["rows_read"] - counts["rows_unidentified"] - candidate_count
        )
        counts["row_count"] = self.store.row_count(draft_of(table.name))
        self._pending["merged"].append(table.name)
        log.info("Load %d merged into %s: %s", self.pending_load, table.name, counts)

    def _publish(self) -> None:
        load_no = self.pending_load
        audit_rows = [
            (load_no, name, *map(counts.get, AUDIT_COUNTS))
            for name, counts in self._pending["counts"].items()
        ]
        with self.store.transaction():
            self.store.append(
                AUDIT,
                create_local_df(self.store.spark, audit_rows, AUDIT_COLUMNS).coalesce(
                    1
                ),
            )
            for name in _DRAFT_TABLES:
                self.store.rename(draft_of(name), name)
            if self.store.row_count(STAGED_FILES):
                record_lineage(self.store, load_no)
            record_load(
                self.store, load_no, self._pending["counts"], self._pending["numbered"]
            )
            self._clear_staging()
        log.info("Load %d is published at %s", load_no, self.store.location)

    def _clear_staging(self) -> None:
        for name in self._pending["counts"]:
            self.store.truncate(TABLES[name].staging)
        if STAGED_FILES in self.store.tables:
            self.store.truncate(STAGED_FILES)
        del self.store.notes["pending"]


def _load_fingerprint(
    source_counts: dict[str, SourceCounts], options: LoadOptions
) -> str:
    return repr(
        source_counts
        | vars(options)
        | {"tables": [table.name for table in options.tables]}
    )
