"""Reading and writing the warehouse's tables.

A *table folder* holds one Parquet table per name, as ``<folder>/<name>.parquet``
(a file or a folder); this is how snapshots of the feed and the warehouse are
delivered. A :class:`Warehouse` is a writable folder of tables layered over an
optional read-only snapshot:

* Every table is the snapshot's rows plus slices stored as
  ``<root>/<name>/load_id=<n>/``. A writer first takes a number that nobody
  else gets, writes its slices under it and commits it last, by a note that
  appears at once (see ``terminus.sources.notes``). Readers skip slices that are
  not committed, so a write that is under way, or was stopped half-way, is
  never seen; the job just runs again under a new number.
* A slice can replace what its writer has read of a table, all of it or some
  days. The commit says which slices those are, so what other jobs add
  meanwhile stays.
* Of ``daily_stats`` each day counts in its latest slice only, so a refresh
  writes the days it touches and changes nothing that is stored.
* Jobs that run at the same time reserve the ids they are about to give, and the
  names of new members with them: one that meets a name reserved by another uses
  the same id. Both may then store that member, which readers see once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terminus.operators.dedupe import KNOWN_UNIQUE
from terminus.sources.notes import Notes
from terminus.sources.schema import ALL_SCHEMAS, DIMENSIONS, PARTITION_COLUMNS, WAREHOUSE_SCHEMAS

# Tables whose days are replaced as a whole by later slices.
BY_DAY = ("daily_stats",)
# Days whose trips are known to hold no copies, with their numbers of rows and trips.
UNIQUE_DAYS = "unique_days"
LOAD_ID = "load_id"
LOAD_LOG = f"{LOAD_ID} int, max_trip_id bigint, trips_loaded bigint"


def _conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types."""
    schema = ALL_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _by_partition(df: DataFrame, parts: list[str]) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    The rebalance hint lets adaptive execution split a large day into
    several tasks while keeping few files per day.
    """
    return df.hint("rebalance", *parts)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared column order and types."""
    return _conform(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"), name)


def try_read(spark: SparkSession, path: str, folder: bool = True,
              schema: T.StructType | None = None) -> DataFrame | None:
    """Read a Parquet table, or None when the path does not exist yet."""
    try:
        reader = spark.read.option("basePath", path) if folder else spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


class Warehouse:
    """A writable folder of warehouse tables, optionally over a snapshot folder."""

    def __init__(self, spark: SparkSession, root: str, snapshot: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshot = snapshot.rstrip("/") if snapshot else None
        self._numbers, self._commits, self._reserved = (
            Notes(spark, self.path(name)) for name in ("_load_numbers", "_load_log", "_reserved_ids"))
        self._replaced: dict[int, dict] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _written(self, name: str) -> DataFrame | None:
        schema = None
        if name in WAREHOUSE_SCHEMAS:
            schema = T.StructType(WAREHOUSE_SCHEMAS[name].fields + [T.StructField(LOAD_ID, T.IntegerType())])
        return try_read(self.spark, self.path(name), schema=schema)

    def _snapshot(self, name: str) -> DataFrame | None:
        if not self.snapshot:
            return None
        return try_read(self.spark, f"{self.snapshot}/{name}.parquet", folder=False)

    def read(self, name: str) -> DataFrame:
        """The table as it stands: every committed row that no later write replaced."""
        return _conform(self._read(name, self._commits.read()), name)

    def read_trips(self) -> DataFrame:
        """The trips, and whether each row is known to have no copy (``known_unique``).

        Loads give every trip an id of its own, so only rows that came with the
        snapshot can have copies, and only on days not marked as free of them. The
        answer depends on a row's partition alone, so readers need not look at rows for it.
        """
        commits = self._commits.read()
        rows, marks = self._read("trips", commits), self.read_side(UNIQUE_DAYS)
        days = [] if marks is None else [r[0] for r in marks.where("known_unique").select("arrival_date").collect()]
        unique = F.col(LOAD_ID).isin([n for n, note in commits.items() if note.get("unique_trips")]) | F.col("arrival_date").isin(days)
        return rows.select(*[f.name for f in WAREHOUSE_SCHEMAS["trips"].fields], unique.alias(KNOWN_UNIQUE))

    def read_without(self, name: str, load_ids: list[int]) -> DataFrame:
        """The table as it would stand without some loads."""
        return _conform(self._read(name, {n: note for n, note in self._commits.read().items() if n not in load_ids}), name)

    def read_before(self, name: str, load_id: int) -> DataFrame:
        """The table as the writer of ``load_id`` is to read it before it replaces rows.

        What is committed after the first such read is left out, and stays
        when the rows are replaced.
        """
        return _conform(self._read(name, self._basis(load_id)), name)

    def _basis(self, load_id: int) -> dict[int, dict]:
        basis = self._replaced.setdefault(load_id, {"commits": self._commits.read(), "tables": {}})
        return basis["commits"]

    def _read(self, name: str, commits: dict[int, dict]) -> DataFrame:
        # Whoever replaces rows has read all earlier replacements, so the one that has read most is the last.
        replaced = sorted(((n, note["replaced"][name]) for n, note in commits.items() if name in note.get("replaced", {})),
                          key=lambda one: len(one[1]["loads"]))
        rewrite = next((by for _, by in reversed(replaced) if by["days"] is None), None)
        gone = set(rewrite["loads"]) if rewrite else set()
        by_day = {day: by["loads"] for n, by in replaced if by["days"] and n not in gone for day in by["days"]}

        written, parts = self._written(name), []
        if written is not None:
            written = self._without_days(written.where(F.col(LOAD_ID).isin([n for n in commits if n not in gone])), by_day)
            if name in DIMENSIONS:
                written = written.dropDuplicates([c for c in written.columns if c != LOAD_ID])
            parts.append(written)
        snapshot = self._snapshot(name) if rewrite is None else None
        if snapshot is not None:
            parts.append(self._without_days(_conform(snapshot, name).withColumn(LOAD_ID, F.lit(0)), by_day))
        if not parts:
            raise FileNotFoundError(f"table {name} not found in {self.root}")
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        if name in BY_DAY and written is not None:
            latest = rows.groupBy("arrival_date").agg(F.max(LOAD_ID).alias(LOAD_ID))
            rows = rows.join(latest, ["arrival_date", LOAD_ID], "left_semi")
        return rows

    @staticmethod
    def _without_days(rows: DataFrame, by_day: dict[str, list[int]]) -> DataFrame:
        """``rows`` without the days that later slices replaced; both columns are partitions of what is stored."""
        together: dict[tuple, list[str]] = {}
        for day, loads in by_day.items():
            together.setdefault(tuple(loads), []).append(day)
        for loads, days in together.items():
            rows = rows.where(~(F.col(LOAD_ID).isin(0, *loads) & F.col("arrival_date").isin([dt.date.fromisoformat(d) for d in days])))
        return rows

    def read_slice(self, name: str, *load_ids: int) -> DataFrame:
        """The rows that some committed loads added to a table."""
        rows = self._written(name).where(F.col(LOAD_ID).isin(*load_ids))
        return _conform(rows, name).distinct() if name in DIMENSIONS else _conform(rows, name)

    def replace_table(self, name: str, df: DataFrame, load_id: int, days: list | None = None) -> None:
        """Replace a table, or only some of its days, by ``df`` once the load is committed.

        Rows that ``df`` keeps have to be read with ``read_before``.
        """
        self.write_slice(name, df, load_id)
        loads = sorted(n for n in self._basis(load_id) if n != load_id)
        self._replaced[load_id]["tables"][name] = {"loads": loads, "days": None if days is None else [str(d) for d in days]}

    def next_load_id(self) -> int:
        """Take a number for a new write of slices; no other writer gets it.

        Every writer of slices (loads, dimension builds, refreshes, rewrites) takes
        its number here before its first write and commits it last.
        """
        while True:
            load_id = max(self._numbers.numbers() | self._commits.numbers(), default=0) + 1
            if self._numbers.put(load_id, {}):
                return load_id

    def commit(self, load_id: int, max_trip_id: int | None = None, trips_loaded: int = 0, unique_trips: bool = False) -> None:
        """Record a finished write of slices in the load log, which makes them visible at once.

        ``unique_trips``: no trip of the write has a copy, in it or elsewhere.
        """
        note = {"max_trip_id": max_trip_id, "trips_loaded": trips_loaded, "unique_trips": unique_trips}
        if replaced := self._replaced.pop(load_id, {}).get("tables"):
            since = [n for n, other in self._commits.read().items() for t in replaced
                     if t in other.get("replaced", {}) and n not in replaced[t]["loads"]]
            if since:
                raise RuntimeError(f"load {load_id} replaces rows that load {since[0]} has replaced meanwhile; run it again")
            note["replaced"] = replaced
        if not self._commits.put(load_id, note):
            raise RuntimeError(f"load {load_id} is committed already")

    def is_committed(self, load_id: int) -> bool:
        return load_id in self._commits.numbers()

    def notes(self, name: str) -> Notes:
        """Numbered notes of a job, kept with the warehouse."""
        return Notes(self.spark, self.path(name))

    def load_log(self) -> DataFrame:
        """One row per committed write: its number, the largest trip id after it and the trips it added."""
        return self.spark.createDataFrame([(n, note["max_trip_id"], note["trips_loaded"])
                                           for n, note in self._commits.read().items()], LOAD_LOG)

    def largest_trip_id(self) -> int | None:
        """The largest trip id by the load log; None if no load has noted one. Ids start anew where trips were emptied."""
        commits = self._commits.read()
        found = [note["max_trip_id"] for n, note in commits.items() if n >= self._emptied(commits)]
        return max((top for top in found if top is not None), default=None)

    @staticmethod
    def _emptied(commits: dict[int, dict]) -> int:
        """The write that last emptied the trips, or 0."""
        return max((n for n, note in commits.items() if note["max_trip_id"] == 0 and "trips" in note.get("replaced", {})), default=0)

    def reserve(self, load_id: int, make, keep: bool = True) -> None:
        """Reserve ids for a write: the note that ``make(notes of other unfinished writes)`` returns.

        Of two writers at once one is asked again, with the other's note among those it
        is given. Notes from before the warehouse was last emptied don't count. Without
        ``keep`` nothing is reserved: the ids are only looked at.
        """
        def note(earlier: dict[int, dict]) -> dict:
            commits = self._commits.read()
            others = [r for r in earlier.values() if r[LOAD_ID] > self._emptied(commits) and r[LOAD_ID] not in commits]
            return make(others) | {LOAD_ID: load_id}

        if keep:
            self._reserved.add(note)
        else:
            note(self._reserved.read())

    def write_slice(self, name: str, df: DataFrame, load_id: int) -> None:
        """Write one load's rows of a table, replacing that load's slice."""
        df = _conform(df, name)
        parts = PARTITION_COLUMNS.get(name)
        if parts:
            df = _by_partition(df, parts)
        writer = df.write.mode("overwrite")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(f"{self.path(name)}/{LOAD_ID}={load_id}")

    def reserve_stat_ids(self, load_id: int, largest: int, count: int) -> int:
        """Set ids of new statistics rows aside; returns the id before the first of them."""
        bases = []

        def ids(others: list[dict]) -> dict:
            bases.append(max([largest, *[o["stat_ids_to"] for o in others if "stat_ids_to" in o]]))
            return {"stat_ids_to": bases[-1] + count}

        self.reserve(load_id, ids)
        return bases[-1]

    def write_days(self, name: str, df: DataFrame, load_id: int | None = None) -> None:
        """Replace the days of ``name`` that ``df`` holds rows for, all at once."""
        load_id = load_id or self.next_load_id()
        self.write_slice(name, df, load_id)
        self.commit(load_id)

    def write_table(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Write a side table of the warehouse (quarantine, logs) in full."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def reset(self) -> None:
        """Empty the seven warehouse tables; neither snapshot nor earlier rows show through."""
        load_id = self.next_load_id()
        for name, schema in WAREHOUSE_SCHEMAS.items():
            self.replace_table(name, self.spark.createDataFrame([], schema), load_id)
        self.commit(load_id, max_trip_id=0)

    def read_side(self, name: str) -> DataFrame | None:
        """A side table (quarantine, logs) or None when it was never written."""
        return self._written(name)
