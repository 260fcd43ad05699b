"""Keeping the full manifest current while inventory rows stream in.

Rows may arrive in any order and any number of micro-batches, and late rows
count: a marker listed months after its files still backs them.  The result
after every row has arrived equals the batch full manifest.

Each micro-batch is merged into a small per-district state with ordinary
DataFrame operations (``foreachBatch``).  The state holds two kinds of rows:

* reach: per (mode, district, file month) the latest marker time that can
  back files of that month (``markers.marker_reach``).  At most seven rows per
  district and marker month; it only grows.
* candidates: per (mode, district, type) the current winner, plus any
  not-yet-backed files that sort above it and could still win once their
  marker arrives.  A backed file below the winner can never win again, since
  backing is never withdrawn, so it is dropped; the state does not grow with
  the number of files already superseded.

Districts are dealt to a fixed number of parts by hash.  A batch reads and
writes only the parts of the districts it has rows of, so its cost follows what
arrived and not all that ever did.

Every batch writes a new version committed under its batch id
(``sources.versions``): the parts it changed, the winners that changed, and an
index that names for each part the version that holds it.  The job remembers
its last committed version; after a restart it reads it once from the commit
records.  A replayed batch whose version is already committed does nothing; a
batch stopped part-way left an uncommitted folder no reader sees and is
recomputed from the previous committed version.  Together with the stream's own
checkpoint of source progress this makes a restart resume exactly where the
stopped run left off.  A state location belongs to one stream checkpoint.

District exclusion applies on input and the ledgers when the manifest is
read, after the winners are chosen, as in the batch manifest.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.dates import month_index
from tidemark.operators import filters, ledger, markers
from tidemark.operators.ordering import newest_first_struct
from tidemark.operators.rows import distinct_rows
from tidemark.schemas import (
    DATA_FILE_TYPES,
    EXCLUDED_DISTRICTS,
    FILE_COLUMNS,
    INVENTORY_SCHEMA,
    KNOWN_FILE_TYPES,
    MANIFEST_COLUMNS,
    MAX_MARKER_MONTHS,
)
from tidemark.sources import versions
from tidemark.sources.tables import loaded_keys

GROUP = ["mode", "district", "file_type"]
CANDIDATE_COLUMNS = ["mode", *FILE_COLUMNS]
REACH_COLUMNS = ["mode", "district", "file_month", "backed_until"]
STATE_SCHEMA = (
    "mode string, district string, file_type string, file_name string, last_modified timestamp_ntz, "
    "key string, size bigint, is_winner boolean, file_month int, backed_until timestamp_ntz"
)
INDEX_SCHEMA = "part int, parts int, path string"
CHANGE_SCHEMA = (
    "mode string, district string, file_type string, file_name string, last_modified timestamp_ntz, "
    "key string, size bigint, batch_id bigint, path string"
)


def inventory_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Inventory rows read as a stream from parquet files arriving under ``path``."""
    reader = spark.readStream.schema(INVENTORY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamingManifest:
    """The streaming full manifest, with its state kept under ``state_location`` in ``parts`` parts.

    The number of parts is fixed once a state exists.
    """

    state_location: str
    excluded: Sequence[str] = EXCLUDED_DISTRICTS
    max_months: int = MAX_MARKER_MONTHS
    parts: int = 64
    _progress: dict = field(default_factory=dict, compare=False, repr=False)

    # Input ---------------------------------------------------------------------

    def relevant_rows(self, rows: DataFrame) -> DataFrame:
        """Rows that can change a manifest: known types with district and time, outside excluded districts."""
        kept = filters.exclude_districts(filters.filter_file_types(rows, KNOWN_FILE_TYPES), self.excluded)
        return kept.where(F.col("last_modified").isNotNull()).select(*CANDIDATE_COLUMNS)

    # State ---------------------------------------------------------------------

    def state_index(self, spark: SparkSession, version: versions.Version | None) -> dict[int, str]:
        """For each part of the state as of ``version``, the folder that holds it."""
        if version is None:
            return {}
        rows = spark.read.schema(INDEX_SCHEMA).json(f"{version.path}/index").collect()
        if any(r["parts"] != self.parts for r in rows):
            raise ValueError(f"the state has {rows[0]['parts']} parts, not {self.parts}")
        return {r["part"]: r["path"] for r in rows}

    def _read_state(self, spark: SparkSession, folders: Iterable[str]) -> tuple[DataFrame, DataFrame]:
        """Reach and candidates of some parts."""
        folders = list(folders)
        reader = spark.read.schema(STATE_SCHEMA)
        state = reader.parquet(*folders) if folders else spark.createDataFrame([], STATE_SCHEMA)
        is_reach = F.col("backed_until").isNotNull()
        return state.where(is_reach).select(*REACH_COLUMNS), state.where(~is_reach).select(*CANDIDATE_COLUMNS, "is_winner")

    def last_committed(self, spark: SparkSession) -> versions.Version | None:
        """The newest committed state version (read from storage once, then remembered)."""
        if "last" not in self._progress:
            self._progress["last"] = versions.latest(spark, self.state_location)
        return self._progress["last"]

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of relevant rows into the state (idempotent per batch id)."""
        spark = batch.sparkSession
        version = versions.batch_version_id(batch_id)
        previous = self.last_committed(spark)
        if previous is not None and previous.version >= version:
            return
        part = F.pmod(F.xxhash64("district"), F.lit(self.parts)).cast("int")
        index = self.state_index(spark, previous)

        batch = batch.persist()
        try:
            touched = [r[0] for r in batch.select(part).distinct().collect()]
            old_reach, old_candidates = self._read_state(spark, [index[p] for p in touched if p in index])
            reach = (
                old_reach.unionByName(markers.marker_reach(batch, ("mode",), self.max_months))
                .groupBy("mode", "district", "file_month")
                .agg(F.max("backed_until").alias("backed_until"))
            )
            arrived = batch.where(F.col("file_type").isin(list(DATA_FILE_TYPES))).select(*CANDIDATE_COLUMNS)
            pool = distinct_rows(old_candidates.select(*CANDIDATE_COLUMNS).unionByName(arrived))
            rated = (
                pool.withColumn("_file_month", month_index(F.col("last_modified")))
                .join(reach.withColumnRenamed("file_month", "_file_month"), ["mode", "district", "_file_month"], "left")
                .withColumn("_backed", F.coalesce(F.col("last_modified") < F.col("backed_until"), F.lit(False)))
                .withColumn("_order", newest_first_struct(exclude=GROUP))
            )
            best = rated.where("_backed").groupBy(*GROUP).agg(F.min("_order").alias("_best"))
            is_winner = F.col("_backed") & F.col("_order").eqNullSafe(F.col("_best"))
            may_still_win = ~F.col("_backed") & (F.col("_best").isNull() | (F.col("_order") < F.col("_best")))
            candidates = (
                rated.join(best, GROUP, "left")
                .where(is_winner | may_still_win)
                .select(*CANDIDATE_COLUMNS, is_winner.alias("is_winner"))
            )
            winners_before = old_candidates.where("is_winner").select(*CANDIDATE_COLUMNS)

            def write(path: str) -> None:
                # Every district of the batch has a marker's reach or a candidate, so each touched part gets a folder.
                state = candidates.unionByName(reach, allowMissingColumns=True).withColumn("part", part)
                state.hint("rebalance", "part").write.mode("errorifexists").partitionBy("part").parquet(f"{path}/state")
                written = {p: f"{path}/state/part={p}" for p in touched}
                places = [(p, self.parts, folder) for p, folder in (index | written).items()]
                spark.createDataFrame(places, INDEX_SCHEMA).coalesce(1).write.mode("errorifexists").json(f"{path}/index")
                _, now = self._read_state(spark, written.values())
                changed = now.where("is_winner").select(*CANDIDATE_COLUMNS).subtract(winners_before)
                changed.select("*", F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(path).alias("path")).write.mode(
                    "errorifexists"
                ).parquet(f"{path}/changes")

            self._progress["last"] = versions.write_version(spark, self.state_location, write, version=version)
        finally:
            batch.unpersist()

    def start(
        self,
        rows: DataFrame,
        checkpoint_location: str,
        available_now: bool = True,
        processing_time: str | None = None,
    ) -> StreamingQuery:
        """Start maintaining the manifest from the streaming inventory ``rows``.

        Progress is checkpointed at ``checkpoint_location``; starting again
        with the same location resumes after the last committed batch.
        """
        self._progress.pop("last", None)
        self.last_committed(rows.sparkSession)
        writer = (
            self.relevant_rows(rows)
            .writeStream.foreachBatch(self.merge_batch)
            .option("checkpointLocation", checkpoint_location)
        )
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    # Results -------------------------------------------------------------------

    def candidates(self, spark: SparkSession) -> DataFrame:
        """The kept files as of the last committed batch: winners, and newer files still waiting for a marker."""
        index = self.state_index(spark, versions.latest(spark, self.state_location))
        return self._read_state(spark, index.values())[1]

    def winners(self, spark: SparkSession) -> DataFrame:
        """Current winner per (mode, district, type), before any ledger."""
        return self.candidates(spark).where("is_winner").select(*CANDIDATE_COLUMNS)

    def manifest(self, spark: SparkSession, students: DataFrame, grades: DataFrame) -> DataFrame:
        """The manifest as of the last committed batch: winners not yet loaded."""
        unloaded = ledger.drop_loaded(self.winners(spark), students, grades)
        return filters.project_manifest(unloaded).select(*MANIFEST_COLUMNS)

    def changes(self, spark: SparkSession, students: DataFrame, grades: DataFrame) -> DataFrame:
        """Every manifest change, batch by batch.

        One row per group whose winner changed in a batch: ``change`` is
        ``set`` when the new winner is to be loaded and ``cleared`` when it is
        already in a ledger, so the group leaves the manifest.
        """
        commits = versions.committed_versions(spark, self.state_location)
        if commits is None:
            return spark.createDataFrame([], CHANGES_OUTPUT_SCHEMA)
        written = spark.read.schema(CHANGE_SCHEMA).parquet(versions.every_attempt(self.state_location, "changes"))
        changed = written.join(commits.select("path"), "path", "left_semi")
        loaded = loaded_keys(students, grades)

        def labelled(rows: DataFrame, change: str) -> DataFrame:
            return rows.select(
                "batch_id",
                F.lit(change).alias("change"),
                F.col("mode").alias("bucket_type"),
                "district",
                "file_name",
                "file_type",
                "last_modified",
                "key",
            )

        return labelled(ledger.ledger_anti_join(changed, loaded), "set").unionByName(
            labelled(ledger.ledger_semi_join(changed, loaded), "cleared")
        )


CHANGES_OUTPUT_SCHEMA = (
    "batch_id bigint, change string, bucket_type string, district string, file_name string, "
    "file_type string, last_modified timestamp_ntz, key string"
)
