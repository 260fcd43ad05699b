"""Declared schemas and the fixed vocabulary of the file-loading domain.

Districts upload ``student`` and ``course_grade`` files and then a
``legacy_transcript`` file that marks the upload as complete.  Three
environments ("modes") keep their own listing of uploaded objects and their
own ledgers of what has already been loaded.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Data file types that a manifest can select.
STUDENT = "student"
COURSE_GRADE = "course_grade"
DATA_FILE_TYPES = (STUDENT, COURSE_GRADE)

# The completion marker written after a district's data files.
MARKER = "legacy_transcript"

# Every file type the manifests look at; anything else is ignored.
KNOWN_FILE_TYPES = (STUDENT, COURSE_GRADE, MARKER)

# Environments, each with its own inventory rows and ledgers.
MODES = ("archive", "review", "import")

# Administrative districts that never get a manifest row.
EXCLUDED_DISTRICTS = ("opsadmin", "opsunifiedadmin")

# A marker backs a data file when it is at most this many calendar-month
# boundaries later than the file.
MAX_MARKER_MONTHS = 6

# Rows per work unit handed to downstream loaders.
BATCH_SIZE = 10

# Dataset names used for work units, in message order.
STUDENTS_DATASET = "students"
COURSE_GRADES_DATASET = "course_grades"
DATASET_OF_TYPE = {STUDENT: STUDENTS_DATASET, COURSE_GRADE: COURSE_GRADES_DATASET}

# Status text sent when a manifest has nothing to load: a JSON string.
END_PROCESS_MESSAGE = '"end process"'

# The six columns that identify one listed object version.
FILE_COLUMNS = ("district", "file_type", "file_name", "last_modified", "key", "size")

INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("district", T.StringType()),
        T.StructField("file_type", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("last_modified", T.TimestampNTZType()),
        T.StructField("key", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("mode", T.StringType()),
        T.StructField("listed_at", T.TimestampNTZType()),
    ]
)

# An earlier listing of one mode: the first six inventory columns.
SNAPSHOT_SCHEMA = T.StructType([INVENTORY_SCHEMA[c] for c in FILE_COLUMNS])

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("record_no", T.IntegerType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Columns of the full manifest, in the order they are returned.
MANIFEST_COLUMNS = ("bucket_type", "district", "file_name", "file_type", "last_modified", "key")

# Column order of the published CSV (the mode tag comes last).
MANIFEST_CSV_COLUMNS = ("district", "file_name", "file_type", "last_modified", "key", "bucket_type")

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("bucket_type", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_type", T.StringType()),
        T.StructField("last_modified", T.TimestampNTZType()),
        T.StructField("key", T.StringType()),
    ]
)

INCREMENTAL_COLUMNS = ("district", "file_name", "file_type", "last_modified", "key")

INCREMENTAL_SCHEMA = T.StructType([MANIFEST_SCHEMA[c] for c in INCREMENTAL_COLUMNS])


def check_mode(mode: str) -> str:
    """Return ``mode`` if it names a known environment, else raise ``ValueError``."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {', '.join(MODES)}")
    return mode
