"""Token totals by source, language and tokenizer, kept current by signed changes.

An insert adds the counts of its text and a delete takes them away again; a
revision is a delete of the old text and an insert of the new one.  Each batch
of changes is reduced to one signed row per group and added to the totals of
the batch before.  A batch becomes visible by its commit record, and a batch
that is already committed is not applied again, so a rerun changes nothing.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import work_area
from tidemark.sources import versions

GROUP = ["source", "lang", "tokenizer"]
_TOTALS = "source string, lang string, tokenizer string, docs long, tokens long"
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _count(name: str, ranks_file: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        encoding = tiktoken.Encoding(name, pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            sums: dict[tuple, list[int]] = {}
            for text, source, lang, sign in zip(*(batch[c].to_pylist() for c in ("text", "source", "lang", "sign"))):
                total = sums.setdefault((source, lang), [0, 0])
                total[0] += sign
                total[1] += sign * len(encoding.encode_ordinary(text or ""))
            keys, values = list(zip(*sums)) if sums else ((), ()), list(zip(*sums.values())) if sums else ((), ())
            columns = [pa.array(keys[0], pa.string()), pa.array(keys[1], pa.string()), pa.array([name] * len(sums), pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(v, pa.int64()) for v in values)], [*GROUP, "docs", "tokens"])

    return run


def signed_counts(changes: DataFrame, ranks_path: str) -> DataFrame:
    """``source, lang, tokenizer, docs, tokens``: what ``changes`` add to the totals.

    ``changes`` has ``text, source, lang`` and ``sign`` (1 for an insert, -1
    for a delete).  ``ranks_path`` is a byte-pair rank file that the driver can
    read; its name is the tokenizer's version.  NULL and empty texts count as
    documents of no tokens, NULL sources and languages as groups of their own,
    and a NULL ``sign`` as an insert.  Repeated rows count each.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    name = os.path.splitext(os.path.basename(ranks_path))[0]
    rows = changes.select("text", "source", "lang", F.coalesce("sign", F.lit(1)).cast("int").alias("sign"))
    return rows.mapInArrow(_count(name, ranks), _TOTALS).groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))


def read_totals(spark: SparkSession, location: str) -> DataFrame:
    """The totals after the newest committed batch; no rows before the first."""
    current = versions.latest(spark, location)
    return spark.createDataFrame([], _TOTALS) if current is None else spark.read.schema(_TOTALS).parquet(current.path)


def apply_batch(spark: SparkSession, location: str, batch_id: int, changes: DataFrame) -> bool:
    """Add signed counts (see ``signed_counts``) to the totals at ``location``.

    Batches are applied in the order of their ids, by one writer.  A batch not
    newer than the last committed one is skipped, and False returned.  Groups
    whose documents are all gone leave the totals.
    """
    version, current = versions.batch_version_id(batch_id), versions.latest(spark, location)
    if current is not None and version <= current.version:
        return False
    totals = read_totals(spark, location).unionByName(changes).groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    versions.write_version(spark, location, lambda path: totals.where("docs <> 0 OR tokens <> 0").write.parquet(path), version)
    return True


def token_totals_job(spark: SparkSession, tables_dir: str, tokenizers: tuple[str, ...] = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")) -> DataFrame:
    """Totals of all documents, one committed batch for each tokenizer file in the folder ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("sign", F.lit(1))
    location = work_area(spark, "token_totals", uuid.uuid4().hex)
    for batch_id, name in enumerate(tokenizers):
        apply_batch(spark, location, batch_id, signed_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], name)))
    return read_totals(spark, location)
