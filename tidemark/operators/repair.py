"""Repair of badly written districts and file types, which would keep a file from being loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import KNOWN_FILE_TYPES

_SPACE = "\t\n\x0b\x0c\r "


def _bare(text: Column) -> Column:
    return F.lower(F.trim(text, F.lit(_SPACE)))


def key_district(key: Column) -> Column:
    """The district that an object key ``inbound/<district>/...`` names, NULL if it names none."""
    return F.nullif(F.regexp_extract(key, r"\Ainbound/([^/]+)/", 1), F.lit(""))


def repair_inventory(inventory: DataFrame) -> DataFrame:
    """``inventory`` with repaired ``district`` and ``file_type``, plus ``repaired``, whether either changed.

    A file type becomes a known one if only case and edge white space differ.
    A district becomes the key's if it is NULL or differs from that only in
    case and edge white space.  Anything else stays, so a second repair changes
    nothing.  A ``repaired`` column of the input is replaced.
    """
    file_type, district, named = F.col("file_type"), F.col("district"), key_district(F.col("key"))
    known = F.when(_bare(file_type).isin(*KNOWN_FILE_TYPES), _bare(file_type)).otherwise(file_type)
    placed = F.when(named.isNotNull() & (district.isNull() | (_bare(district) == _bare(named))), named).otherwise(district)
    columns = [c for c in inventory.columns if c != "repaired"]
    mended = {"file_type": known, "district": placed}
    same = file_type.eqNullSafe(known) & district.eqNullSafe(placed)
    return inventory.select(*[mended.get(c, F.col(f"`{c}`")).alias(c) for c in columns], (~same).alias("repaired"))
