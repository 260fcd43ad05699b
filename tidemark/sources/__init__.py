"""Scans of the input tables and sinks for manifests, snapshots and versions."""

from tidemark.sources.tables import (
    ModeTables,
    SchemaMismatch,
    Tables,
    loaded_keys,
    scan_by_mode,
    scan_inventory,
    scan_ledger,
    scan_ledger_keys,
    scan_prior,
    union_ledgers,
)

__all__ = [
    "ModeTables",
    "SchemaMismatch",
    "Tables",
    "loaded_keys",
    "scan_by_mode",
    "scan_inventory",
    "scan_ledger",
    "scan_ledger_keys",
    "scan_prior",
    "union_ledgers",
]
