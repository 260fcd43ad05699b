"""Command line: run the scheduled publish, or write one report.

    python -m tidemark publish --tables DIR --mode import --location URI
    python -m tidemark report full_manifest --tables DIR --output URI
    python -m tidemark list

Under ``spark-submit`` the session comes from the submit settings; the
shared work folder is the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from tidemark.plans import full_manifest, incremental, publish, reports
from tidemark.session import build_session

REPORTS = {
    "full_manifest": full_manifest.full_manifest_job,
    "import_manifest": full_manifest.import_manifest_job,
    "incremental_manifest": incremental.incremental_manifest_job,
    "first_run_manifest": incremental.first_run_manifest_job,
    "pending_backlog": reports.pending_backlog_job,
    "suppressed_groups": reports.suppressed_groups_job,
    "unbacked_files": reports.unbacked_files_job,
    "awaiting_marker": reports.awaiting_marker_job,
    "wip_conflicts": reports.wip_conflicts_job,
    "run_status": reports.run_status_job,
    "manifest_counts_by_mode": reports.manifest_counts_by_mode_job,
    "batch_messages": reports.batch_messages_job,
    "incremental_batches": reports.incremental_batches_job,
    "snapshot_diff": reports.snapshot_diff_job,
    "removed_since_snapshot": reports.removed_since_snapshot_job,
    "changed_districts": reports.changed_districts_job,
    "duplicate_listings": reports.duplicate_listings_job,
    "ledger_orphans": reports.ledger_orphans_job,
    "ledger_reloads": reports.ledger_reloads_job,
    "cross_mode_copies": reports.cross_mode_copies_job,
    "case_variant_types": reports.case_variant_types_job,
    "late_listings": reports.late_listings_job,
    "marker_lag_by_district": reports.marker_lag_by_district_job,
    "district_pair_counts": reports.district_pair_counts_job,
    "approx_distinct_files": reports.approx_distinct_files_job,
    "approx_size_quantiles": reports.approx_size_quantiles_job,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("publish", help="compute a mode's manifest and publish it as CSV")
    run.add_argument("--tables", required=True, help="folder holding the input parquet tables")
    run.add_argument("--mode", default="import", help="archive, review or import (any case)")
    run.add_argument("--location", required=True, help="fixed location of the published manifest")

    rep = sub.add_parser("report", help="write one report as parquet")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("--tables", required=True)
    rep.add_argument("--output", required=True, help="new folder to write the report into")

    sub.add_parser("list", help="list report names")

    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(REPORTS)))
        return 0
    spark = build_session()
    if args.command == "publish":
        result = publish.run_and_publish(spark, args.tables, args.mode, args.location)
        print(f"published {result.n_files} files for mode {result.mode} as version {result.published.version}")
        if result.status is not None:
            print(result.status)
        return 0
    REPORTS[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
