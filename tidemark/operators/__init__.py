"""DataFrame-to-DataFrame building blocks: filters, marker backing, top-1, row numbers, ledger joins, snapshot differences, batching and audits."""
