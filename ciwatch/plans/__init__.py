"""End-to-end jobs: reports, ledger runs, the outbox, loading and backfills."""
