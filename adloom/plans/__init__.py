"""The load jobs: extraction, nightly sync, backfill, breakdown reports and views."""
