"""Jobs that maintain persisted tables: landing, the daily run, backfills and incremental merges.

Every job is idempotent: rerunning it on the same output directory does not create duplicates.
"""
