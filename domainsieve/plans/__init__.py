"""Job orchestration: monthly runs, resumable backfills and restatements."""
