"""Bank cash reports: reconciliation against the request log, timing and ownership."""
