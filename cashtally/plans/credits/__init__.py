"""Agent credit reports: reconciliation against deposits and credit latency."""
