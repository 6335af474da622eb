"""Agent-level wallet ledger reports: statements, balances and fees."""
