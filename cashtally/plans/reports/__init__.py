"""The seven daily reconciliation reports. Each report overwrites its output table."""
