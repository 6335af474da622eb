"""Shared test helpers for building source tables and comparing results."""
