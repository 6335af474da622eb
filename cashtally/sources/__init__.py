"""Readers for the operator's tables and the bank's statement files."""
