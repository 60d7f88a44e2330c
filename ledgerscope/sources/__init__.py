"""Readers for ledger tables and raw export files, and writers for results."""
