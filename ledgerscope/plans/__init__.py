"""Composed jobs: the audit run and one entry point per report or query."""
