"""Composed dataflows: audit and load, full refresh, transform, reconciliation."""
