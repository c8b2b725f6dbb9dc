"""Whole jobs built from the operators: one model, fleets, refreshes and backfills."""
