"""Spark column expressions used by the operators."""
