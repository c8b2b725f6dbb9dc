"""Keeping the monitoring outputs current from a streamed log."""
