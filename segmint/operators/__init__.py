"""Reusable DataFrame operators: joins, windows, aggregates, sampling and calibration."""
