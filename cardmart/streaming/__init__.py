"""Structured Streaming jobs that incrementally update warehouse tables from files and feed lines.

Each call processes all data that has arrived since the previous run, then returns. Source offsets
are stored alongside the tables, so a job can restart without losing or duplicating rows.
"""
