"""Incremental versions of the history rollups, score tables and load reports."""
