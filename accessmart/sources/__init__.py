"""Readers for stored tables, ZIP archives, CSV extracts and the JSON municipality register."""
