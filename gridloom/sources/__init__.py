"""Readers and writers for input tables, stored tables, landing folders, CSV files and workbooks."""
