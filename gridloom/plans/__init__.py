"""Batch jobs and audits over the tables in a data directory.

Each job updates a store directory and returns a report. Jobs are safe to interrupt at any point and rerun.
"""
