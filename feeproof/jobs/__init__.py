"""Batch jobs that read and write stored data. All of them are safe to rerun."""
