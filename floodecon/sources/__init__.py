"""Readers and writers: stored tables, flood runs, IO sheets, shapes and datasets."""
