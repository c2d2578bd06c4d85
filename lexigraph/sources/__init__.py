"""Readers and writers: project tables, text part files, offsets, index stores, snapshots."""
