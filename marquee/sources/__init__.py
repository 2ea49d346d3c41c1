"""Readers and writers: input tables, landed batches, tab-separated feeds, CSV hand-over."""
