"""Readers and writers: directory listings, source rows, event logs and broker topics."""
