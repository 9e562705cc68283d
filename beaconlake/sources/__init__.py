"""Readers and sinks: raw log, events hub, listing and account exports."""
