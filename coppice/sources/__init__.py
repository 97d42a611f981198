"""Readers and writers: input tables, CSV, metrics files, models, responses and the audit log."""
