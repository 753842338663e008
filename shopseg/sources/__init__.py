"""Readers and writers: input tables, CSV, catalog tables, stage tables and saved vectors."""
