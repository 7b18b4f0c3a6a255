"""Readers and writers: source tables, CSV edge and vertex folders, graph export files."""
