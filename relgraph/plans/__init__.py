"""Composed work: catalog queries over a folder of tables and whole batch jobs."""
