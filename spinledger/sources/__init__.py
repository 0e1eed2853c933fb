"""Readers, writers and the tables maintained by the jobs."""
