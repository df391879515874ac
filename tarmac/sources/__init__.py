"""Readers and writers at the edges of the ELT: tables, CSV files, topic logs, databases."""
