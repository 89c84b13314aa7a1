"""Readers and writers: source tables, databases, CSV, stored results and scratch space."""
