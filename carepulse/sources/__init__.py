"""Readers and writers: the raw feed, lookup tables, CSV, JDBC and catalog tables."""
