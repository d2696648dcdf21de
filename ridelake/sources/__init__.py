"""Readers and writers: delivered tables, feed lines, CSV files, fact store, JDBC."""
