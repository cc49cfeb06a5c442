"""Readers: tables, queries, partitions, landed record files and JDBC."""
