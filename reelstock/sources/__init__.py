"""Readers and writers for files, directories, tables and the product service."""
