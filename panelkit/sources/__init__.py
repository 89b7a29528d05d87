"""Readers for source data and writers for tables and documents."""
