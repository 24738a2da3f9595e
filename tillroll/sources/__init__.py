"""Readers for order files, archives, lookup tables and the tables in a data directory."""
