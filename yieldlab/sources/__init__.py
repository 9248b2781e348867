"""Readers for the tables and archives the jobs consume."""
