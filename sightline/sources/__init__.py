"""Readers for the input tables, and crash-safe writers for output tables and reports."""
