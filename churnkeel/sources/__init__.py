"""Readers for tables and delivered files, and crash-safe tables for job output."""
