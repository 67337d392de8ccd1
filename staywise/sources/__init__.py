"""Readers for uploaded files and tables, and storage for job outputs."""
