"""Readers for landed data, and storage for the tables and reports that jobs write."""
