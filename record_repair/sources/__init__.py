"""Readers that turn landed files into lines, records and event columns."""
