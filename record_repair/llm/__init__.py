"""Preparing text for language-model training: filters, joins, formatting and packing.

Every operator takes DataFrames and column names and returns a DataFrame; the
reports in :mod:`record_repair.llm.reports` run them over a folder of tables.
"""
