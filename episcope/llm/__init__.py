"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operation: its general interface on DataFrames first,
then the query that runs it over a folder of tables.
"""
