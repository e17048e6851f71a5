"""Preparation of text corpora for language-model training, as Spark jobs.

Every module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables.
"""
