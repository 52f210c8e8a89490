"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames, and a
``*_query`` style function of (spark, folder of tables) that applies it to a
whole table. Nothing outside this subpackage imports it.
"""
