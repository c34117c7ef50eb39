"""Preparing text corpora for training: filtering, deduplication, mixing, tokens and shards.

One module per operator. Each takes and returns DataFrames; ``jobs`` holds one
``(spark, tables_dir)`` function per operator with its production settings.
"""
