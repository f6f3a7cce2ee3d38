"""Preparing text and vectors for language-model training.

Each module holds one operator with a general interface and, at its end, the
``*_job(spark, source_dir)`` function that applies it to a whole table.
"""
