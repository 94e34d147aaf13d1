"""Operators that prepare text, conversations and embeddings for model training.

Each module holds one operator with its own general interface and the job that
applies it to a folder of tables.  Nothing else in the library imports this
subpackage.
"""
