"""Preparing text for training language models: filters, deduplication, mixing and encoding.

Operators take DataFrames with an integer ``doc_id`` and a ``text`` column (or
the columns they name) and ignore every other column, whatever its name.
``queries`` applies them to a folder of tables.
"""
