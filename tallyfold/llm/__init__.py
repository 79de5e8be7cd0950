"""Text corpus preparation for language model training.

The operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. They read only the
columns they specify, so other columns can have any name. Empty input produces empty output.
Nothing else in the library imports this package.
"""
