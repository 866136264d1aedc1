"""Text corpus preparation for language model training.

The operators take and return DataFrames; ``jobs`` applies them to a data directory. Documents have
an integer ``doc_id`` and a ``text``; pages have an integer ``page_id``, a ``url`` and ``html``.
Nothing else in the library depends on this package.
"""
