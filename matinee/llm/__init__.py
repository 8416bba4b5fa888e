"""Operators that turn a web crawl into training data for language models.

Documents have ``doc_id`` and ``text`` columns, vectors have ``vec_id`` and ``embedding``, and pages have ``page_id``,
``url`` and ``html``. Other columns are ignored or passed through, and are overwritten only if an output column has the
same name. Null text is treated as an empty string. Nothing else in the library depends on this package.
"""
