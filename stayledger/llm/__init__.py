"""Text corpus preprocessing for language model training.

Operators take DataFrames of documents (``doc_id``, ``text``) or of embeddings, and
:mod:`stayledger.llm.queries` applies each one to a directory of tables. The rest of the library
does not depend on this package.
"""
