"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with at least ``doc_id`` (an integer) and ``text``. Unless
documented otherwise, they handle edge cases as follows:

* Null text is treated as an empty string. Text is never truncated.
* Rows with the same ``doc_id`` and ``text`` are one document, and each gets that document's result.
  Rows that share only the id are different documents.
* A null ``doc_id`` sorts last.
* Extra columns pass through regardless of name, unless a result column of that name replaces them.
* Empty input produces an empty result with the usual schema.
"""
