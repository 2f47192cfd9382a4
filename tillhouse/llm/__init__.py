"""Text preparation for language model training: filtering, deduplication, sanitisation, scoring, mixing and packing.

Operators take documents with ``doc_id`` and ``text`` columns; some also need ``source``. Unless documented otherwise:

* null text is treated as an empty string, and a null id or source as a regular value;
* texts are never truncated;
* duplicate input rows produce duplicate output rows, and empty input produces empty output;
* extra columns, regardless of name, are ignored by operators that report on documents and passed through
  unchanged by those that return documents, except that ``n_chars`` is updated when the text changes.

Nothing outside this package depends on it.
"""
