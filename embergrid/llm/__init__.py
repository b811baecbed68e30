"""Operators that turn a web crawl into training data for language models.

Documents have ``doc_id`` (long) and ``text`` columns; pages have ``page_id``, ``url`` and
``html``. Unless documented otherwise, operators follow these conventions:

* Null text is treated as an empty string. Text is never truncated, regardless of length.
* Empty input produces an empty result with the usual output schema.
* Duplicate input rows are preserved in the output.
* Extra columns pass through unchanged, unless an output column of the same name overwrites them.
  Filters return exactly the input columns.

Nothing else in Embergrid depends on this subpackage.
"""
