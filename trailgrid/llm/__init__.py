"""Operators that turn a text corpus into training data for language models.

They read the columns ``doc_id`` (an integer) and ``text``. Unless documented otherwise:

* null text is treated as empty, and text of any length is processed without truncation;
* ids may be null or duplicated; null ids sort last;
* empty input produces an empty result with the same output schema;
* other columns are never read. Where they are passed through, any whose name collides with an output
  column is overwritten, and the rest are unchanged.

Nothing else in the library depends on this subpackage.
"""
