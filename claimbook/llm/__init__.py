"""Transformations that turn raw text into training data for language models.

Documents are rows with ``doc_id`` and ``text``. All transformations handle edge cases consistently:

* Null text is treated as empty, and an empty input produces an empty result.
* Other columns pass through unchanged, unless overwritten by an output column of the same name.
* Documents are ordered by ID, nulls first. Rows with the same ID but different text are distinct
  documents, identified and ordered by a 64-bit hash of the text. Rows with the same ID and text are
  duplicates of one document, and each receives that document's result.

Nothing else in the library imports this package.
"""
