"""Operators that turn a table of documents into training data for a language model.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns and follows these
conventions:

* Null text is treated as an empty string. Text is never truncated.
* A document is identified by both its ``doc_id`` and its text, so rows with a null or duplicate id
  are still distinguished. Each operator documents how it handles rows that match on both.
* Other columns are ignored or passed through unchanged, regardless of their names.
* Empty input produces an empty result with the usual schema.

Intermediate tables are written to the shared directory, so losing an executor only causes a retry.
"""
