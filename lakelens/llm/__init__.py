"""Text corpus preparation for language model training: filtering, deduplication and tokenisation.

Unless documented otherwise, each operator takes a DataFrame with an integer `doc_id` and a string `text`, and:

- processes texts of any length without truncation, treating null text as empty;
- reads no other columns, so extra columns may have any name. Reports contain only their documented columns, and
  `drop_...` functions return the input columns unchanged;
- returns no rows for empty input;
- identifies documents by the composite key (`doc_id`, `text_hash`), so duplicate or null ids do not conflate
  different texts. When ids are used as a tie-breaker, null ids rank last.
"""
