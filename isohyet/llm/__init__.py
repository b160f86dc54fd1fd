"""Text preparation for language-model training: filtering, deduplication, decontamination, token counting and packing.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and share these conventions:

- Null text is treated as empty. Text is never truncated.
- Rows with the same ``doc_id`` are duplicates of one document, and each gets that document's result.
- A row with a null ``doc_id`` is scored normally, but is not compared with other rows and cannot be labeled.
  It is still used to train the models that need no label table (the rule accuracy and language models).
- Empty input produces an empty result.
- Operators that add columns overwrite columns of the same name and preserve all others.

URL and conversation operators document their own edge cases. Multi-step results are materialized as tables under
``spark.checkpoint.dir``, so they survive executor loss.
"""
