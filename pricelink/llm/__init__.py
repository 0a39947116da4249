"""Preparing document collections for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text`` and any other
columns): finding secrets, removing copies, scoring quality and toxicity, recognising
licences, taking out benchmark questions and mixing sources.  Operators read whole texts,
treat a missing text as an empty one, ignore columns they do not need, and return an empty
result for an empty table.
"""
