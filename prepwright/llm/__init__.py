"""Operators that turn crawled pages and raw documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator says otherwise:

- a word is a run of characters other than space, tab, line feed, vertical tab, form feed and return;
- a null text is an empty text, and a text is always read whole, however long;
- every input row, repeated or not, gets a result row, and an empty table gives an empty result;
- other columns, whatever their names, never affect a result. An operator that adds a column
  replaces one of the same name.
"""
