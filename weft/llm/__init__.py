"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame with ``doc_id`` and ``text`` (conversation
turns for :mod:`~weft.llm.chat`) and returns a DataFrame.  Extra columns of
the input are ignored, whatever their names.
"""
