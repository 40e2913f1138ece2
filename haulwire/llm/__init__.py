"""Preparation of language model training data from web pages and documents.

Documents are rows with ``doc_id`` and ``text`` columns. Every operator processes the full text and treats null as empty.
Other columns are passed through or ignored, as documented per operator. Output columns overwrite any of the same name.
"""
