"""Preparing a text corpus for language-model training.

Operators take documents as a DataFrame with ``doc_id`` and ``text``, or web pages with ``page_id``,
``url`` and ``html``. :mod:`formloom.llm.corpus` states how all of them treat odd rows, and
:mod:`formloom.llm.jobs` has each as a function of a session and a folder of tables.
"""
