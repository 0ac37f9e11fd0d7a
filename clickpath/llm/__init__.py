"""Preparation of text corpora for language-model training.

Each module holds one operator and the job that applies it to the corpus
tables of a folder: ``documents`` (``doc_id, text, lang, source, n_chars``),
``labels`` (``doc_id, quality, toxic``) and ``embeddings`` (``vec_id,
embedding``).  Every job is a function of ``(spark, data_dir)``.

Nothing else in the package imports this subpackage.
"""
