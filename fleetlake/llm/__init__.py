"""Preparation of text corpora for language-model training.

Each module holds one operator over plain DataFrames (deduplication,
decontamination, quality scoring, packing, token counts, web archives).
``jobs`` has one function of (spark, folder) per operator that applies it to
the stored tables.
"""
