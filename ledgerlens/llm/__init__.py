"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents: credential search,
repeated-substring removal, language identification, benchmark
decontamination, repetition rules, token files, byte-pair encoding, toxicity
scores, near-duplicate groups, sharding, fill-in-the-middle texts, vector codes
and removal of passages known from earlier documents.  ``jobs`` applies them to
whole tables.  Nothing outside this package depends on it.
"""
