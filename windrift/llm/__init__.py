"""Preparing text corpora for language-model training.

Each module holds one operator from DataFrame to DataFrame: token counts, quality
and toxicity scores, language identification, near-duplicate groups, benchmark
decontamination, credential scans, source mixing, binary token files and exact
top-k vector search.  :mod:`windrift.llm.jobs` applies them to stored tables.

Operators read only the columns they are told to, so further columns of any name
do no harm, and return the document id beside their results.
"""
