"""Preparing text corpora for language-model training.

Each module holds one operation on whole corpora: dropping boilerplate lines
(``lines``), near-duplicate vectors (``vectors``) and texts (``simhash``),
repeated passages (``repeats``), toxicity (``toxicity``) and language
(``language``) classifiers trained on the corpus, benchmark leaks
(``contamination``), token counts (``token_counts``), token files
(``token_files``) and packing into training sequences (``packing``).
``queries`` applies each to the tables of a folder.
"""
