"""Operators for preparing language-model training text on Spark.

- ``scoring``        hidden Markov language model: training and exact text probability
- ``exact_dedup``    exact duplicates by length, prefix hash, then full hash
- ``decontaminate``  benchmark passages in documents, by shared seeds and local alignment
- ``pii``            personal data spans: generators, boosted trees, calibrated thresholds
- ``warc``           web archives: writing captures, reading them back as nested rows
- ``bpe``            byte-pair encoding with bounded lookahead, and streaming decoding
- ``simhash``        near duplicates by fingerprint, found through anchor points
- ``secrets``        credentials in text by pattern and sliding-window entropy
- ``language``       language identification by cross-parsing
- ``html_text``      main text of web pages by text-to-tag ratio
- ``components``     connected components as Spark jobs
- ``queries``        one runnable query per operator over a folder of stored tables
"""
