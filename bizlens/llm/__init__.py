"""Preparation of text corpora for training language models.

Counting, sharding, packing, language identification, near-duplicate removal, benchmark
decontamination and language-model scoring of document tables, each written for tables far
larger than one machine. The rest of the library does not depend on this subpackage.
"""
