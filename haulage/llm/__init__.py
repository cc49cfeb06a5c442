"""Preparation of language-model training corpora on Spark.

Quality filtering, duplicate removal, text extraction, web archives, scoring,
source mixing and sequence packing.  Nothing else in the library imports this
subpackage.
"""
