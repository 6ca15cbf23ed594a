"""Preparing text corpora for language-model training: filtering, matching,
counting, scoring, mixing and packing of documents at cluster scale."""
