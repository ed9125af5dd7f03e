"""Operators for preparing language-model training data: filtering, deduplication,
decontamination, scoring, packing, search and archives, each over whole tables."""
