"""Preparation of language-model training text: sharding, deduplication,
decontamination, extraction, packing, tokens, languages, personal data and toxicity."""
