"""Training-corpus operators: filtering, deduplication, decontamination, tokenising and search."""
