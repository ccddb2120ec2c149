"""Training-corpus operators: scoring, deduplication, mixing and token output."""
