"""Logistic regression on raw table columns: feature encoding, training, scoring, evaluation and persistence."""
