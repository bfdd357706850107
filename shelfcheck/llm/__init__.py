"""Operators that clean, classify and pack text corpora for training."""
