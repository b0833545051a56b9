"""Operators that turn raw text corpora into training data: filter, de-duplicate, mix, encode, pack."""
