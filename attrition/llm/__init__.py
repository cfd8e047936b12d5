"""Operators that prepare a text corpus for training language models.

Quality filtering, source mixing, sharding, near-duplicate removal, packing,
secret scanning, toxicity scoring and chat formatting, each on whole tables.
The rest of the library does not depend on this subpackage.
"""
