"""Text preprocessing for language model training: filter, deduplicate, tokenize, pack, shard.

The rest of the library does not depend on this package.
"""
