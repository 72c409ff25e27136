"""Training corpus preparation: text extraction, filtering, deduplication, search, mixing and packing.

Operators take a DataFrame and return it with added columns. Input columns pass through regardless of
name, unless an output column of the same name overwrites them. Empty input produces an empty result
with the same output columns. Nothing outside this package depends on it.
"""
