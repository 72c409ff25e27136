"""Helpers for splitting text into words on ASCII whitespace, in SQL expressions and over Arrow batches."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from churnkeel.functions.sql import literal
from churnkeel.plans.tasks import pickle_module_by_value

WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")
SLICE_BYTES = 4 * 2**20

pickle_module_by_value(__name__)


def extract_words(text_expr: str) -> str:
    """Return a SQL expression that splits text into words. Null text yields an empty array."""
    return f"regexp_extract_all(coalesce({text_expr}, ''), {WORD_PATTERN}, 0)"


def word_count(text_expr: str) -> str:
    return f"bigint(size({extract_words(text_expr)}))"


class Words(NamedTuple):
    """Dictionary-encoded words of a batch. The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``.

    This lets each distinct word be processed once per batch, however often it occurs.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        empty_pos = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_pos),
            offsets - np.searchsorted(empty_pos, offsets),
        )

    @property
    def owners(self) -> np.ndarray:
        """The index of the source text for each word occurrence."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with a few megabytes of ``text`` each, to bound worker memory."""
    for batch in filter(len, batches):
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
            // SLICE_BYTES
        )
        offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        yield from (
            batch.slice(start, end - start) for start, end in zip(offsets, offsets[1:])
        )
