"""Tokenization of documents into pieces (chunks of token ids) that each fit in one training sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from churnkeel.llm.words import Words, iter_text_slices
from churnkeel.plans.frames import project
from churnkeel.plans.lineage import spread
from churnkeel.plans.tasks import pickle_module_by_value

# Each worker caches token ids by word and clears the cache once it exceeds this size (about two million words).
CACHE_BYTES = 64 * 2**20
_WORDS_PER_CALL = 500
_TOKEN_ID_DTYPE = np.dtype("<u4")

pickle_module_by_value(__name__)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, *, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per piece: ``doc_id``, zero-based ``piece``, token offset ``start``, ``length`` and ``ids``.

    The full ``text`` is encoded using a ``tokenizers`` JSON file, and ``end_id`` is appended. A document is split only
    if it exceeds ``capacity`` tokens. ``ids`` holds little-endian uint32 values. Null or empty text yields only
    ``end_id``. Every row is treated as a document, including duplicates and null ids; other columns are dropped.
    The tokenizer file is read on the driver and broadcast, so executors do not need a local copy.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"json": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    types = {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse their copy of a broadcast across tasks, so storing the encoder there preserves its cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _Encoder(
                Tokenizer.from_str(broadcast.value["json"])
            )
        encoder = broadcast.value["encoder"]
        for batch in iter_text_slices(batches):
            pieces = []
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                ids = np.append(token_ids, end_id).astype(_TOKEN_ID_DTYPE)
                for piece_index, start in enumerate(range(0, len(ids), capacity)):
                    piece = ids[start : start + capacity]
                    pieces.append(
                        (doc_id, piece_index, start, len(piece), piece.tobytes())
                    )
            yield pa.record_batch(list(zip(*pieces)), schema=pa.schema(types))

    texts = spread(project(docs, "text", doc_id="bigint(doc_id)"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class _Encoder:
    """Text encoder. If the tokenizer drops whitespace, a word's token ids are context-independent and are cached."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        probe = " It's\t1 2\n\nnew  york.\r, of\x0bthe\x0cend "
        self.by_word = self._ids(probe) == [
            token for word in probe.split() for token in self._ids(word)
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if not self.by_word:
            return [
                np.array(self._ids(text or ""), _TOKEN_ID_DTYPE)
                for text in texts.to_pylist()
            ]
        words = Words.of(texts)
        cache_indices = self._slots(words.vocabulary)
        ids_per_word = self.known.take(cache_indices).take(words.codes)
        return np.split(
            ids_per_word.flatten().to_numpy(),
            ids_per_word.offsets.to_numpy()[words.bounds[1:-1]],
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.words, self.known = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _slots(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in the ``known`` cache, encoding and adding any uncached words."""
        if self.words.nbytes + self.known.nbytes > CACHE_BYTES:
            self._forget()
        vocab_indices = pc.index_in(self.words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        uncached = vocabulary.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(uncached))
        words = uncached.to_numpy(zero_copy_only=False).tolist()
        new_ids = (
            self._spell(words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(uncached), _WORDS_PER_CALL)
        )
        self.words, self.known = pa.concat_arrays(
            [self.words, uncached]
        ), pa.concat_arrays([self.known, *new_ids])
        return cache_indices

    def _spell(self, words: list[str]) -> pa.ListArray:
        """Return each word's token ids. Encoding the joined words once is much cheaper than one call per word."""
        encoded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_starts = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
        offsets = np.searchsorted([start for start, _ in encoded.offsets], word_starts)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), pa.array(encoded.ids, pa.uint32())
        )
