"""A byte-level BPE tokenizer that encodes each distinct word of a batch only once.

Byte-level BPE always starts a new token at a space that follows a non-whitespace character, and
never looks back across that boundary. Texts can therefore be split there, and the parts encoded
in any order.
"""

from __future__ import annotations

import functools
import json
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.arrays import (
    texts_to_buffers,
    buffers_to_texts,
    to_list_array,
    sizes_to_offsets,
    ranges,
    runs,
)

BYTES_PER_CALL = 1 << 11

# Bytes that represent themselves in the vocabulary. The rest map, in order, to U+0100 onwards.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class BytePairModel:
    """A tokenizer loaded from a `tokenizer.json` file, which only the driver needs to read.

    `surfaces` maps ids to token bytes. Tokenizers with a normalizer, a custom pre-tokenizer or
    non-special added tokens are rejected.
    """

    def __init__(self, path: str | Path):
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["model"]["type"] != "BPE"
            or config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
            or not all(token["special"] for token in config["added_tokens"])
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        unicode_to_byte = dict(enumerate(non_printable, 0x100))
        vocabulary = config["model"]["vocab"]
        surfaces = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            surfaces[token_id] = token.translate(unicode_to_byte).encode("latin-1")
        self.surfaces = pa.array(surfaces, pa.binary())

        whitespace = filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
        self._may_end_blank = np.zeros(256, bool)
        self._may_end_blank[[char.encode()[-1] for char in whitespace]] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the ids of each space-prefixed text, treating special tokens as plain text."""
        data, text_offsets = texts_to_buffers(pc.utf8_replace_slice(texts, 0, 0, " "))
        is_boundary = np.append(data == ord(" "), True)
        is_boundary[1:] &= ~self._may_end_blank[data]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = buffers_to_texts(data, word_offsets).dictionary_encode()
        ids, id_offsets = self._encode_distinct(words.dictionary)
        word_indices = words.indices.to_numpy()
        tokens_per_word = np.diff(id_offsets)[word_indices]
        tokens_per_text = np.diff(
            sizes_to_offsets(tokens_per_word)[
                np.searchsorted(word_offsets, text_offsets)
            ]
        )
        return to_list_array(
            ids[ranges(id_offsets[word_indices], tokens_per_word)], tokens_per_text
        )

    def _encode_distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `words` and each word's offset into them."""
        data, offsets = texts_to_buffers(words)
        # A word with trailing whitespace ended its text, so it must be last in its tokenizer call.
        forced_splits = sizes_to_offsets(self._may_end_blank[data[offsets[1:] - 1]])
        chunks = runs((offsets // BYTES_PER_CALL + forced_splits)[:-1])
        ids = [np.zeros(0, np.int32)]
        for start, stop in chunks:
            chunk_text = data[offsets[start] : offsets[stop]].tobytes().decode()
            (encoded,) = self._tokenizer.encode_batch_fast(
                [chunk_text], add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.int32))
        ids = np.concatenate(ids)
        token_offsets = sizes_to_offsets(
            pc.binary_length(self.surfaces).to_numpy()[ids]
        )
        return ids, np.searchsorted(token_offsets, offsets)

    @functools.cached_property
    def _tokenizer(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def __getstate__(self) -> dict:
        """Exclude the cached tokenizer, which would lose its settings when pickled for a task."""
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }
