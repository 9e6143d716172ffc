"""SentencePiece encoding and decoding of a corpus, using a transducer compiled from a model file.

Each task splits its texts at character boundaries that no piece can span, so the shortest-path
search runs only once per distinct segment in a batch and is vectorised across segments.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from halfstar.llm.arrays import (
    buffers_to_texts,
    to_list_array,
    sizes_to_offsets,
    ranges,
    runs,
    split_batches_by_bytes,
)
from halfstar.llm.columns import packed, unpack_row, sanitise_text
from halfstar.llm.transducer import SPACE, Junctions, Lexicon, Normaliser, Trie
from halfstar.llm.words import to_code_points

# Large batches reuse more search results. All other steps run in smaller chunks to save memory.
BATCH_BYTES, PART_BYTES = 3 << 20, 1 << 18
LATTICE_CHARACTERS = 1 << 16

# A unigram model scores an unknown character this much below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0


class PieceModel(NamedTuple):
    """A compiled SentencePiece model. `spanned` flags character pairs that occur inside a piece."""

    normaliser: Normaliser
    lexicon: Lexicon
    spanned: np.ndarray
    surfaces: pa.Array

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        if not len(texts):
            return pa.array([], pa.list_(pa.int32()))
        chunks = split_batches_by_bytes([pa.record_batch({"text": texts})], PART_BYTES)
        segments, text_offsets = zip(*(self._cut(chunk["text"]) for chunk in chunks))
        segments = pa.chunked_array(segments).unify_dictionaries().chunks
        paths = self._encode_distinct(segments[0].dictionary)
        return pa.concat_arrays(
            [self._join(*chunk, *paths) for chunk in zip(segments, text_offsets)]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text by applying the transducer in reverse."""
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.surfaces))
        )
        flat_ids = pc.if_else(in_vocab, flat_ids, None).fill_null(self.lexicon.unknown)
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        joined = pc.binary_join(
            to_list_array(self.surfaces.take(flat_ids), sizes), b""
        ).to_pylist()
        prefix = " " if self.normaliser.adds_prefix or self.normaliser.squeezes else ""
        texts = [text.decode(errors="replace").removeprefix(prefix) for text in joined]
        return pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(False))

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalise and split the texts, returning the segments and each text's offset into them."""
        normalised = [self.normaliser.apply(text) for text in texts.to_pylist()]
        char_offsets = sizes_to_offsets([len(text) for text in normalised])
        code_points = to_code_points("".join(normalised))
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self.spanned[
            _hash_character_pairs(code_points[:-1], code_points[1:])
        ]
        is_boundary[char_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return buffers_to_texts(
            code_points, 4 * boundaries
        ).dictionary_encode(), np.searchsorted(boundaries, char_offsets)

    def _join(
        self,
        segments: pa.DictionaryArray,
        text_offsets: np.ndarray,
        ids: np.ndarray,
        counts: np.ndarray,
    ) -> pa.ListArray:
        """Assemble each text's token ids from the `ids` and `counts` of all distinct segments."""
        indices = segments.indices.to_numpy()
        ids = ids[ranges(sizes_to_offsets(counts)[indices], counts[indices])]
        text_offsets = sizes_to_offsets(counts[indices])[text_offsets]

        # Without byte fallback, consecutive unknown characters collapse into a single id.
        unknown_idx = np.flatnonzero(ids == self.lexicon.unknown)
        repeat_idx = np.setdiff1d(
            unknown_idx[1:][np.diff(unknown_idx) == 1], text_offsets
        )
        return to_list_array(
            np.delete(ids, repeat_idx),
            np.diff(text_offsets - np.searchsorted(repeat_idx, text_offsets)),
        )

    def _encode_distinct(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sizes = pc.binary_length(segments).to_numpy() // 4
        offsets = sizes_to_offsets(sizes)
        code_points = np.frombuffer(
            segments.buffers()[2] or b"", np.uint32, offsets[-1]
        )
        paths = [
            self.lexicon.shortest_paths(
                code_points[offsets[start] : offsets[end]], sizes[start:end]
            )
            for start, end in runs(offsets[:-1] // LATTICE_CHARACTERS)
        ]
        ids, counts = map(np.concatenate, zip((sizes[:0], sizes[:0]), *paths))
        return ids.astype(np.int32), counts


def compile_model(path: str | Path) -> PieceModel:
    """Compile a unigram or BPE model file. The file only needs to be readable on the driver.

    Models with user-defined or unused pieces, or that treat whitespace as a suffix, are rejected.
    """
    from sentencepiece import SentencePieceNormalizer
    from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

    model_bytes = Path(path).read_bytes()
    model = ModelProto.FromString(model_bytes)
    piece_types = ModelProto.SentencePiece
    trainer_spec = model.trainer_spec
    normaliser_spec = model.normalizer_spec
    pieces_by_type = {piece_type: {} for piece_type in piece_types.Type.values()}
    for piece_id, entry in enumerate(model.pieces):
        pieces_by_type[entry.type][entry.piece] = piece_id
    if (
        trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or trainer_spec.treat_whitespace_as_suffix
        or not normaliser_spec.escape_whitespaces
        or pieces_by_type[piece_types.USER_DEFINED]
        or pieces_by_type[piece_types.UNUSED]
    ):
        raise ValueError(f"{path} is a kind of model that cannot be compiled")

    pieces, (unknown_id,) = (
        pieces_by_type[piece_types.NORMAL],
        pieces_by_type[piece_types.UNKNOWN].values(),
    )
    weights, junctions = -np.array([entry.score for entry in model.pieces]), None
    weights[unknown_id] = weights[list(pieces.values())].max() + UNKNOWN_PENALTY
    if trainer_spec.model_type == TrainerSpec.BPE:
        junctions, weights = Junctions(pieces, weights), np.ones(len(weights))
    reachable_pieces = {
        p: i for p, i in pieces.items() if not junctions or p in junctions.reachable
    }

    surfaces, byte_ids = [b""] * len(weights), None
    surfaces[unknown_id] = trainer_spec.unk_surface.encode()
    for piece, piece_id in pieces.items():
        surfaces[piece_id] = piece.replace(SPACE, " ").encode()
    if trainer_spec.byte_fallback:
        byte_ids = np.array(
            [pieces_by_type[piece_types.BYTE][f"<0x{byte:02X}>"] for byte in range(256)]
        )
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])

    pairs = to_code_points(
        "".join(
            {a + b for piece in reachable_pieces for a, b in itertools.pairwise(piece)}
        )
    )
    spanned = np.zeros(1 << 20, bool)
    spanned[_hash_character_pairs(pairs[::2], pairs[1::2])] = True
    rules = (
        normaliser_spec.precompiled_charsmap
        and SentencePieceNormalizer(model_proto=model_bytes).decompile()
    )
    return PieceModel(
        Normaliser(
            dict(rules),
            normaliser_spec.remove_extra_whitespaces,
            normaliser_spec.add_dummy_prefix,
        ),
        Lexicon(Trie(reachable_pieces), weights, junctions, unknown_id, byte_ids),
        spanned,
        pa.array(surfaces, pa.binary()),
    )


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenise every row of `docs`, replacing `text` with `ids` and `round_trip` columns.

    `round_trip` indicates whether decoding the ids reproduces the text. It is true unless the
    model's normaliser changes the text or the text contains the model's whitespace marker. A null
    or empty text has no ids. Ties between equal-weight paths are broken the same way for identical
    texts. Existing `ids` and `round_trip` columns are overwritten, and empty input returns no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            ids = model.encode(batch["text"])
            round_trip = pc.equal(model.decode(ids), batch["text"])
            yield pa.record_batch(
                {"row": batch["row"], "ids": ids, "round_trip": round_trip}
            )
            pa.default_memory_pool().release_unused()

    rows = packed(docs, text=sanitise_text()).withColumn(
        "row", col("row").dropFields("text")
    )
    added_fields = StructType.fromDDL("ids ARRAY<INT>, round_trip BOOLEAN")
    encoded = rows.mapInArrow(encode, StructType([rows.schema["row"], *added_fields]))
    return unpack_row(encoded, ids=col("ids"), round_trip=col("round_trip"))


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `ids` into a `text` column, overwriting any existing column of that name.

    A null list decodes to null. Control ids produce no text, null or out-of-vocabulary ids decode
    as the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """

    def decode(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return encoded.withColumn("text", arrow_udf(decode, "string")("ids"))


def _hash_character_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each character pair to 20 bits. A collision only causes a missed split point."""
    return (first & 1023) << 10 | second & 1023
