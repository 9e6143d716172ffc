"""Tests for the tokenizer transducer against the SentencePiece library."""

import functools
import itertools
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from halfstar.llm import transducer
from halfstar.llm.pieces import compile_model, decode_documents, encode_documents
from halfstar.llm.queries import PIECE_MODEL_FILE
from halfstar.runtime import literal_table
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan


@functools.cache
def public_model():
    path = str(Path(os.environ["TOKENIZER_DIR"]) / PIECE_MODEL_FILE)
    return compile_model(path), SentencePieceProcessor(model_file=path)


def make_small_model(model_type, byte_fallback):
    """Build a model over a three-letter alphabet with NFKC rules and random scores, some tied."""
    rng = random.Random(1)
    model = ModelProto()
    piece_types = ModelProto.SentencePiece
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        model_type,
        byte_fallback,
    )
    rules = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    spec = model.normalizer_spec
    spec.ParseFromString(rules)
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = (
        True
    )
    model.pieces.add(piece="<unk>", type=piece_types.UNKNOWN)
    for byte in range(256 * byte_fallback):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=piece_types.BYTE)
    for n in range(1, 5):
        for letters in itertools.product("abf▁", repeat=n):
            if n == 1 or rng.random() < 0.5:
                model.pieces.add(piece="".join(letters), score=-rng.randrange(1, 40))
    return model


@settings(deadline=None)
@given(st.lists(st.text() | st.text("the inra.-=▁\n1é"), min_size=1, max_size=8))
def test_public_model_matches_sentencepiece_and_round_trips(texts):
    model, processor = public_model()
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == processor.encode(texts)
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@pytest.mark.parametrize(
    "kind, fallback", [(TrainerSpec.UNIGRAM, False), (TrainerSpec.BPE, True)]
)
def test_unigram_and_bpe_models_with_nfkc_match_sentencepiece(tmp_path, kind, fallback):
    (path := tmp_path / "small.model").write_bytes(
        make_small_model(kind, fallback).SerializeToString()
    )
    model = compile_model(path)
    processor = SentencePieceProcessor(model_file=str(path))
    rng = random.Random(2)
    alphabet = [*"aaabbbff  ", "ａ", "ﬀ", "\t", "é", "🙂"]
    texts = ["".join(rng.choices(alphabet, k=i % 40)) for i in range(600)]
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == processor.encode(texts)
    assert model.decode(ids).to_pylist() == [
        processor.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@pytest.mark.parametrize("unit", ["a", " ", "-", "ab", "hahahe"])
def test_lattice_search_is_bounded_on_long_repeated_runs(monkeypatch, unit):
    (model, processor), original_search, lattice_sizes = (
        public_model(),
        transducer.Lexicon._search,
        [],
    )

    def search_spy(lexicon, code_points, sizes):
        lattice_sizes.append(len(code_points))
        return original_search(lexicon, code_points, sizes)

    monkeypatch.setattr(transducer.Lexicon, "_search", search_spy)
    texts = [f"before {unit * 100_003} after", "short"]
    assert model.encode(pa.array(texts)).to_pylist() == processor.encode(texts)
    assert sum(lattice_sizes) < 10 * transducer.WINDOW


@pytest.mark.parametrize("width", [2, 16])
def test_ids_match_when_windows_are_too_narrow_to_merge_at_boundaries(
    tmp_path, monkeypatch, width
):
    monkeypatch.setattr(transducer, "LONG_TEXT", width)
    monkeypatch.setattr(transducer, "WINDOW", width)
    path = tmp_path / "small.model"
    rng = random.Random(3)
    path.write_bytes(make_small_model(TrainerSpec.BPE, True).SerializeToString())
    # U+0461 is out of vocabulary but has the same low bits as "a", so it stays inside a segment.
    texts = ["".join(rng.choices("aaaabbbbfff \u0461", k=300)) for _ in range(10)]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert compile_model(path).encode(pa.array(texts)).to_pylist() == expected


def test_rejects_unsupported_model_type(tmp_path):
    path = tmp_path / "word.model"
    path.write_bytes(make_small_model(TrainerSpec.WORD, 0).SerializeToString())
    with pytest.raises(ValueError, match="cannot be compiled"):
        compile_model(path)


def test_edge_case_rows_round_trip_through_spark(spark):
    model, processor = public_model()
    rows = [*edge_case_rows(), (1, " " * 3000 + "a" * 3000 + "<s>")]
    encoded = encode_documents(with_conflicting_columns(documents(spark, rows)), model)
    assert "Exchange" not in physical_plan(encoded)
    decoded = decode_documents(encoded, model)
    expected = [(i, processor.encode(text or ""), True, text or "") for i, text in rows]
    assert_same_rows(decoded.select("doc_id", "ids", "round_trip", "text"), expected)


def test_decodes_null_special_and_invalid_ids(spark):
    model, processor = public_model()
    (word_id,), invalid_byte_id = processor.encode("word"), processor.piece_to_id(
        "<0xFF>"
    )
    id_lists = [
        None,
        [],
        [1, word_id, 2],
        [word_id, None, -1, 10**6],
        [invalid_byte_id],
    ]
    ids_df = literal_table(spark, enumerate(id_lists), "doc_id INT, ids ARRAY<BIGINT>")
    expected_texts = [None, "", "word", "word" + " ⁇ " * 3, "�"]
    assert_same_rows(
        decode_documents(ids_df, model).drop("ids"), enumerate(expected_texts)
    )
