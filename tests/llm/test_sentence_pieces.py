"""Tests for the streaming Viterbi tokenizer, checked against the sentencepiece library."""

import random
from itertools import cycle, islice, product
from operator import length_hint
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from lakelens.llm import queries
from lakelens.llm.sentence_pieces import PieceCodec, decode_documents, encode_documents
from lakelens.llm.viterbi import StreamingViterbi, merge_gain
from lakelens.llm.vocabulary import read_vocabulary, vocabulary_path
from tests.llm.samples import EDGE_CASE_TEXTS, make_corpus, generate_prose
from tests.support import table, collect_tuples

MODEL_PATH = vocabulary_path(queries.PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=str(MODEL_PATH))
CODEC = PieceCodec(read_vocabulary(MODEL_PATH))
FRAGMENTS = [
    *" \n\t.-=*01aeté한😀▁",
    "    ",
    "the",
    "ing",
    "tion",
    "====",
    "при",
    "<s>",
]


def make_synthetic_scores() -> dict[str, float]:
    """Return piece scores for a synthetic unigram model. Multiples of 1/8 sum exactly, producing tied paths."""
    rng = random.Random(0)
    ngrams = [
        "".join(letters) for n in (2, 3, 4) for letters in product("▁abc", repeat=n)
    ]
    return {
        piece: -rng.randint(8, 60) / 8 for piece in [*"▁ab", *rng.sample(ngrams, 90)]
    }


def build_unigram_model(piece_type: str = "NORMAL") -> bytes:
    model = sentencepiece_model_pb2.ModelProto(
        normalizer_spec=dict(name="identity", remove_extra_whitespaces=False)
    )
    model.pieces.add(piece="<unk>", type="UNKNOWN")
    for piece, score in make_synthetic_scores().items():
        model.pieces.add(piece=piece, score=score, type=piece_type)
    return model.SerializeToString()


def assert_matches_reference(
    codec: PieceCodec, reference: SentencePieceProcessor, texts: list[str]
) -> None:
    ids = codec.encode(pa.array(["skipped", *texts])[1:])
    expected = [reference.encode(text) for text in texts]
    assert ids.to_lists().to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        reference.decode(piece_ids) for piece_ids in expected
    ]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(),
        min_size=1,
        max_size=3,
    )
)
def test_bpe_encoding_and_decoding_match_reference(texts):
    assert_matches_reference(CODEC, REFERENCE_TOKENIZER, texts)


def test_unigram_encoding_and_decoding_match_reference():
    rng = random.Random(1)
    model = build_unigram_model()
    texts = [
        "".join(rng.choices(" abc?", [3, 6, 6, 3, 1], k=n % 60)) for n in range(600)
    ]
    assert_matches_reference(
        PieceCodec(model), SentencePieceProcessor(model_proto=model), texts
    )


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceCodec(build_unigram_model("USER_DEFINED"))


def test_search_yields_pieces_from_unbounded_stream():
    assert (
        list(islice(CODEC.search(cycle("▁the▁station")), 4)) == ["▁the", "▁station"] * 2
    )


def test_search_lookahead_is_bounded():
    text = generate_prose(300, 1).replace(" ", "") + "▁" * 200 + "=" * 200 + "a" * 200
    stream, n_committed = iter(text), 0
    for piece in CODEC.search(stream):
        assert len(text) - length_hint(stream) - n_committed <= 3 * 16
        n_committed += len(piece)
    assert n_committed == len(text)


def test_small_pair_cache_recomputes_gains_without_changing_pieces():
    scores = make_synthetic_scores()
    text = "".join(random.Random(2).choices("▁abc", k=300)) * 3
    gains = {size: Mock(wraps=merge_gain(scores)) for size in (7, 10**6)}
    small_cache_pieces, large_cache_pieces = (
        list(StreamingViterbi(scores, gain, size)(text)) for size, gain in gains.items()
    )
    assert (
        small_cache_pieces == large_cache_pieces and "".join(large_cache_pieces) == text
    )
    assert gains[7].call_count > 2 * gains[10**6].call_count


def test_document_encoding_matches_reference_and_round_trips(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(100_000, 1), "a▁b"]
    encoded = encode_documents(make_corpus(spark, texts, 2), MODEL_PATH)
    expected_ids = [REFERENCE_TOKENIZER.encode(text or "") for text in texts]
    assert collect_tuples(encoded) == [
        (n, len(ids), ids, texts[n] != "a▁b") for n, ids in enumerate(expected_ids)
    ]
    assert collect_tuples(decode_documents(encoded, MODEL_PATH)) == [
        *enumerate(["", *texts[1:-1], "a b"])
    ]


def test_decodes_null_special_and_invalid_ids(spark):
    word_id = REFERENCE_TOKENIZER.piece_to_id("▁the")
    lead_byte_id = REFERENCE_TOKENIZER.piece_to_id("<0xC3>")
    rows = [
        (0, None),
        (1, []),
        (2, [1, word_id, word_id, 2]),
        (3, [None, -4, 10**6]),
        (4, [lead_byte_id]),
    ]
    decoded = decode_documents(
        table(spark, "doc_id int, piece_ids array<int>", rows).coalesce(1), MODEL_PATH
    )
    assert collect_tuples(decoded) == [
        *enumerate(["", "", "the the", " ⁇ " * 3, "\ufffd"])
    ]
