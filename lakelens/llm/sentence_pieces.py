"""SentencePiece encoding and decoding of a corpus, producing the same ids as the `sentencepiece` library.

The library is only used to load the model and normalise text; `viterbi` does the segmentation. If no piece contains
a pair of adjacent characters, every segmentation has a boundary between them. Texts are therefore split into
independent chunks at these boundaries, and the search runs only once per distinct chunk.
"""

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from lakelens.llm.batches import (
    ChunkEncoder,
    Ragged,
    byte_pairs,
    apply_in_slices,
    cache_per_worker,
    sanitize_utf8,
    char_start_mask,
    to_python_strings,
    to_struct_array,
)
from lakelens.llm.viterbi import StreamingViterbi, merge_gain, unigram_gain
from lakelens.llm.vocabulary import read_vocabulary

SPACE_MARK = "▁"


class PieceCodec:
    """Encodes and decodes with a unigram or BPE model that has no user-defined or unused pieces."""

    def __init__(self, model_file: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(model_file)
        piece_types = model.SentencePiece
        trainer = model.trainer_spec
        gain_factories = {trainer.UNIGRAM: unigram_gain, trainer.BPE: merge_gain}
        if trainer.model_type not in gain_factories or any(
            p.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for p in model.pieces
        ):
            raise ValueError(
                "Only unigram and BPE models without user-defined or unused pieces are supported"
            )
        self._library = SentencePieceProcessor(model_proto=model_file)
        self._unknown = self._library.unk_id()
        self._ids = {
            p.piece: i
            for i, p in enumerate(model.pieces)
            if p.type == piece_types.NORMAL
        }
        self._byte_ids = {
            int(p.piece[1:-1], 16): i
            for i, p in enumerate(model.pieces)
            if p.type == piece_types.BYTE
        }
        scores = {piece: model.pieces[i].score for piece, i in self._ids.items()}
        self.search = StreamingViterbi(
            scores, gain_factories[trainer.model_type](scores)
        )
        self._stretches = ChunkEncoder(
            lambda chunks: map(self._stretch_ids, chunks), np.int32
        )

        self._is_within_piece = np.zeros(2**16, bool)
        pieces = Ragged.of_bytes(pa.array(list(self._ids)))
        self._is_within_piece[
            byte_pairs(pieces.values)[np.diff(pieces.owners()) == 0]
        ] = True

        surfaces = {
            i: piece.replace(SPACE_MARK, " ").encode() for piece, i in self._ids.items()
        }
        surfaces |= {i: bytes([byte]) for byte, i in self._byte_ids.items()}
        surfaces[self._unknown] = trainer.unk_surface.encode()
        self._surfaces = pa.array(
            [surfaces.get(i, b"") for i in range(len(model.pieces))], pa.large_binary()
        )
        self._is_control = np.array(
            [p.type == piece_types.CONTROL for p in model.pieces]
        )
        has_prefix = model.normalizer_spec.add_dummy_prefix
        self._opens_with_prefix = np.array(
            [has_prefix and p.piece[0] == SPACE_MARK for p in model.pieces]
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as piece ids."""
        text_bytes = Ragged.of_bytes(
            pa.array(
                map(self._library.normalize, to_python_strings(texts)),
                pa.large_string(),
            )
        )
        is_boundary = char_start_mask(text_bytes.values)
        is_boundary[1:] &= ~self._is_within_piece.take(byte_pairs(text_bytes.values))
        ids = self._stretches(text_bytes, is_boundary).codes
        if self._byte_ids:
            return ids
        # Without byte fallback, collapse consecutive unknown characters into a single unknown piece.
        keep_mask = ids.values != self._unknown
        keep_mask[1:] |= (ids.values[:-1] != self._unknown) | (
            np.diff(ids.owners()) != 0
        )
        keep_mask[:1] = True
        return Ragged.of_lengths(ids.values[keep_mask], ids.sums(keep_mask))

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of piece ids to text."""
        valid_ids = np.where(
            (ids.values >= 0) & (ids.values < len(self._surfaces)),
            ids.values,
            self._unknown,
        )
        is_visible = ~self._is_control[valid_ids]
        visible_ids = Ragged.of_lengths(valid_ids[is_visible], ids.sums(is_visible))
        piece_bytes = Ragged.of_bytes(self._surfaces.take(visible_ids.values))
        starts = piece_bytes.offsets[visible_ids.offsets[:-1]]
        ends = piece_bytes.offsets[visible_ids.offsets[1:]]
        is_nonempty = visible_ids.lengths > 0
        starts[is_nonempty] += self._opens_with_prefix[
            visible_ids.values[visible_ids.offsets[:-1][is_nonempty]]
        ]
        texts = (
            str(piece_bytes.values[start:end], "utf-8", "replace")
            for start, end in zip(starts, ends)
        )
        return pa.array(texts, pa.large_string())

    def _stretch_ids(self, chunk: str) -> list[int]:
        ids = []
        for piece in self.search(chunk):
            if piece in self._ids or not self._byte_ids:
                ids.append(self._ids.get(piece, self._unknown))
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids


def encode_documents(docs: DataFrame, model_path: Path | str) -> DataFrame:
    """Encode every row, returning `doc_id`, `n_pieces`, `piece_ids` and `round_trip`.

    `round_trip` is true if the ids decode back to the original text. It is false if the model normalises or cannot
    represent a character, or if the text itself contains the whitespace marker U+2581.
    Null or empty text produces no pieces. Rows are encoded independently: duplicate rows and null ids pass through.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    get_codec = _broadcast_codec(docs.sparkSession, model_path)

    def encode(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        return to_struct_array(
            n_pieces=ids.lengths,
            piece_ids=ids.to_lists(),
            round_trip=pc.equal(get_codec().decode(ids), texts),
        )

    encoded = apply_in_slices(
        encode,
        "struct<n_pieces bigint, piece_ids array<int>, round_trip boolean>",
        sanitize_utf8("text"),
    )
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")


def decode_documents(encoded_docs: DataFrame, model_path: Path | str) -> DataFrame:
    """Decode every `(doc_id, piece_ids)` row to `(doc_id, text)`.

    A null list decodes to an empty string, and control pieces are skipped. Null or out-of-vocabulary piece ids decode
    as the unknown piece. Byte pieces that are not valid UTF-8 decode to U+FFFD.
    """
    get_codec = _broadcast_codec(encoded_docs.sparkSession, model_path)

    def decode(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1)
        lengths = id_lists.value_lengths().fill_null(0)
        return get_codec().decode(Ragged.of_lengths(ids.to_numpy(), lengths.to_numpy()))

    return encoded_docs.select(
        "doc_id", apply_in_slices(decode, "string", col("piece_ids")).alias("text")
    )


def _broadcast_codec(
    spark: SparkSession, model_path: Path | str
) -> Callable[[], PieceCodec]:
    model_file = read_vocabulary(model_path)
    return cache_per_worker(spark, lambda: PieceCodec(model_file))
