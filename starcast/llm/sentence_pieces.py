"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

Each text is encoded as the sequence of pieces with the highest total log score. Characters that no piece covers fall
back to UTF-8 bytes. Texts are not normalized, and literal whitespace markers in the input are also encoded as bytes, so
the round trip is always lossless.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starcast.llm.batches import batch_column
from starcast.llm.tasks.trie import DoubleArrayTrie
from starcast.llm.tasks.viterbi import ViterbiSegmenter, join_pieces

# SentencePiece's notation for spaces, bytes and unknown pieces, and its unknown-piece penalty below the minimum score.
SPACE_MARKER = "▁"
BYTE_PIECES = tuple(f"<0x{byte:02X}>" for byte in range(256))
UNKNOWN_TEXT = " ⁇ "
FALLBACK_PENALTY = 10.0


class SentencePieceModel:
    """A vocabulary of ``pieces`` in SentencePiece notation and their log ``scores``, both indexed by id.

    It must contain all ``BYTE_PIECES``. Control pieces are passed as empty strings and decode to nothing.
    """

    def __init__(self, pieces: Sequence[str], scores: Sequence[float]):
        self.pieces = list(pieces)
        self.scores = np.array(scores, np.float64)
        piece_to_id = {
            piece: piece_id for piece_id, piece in enumerate(pieces) if piece
        }
        if not piece_to_id.keys() >= set(BYTE_PIECES):
            raise ValueError("the vocabulary has no byte pieces to fall back on")
        byte_ids = np.array([piece_to_id.pop(piece) for piece in BYTE_PIECES], np.int32)
        surfaces = [
            piece.replace(SPACE_MARKER, " ").encode()
            for piece in (*pieces, UNKNOWN_TEXT)
        ]
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
        self.scores[byte_ids] = (
            self.scores[list(piece_to_id.values())].min(initial=0) - FALLBACK_PENALTY
        )
        surface_to_id = {
            surfaces[piece_id]: piece_id for piece_id in piece_to_id.values()
        }
        splits_words = not any(map(re.compile(b"[^ ] ").search, surface_to_id))
        self._segmenter = ViterbiSegmenter(
            DoubleArrayTrie.of(surface_to_id), self.scores, byte_ids, splits_words
        )
        self._surfaces = pa.array(surfaces, pa.binary())

    @classmethod
    def load(cls, path: str) -> SentencePieceModel:
        """Load a ``.model`` file on the driver.

        A BPE model's scores are integers that only rank its pieces. They are converted to log probabilities using
        Zipf's law, under which the piece of rank r has a probability proportional to 1 / r.
        """
        processor = SentencePieceProcessor(model_file=path)
        ids = list(range(processor.get_piece_size()))
        is_special = np.logical_or.reduce(
            [
                processor.is_control(ids),
                processor.is_unknown(ids),
                processor.is_unused(ids),
            ]
        )
        scores = np.array(processor.get_score(ids))
        if (scores == scores.round()).all():
            ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
            scores = -np.log(ranks * (1 / ranks).sum())
        return cls(
            [
                "" if special else piece
                for piece, special in zip(processor.id_to_piece(ids), is_special)
            ],
            scores,
        )

    def encode(self, docs: DataFrame, output_col: str = "piece_ids") -> DataFrame:
        """Add a column with the piece ids of the full ``text``: an empty array for empty text, and null for null text.

        Ties are broken in favour of the sequence with the longest last piece. All rows are kept, including duplicates,
        and an existing ``output_col`` is replaced.
        """
        return docs.withColumn(
            output_col, batch_column(docs, self._segmenter, "array<int>", "text")
        )

    def encode_checked(self, docs: DataFrame, output_col: str = "encoded") -> DataFrame:
        """Like :meth:`encode`, but add ``(piece_ids, round_trips)``: the ids, and whether they decode to the text.

        Encoding and decoding run in the same Python worker, so the ids are transferred to the JVM only once.
        """
        segmenter = self._segmenter
        surfaces = self._surfaces

        def encode_and_verify(texts: pa.Array) -> pa.StructArray:
            ids = segmenter(texts)
            round_trips = pc.equal(
                join_pieces(ids, surfaces), texts.cast(pa.binary())
            ).fill_null(True)
            return pa.StructArray.from_arrays(
                [ids, round_trips], ["piece_ids", "round_trips"]
            )

        encoded = batch_column(
            docs,
            encode_and_verify,
            "struct<piece_ids:array<int>,round_trips:boolean>",
            "text",
        )
        return docs.withColumn(output_col, encoded)

    def decode(
        self, encoded: DataFrame, ids_col: str = "piece_ids", output_col: str = "text"
    ) -> DataFrame:
        """Invert :meth:`encode`, converting whitespace markers to spaces and removing the added prefix space.

        Null and out-of-vocabulary ids decode to ``UNKNOWN_TEXT``, and invalid UTF-8 is replaced with U+FFFD.
        """
        decoded_bytes = batch_column(
            encoded, partial(join_pieces, surfaces=self._surfaces), "binary", ids_col
        )
        return encoded.withColumn(
            output_col, F.make_valid_utf8(decoded_bytes.cast("string"))
        )
