"""Load a SentencePiece model file as a table of pieces with additive costs.

A unigram model's best segmentation maximizes the sum of scores. A BPE model's scores are merge ranks
and are not additive, but its segmentation is also a best-path problem: BPE always applies the earliest
available merge, so it selects the pieces whose combined, sorted merges are lexicographically smallest.
Each piece therefore has a ``loss``, which is 0 for BPE, and ``merges`` for its internal byte boundaries,
which all have rank 0 in a unigram model.

Pieces are stored as UTF-8 bytes with plain spaces, so byte fallback gives every word a segmentation.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

SPACE_MARK = "▁"
DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
# A merge is packed into one integer: its rank, followed by this many bits for the boundary's byte offset.
GAP_BITS = 7

_Kind = ModelProto.SentencePiece
_UNKNOWN_PENALTY = 10.0
_PIECE_SCHEMA = pa.schema(
    {
        "piece": pa.binary(),
        "id": pa.int32(),
        "loss": pa.float64(),
        "merges": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class PieceModel:
    """Model data needed for encoding and decoding. Its size is bounded by the vocabulary size.

    ``pieces`` lists the reachable pieces of two or more bytes, with costs relative to those of their
    individual bytes. ``byte_ids`` maps bytes to token IDs, and ``surfaces`` maps token IDs to bytes.
    ``joined`` flags the byte pairs that occur within a piece; text can be split into words at any other pair.
    """

    is_bpe: bool
    pieces: pa.Table
    byte_ids: list[int]
    surfaces: pa.Array
    joined: np.ndarray
    adds_space: bool


def _compute_bpe_merges(piece: str, ranks: dict[str, int]) -> list[int] | None:
    """Return the BPE merges that build ``piece`` from bytes, or ``None`` if BPE segments it differently."""
    symbols = list(piece)
    offsets = [0, *accumulate(len(symbol.encode()) for symbol in symbols)]
    merges = [
        boundary
        for start, end in pairwise(offsets)
        for boundary in range(start + 1, end)
    ]
    while len(symbols) > 1:
        candidates = [
            (ranks[a + b], idx)
            for idx, (a, b) in enumerate(pairwise(symbols))
            if a + b in ranks
        ]
        if not candidates:
            return None
        rank, idx = min(candidates)
        merges.append((rank << GAP_BITS) + offsets.pop(idx + 1))
        symbols[idx] += symbols.pop(idx + 1)
    if merges != sorted(merges, key=lambda merge: merge >> GAP_BITS):
        raise ValueError(
            f"The piece {piece!r} ranks before one of its parts, which BPE training never does."
        )
    return merges


def _check_supported(proto: ModelProto) -> None:
    normalizer_spec = proto.normalizer_spec
    trainer_spec = proto.trainer_spec
    if (
        trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or not trainer_spec.byte_fallback
        or trainer_spec.treat_whitespace_as_suffix
        or normalizer_spec.precompiled_charsmap
        or normalizer_spec.remove_extra_whitespaces
        or not normalizer_spec.escape_whitespaces
        or any(
            entry.type in (_Kind.USER_DEFINED, _Kind.UNUSED) for entry in proto.pieces
        )
    ):
        raise ValueError(
            "Only lossless unigram and BPE models are supported: with byte fallback, and without "
            "normalization or user-defined pieces."
        )


def _surface_bytes(entry: ModelProto.SentencePiece, unk_surface: str) -> bytes:
    if entry.type == _Kind.BYTE:
        return bytes.fromhex(entry.piece[3:5])
    surface = {_Kind.UNKNOWN: unk_surface, _Kind.CONTROL: ""}.get(
        entry.type, entry.piece
    )
    return surface.replace(SPACE_MARK, " ").encode()


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a model file, defaulting to the 32,000-piece model in the ``TOKENIZER_DIR`` directory."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a model file, or set TOKENIZER_DIR to the folder of {DEFAULT_MODEL_FILE}."
        )
    model_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )
    proto = ModelProto.FromString(model_path.read_bytes())
    _check_supported(proto)
    surfaces = [
        _surface_bytes(entry, proto.trainer_spec.unk_surface) for entry in proto.pieces
    ]
    scores = {
        piece_id: entry.score
        for piece_id, entry in enumerate(proto.pieces)
        if entry.type == _Kind.NORMAL
    }
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True), 1)
    }
    ranks = {
        surfaces[piece_id].decode(): rank_by_score[score]
        for piece_id, score in scores.items()
    }
    is_bpe = proto.trainer_spec.model_type == TrainerSpec.BPE
    unknown_loss = 0.0 if is_bpe else _UNKNOWN_PENALTY - min(scores.values())

    costs = {
        surfaces[piece_id]: (
            piece_id,
            0.0 if 0x80 <= surfaces[piece_id][0] < 0xC0 else unknown_loss,
            [],
        )
        for piece_id, entry in enumerate(proto.pieces)
        if entry.type == _Kind.BYTE
    }
    for piece_id, score in scores.items():
        piece = surfaces[piece_id]
        merges = (
            _compute_bpe_merges(piece.decode(), ranks)
            if is_bpe
            else list(range(1, len(piece)))
        )
        if merges is not None:
            costs[piece] = (piece_id, 0.0 if is_bpe else -score, merges)

    joined = np.zeros((256, 256), bool)
    joined[:, 0x80:0xC0] = True
    for pair in {pair for piece in costs for pair in pairwise(piece)}:
        joined[pair] = True
    byte_ids, byte_losses, _ = zip(*(costs.pop(bytes([byte])) for byte in range(256)))
    pieces = [
        {
            "piece": piece,
            "id": piece_id,
            "loss": loss - sum(byte_losses[byte] for byte in piece),
            "merges": merges,
        }
        for piece, (piece_id, loss, merges) in costs.items()
    ]
    return PieceModel(
        is_bpe=is_bpe,
        pieces=pa.Table.from_pylist(pieces, _PIECE_SCHEMA),
        byte_ids=list(byte_ids),
        surfaces=pa.array(surfaces),
        joined=joined.ravel(),
        adds_space=proto.normalizer_spec.add_dummy_prefix,
    )
