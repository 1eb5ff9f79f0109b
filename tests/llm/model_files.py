"""Write SentencePiece model files with a given vocabulary by encoding the protobuf fields directly."""

import struct
from collections.abc import Mapping
from pathlib import Path

_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


def write_unigram_model(path: Path, scores: Mapping[str, float]) -> str:
    """Write a unigram model with byte fallback and no input normalization, and return its path."""
    pieces = [("<unk>", 0.0, _UNKNOWN), ("<s>", 0.0, _CONTROL), ("</s>", 0.0, _CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0.0, _BYTE) for byte in range(256)]
    pieces += [(piece, score, _NORMAL) for piece, score in scores.items()]
    encoded_pieces = (
        _encode_field(
            1,
            _encode_field(1, text.encode())
            + _encode_field(2, score)
            + _encode_field(3, kind),
        )
        for text, score, kind in pieces
    )
    trainer_spec = _encode_field(2, _encode_field(3, 1) + _encode_field(35, 1))
    normalizer_spec = _encode_field(
        3, _encode_field(1, b"identity") + _encode_field(4, 0)
    )
    path.write_bytes(b"".join(encoded_pieces) + trainer_spec + normalizer_spec)
    return str(path)


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
