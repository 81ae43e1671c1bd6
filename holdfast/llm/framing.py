"""Binary encoding and decoding of record files, using TFRecord framing.

    uint64 payload length | uint32 length checksum | payload | uint32 payload checksum

Integers are little-endian. Checksums are CRC-32C, masked so they remain reliable for data with embedded checksums.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import numpy as np

from holdfast.llm.batches import lengths_to_offsets

# The reflected Castagnoli polynomial, and the constant added to a rotated checksum to mask it.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8

_HEADER_BYTES, _FOOTER_BYTES = 12, 4
_LANE_BYTES = 64


class CorruptRecord(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def _apply_crc_table(table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    register_bytes = np.ascontiguousarray(registers, "<u4")[..., None].view(np.uint8)
    return np.bitwise_xor.reduce(
        [table[i].take(register_bytes[..., i]) for i in range(4)]
    )


def _zero_run_tables() -> list[np.ndarray]:
    """Build per-byte lookup tables, where table ``k`` advances a CRC register by ``2 ** k`` zero bytes."""
    table = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(8):
        table = (table >> 1) ^ (table & 1) * np.uint32(_POLYNOMIAL)
    tables = [table]
    while len(tables) < 33:
        tables.append(_apply_crc_table(tables[-1], tables[-1]))
    return tables


_ZERO_RUN_TABLES = _zero_run_tables()


def _advance_by_zero_bytes(
    registers: np.ndarray, byte_counts: np.ndarray
) -> np.ndarray:
    for bit in range(int(byte_counts.max(initial=0)).bit_length()):
        indices = np.flatnonzero(byte_counts >> bit & 1)
        registers[indices] = _apply_crc_table(_ZERO_RUN_TABLES[bit], registers[indices])
    return registers


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C checksum of each message.

    CRCs are linear, so messages are split into fixed-width lanes for vectorized processing in NumPy. Each lane's
    CRC is then advanced by the number of bytes that follow it, and the results are XORed together per message.
    """
    sizes = np.array([len(message) for message in messages], np.int64)
    lane_counts = sizes // _LANE_BYTES + 1
    padded = b"".join(
        bytes(_LANE_BYTES - len(message) % _LANE_BYTES) + message
        for message in messages
    )
    lanes = np.frombuffer(padded, "<u4").reshape(-1, _LANE_BYTES // 4)
    registers = np.zeros(len(lanes), np.uint32)
    for words in lanes.T:
        registers = _apply_crc_table(_ZERO_RUN_TABLES[2], registers ^ words)
    offsets = lengths_to_offsets(lane_counts)
    trailing_lanes = np.repeat(offsets[1:], lane_counts) - np.arange(len(lanes)) - 1
    crcs = np.bitwise_xor.reduceat(
        _advance_by_zero_bytes(registers, trailing_lanes * _LANE_BYTES), offsets[:-1]
    )
    return ~(
        crcs ^ _advance_by_zero_bytes(np.full(len(sizes), 0xFFFFFFFF, np.uint32), sizes)
    )


def masked_checksums(messages: Sequence[bytes]) -> list[int]:
    checksums = crc32c(messages)
    return ((checksums >> 15 | checksums << 17) + np.uint32(_MASK_DELTA)).tolist()


def frame_records(payloads: Sequence[bytes]) -> list[bytes]:
    """Encode each payload as a record with a length prefix and checksums."""
    length_crcs = masked_checksums(
        [len(payload).to_bytes(8, "little") for payload in payloads]
    )
    return [
        struct.pack("<QI", len(payload), length_crc)
        + payload
        + struct.pack("<I", payload_crc)
        for payload, length_crc, payload_crc in zip(
            payloads, length_crcs, masked_checksums(payloads)
        )
    ]


def unframe_records(records: list[bytes]) -> list[bytes]:
    """Validate each record's length and both checksums, and return the payloads."""
    payloads = [record[_HEADER_BYTES:-_FOOTER_BYTES] for record in records]
    if frame_records(payloads) != records:
        raise CorruptRecord("A record does not match its length or checksums")
    return payloads


def scan_records(
    stream: BinaryIO, file_bytes: int, batch_bytes: int
) -> Iterator[list[bytes]]:
    """Yield all validated payloads of a file in batches of roughly ``batch_bytes``."""
    records, position, batch_start = [], 0, 0
    while position < file_bytes:
        header = stream.read(_HEADER_BYTES)
        remaining_bytes = int.from_bytes(header[:8], "little") + _FOOTER_BYTES
        position += _HEADER_BYTES + remaining_bytes
        if len(header) < _HEADER_BYTES or position > file_bytes:
            raise CorruptRecord("A record reaches beyond the end of its file")
        records.append(header + stream.read(remaining_bytes))
        if position - batch_start >= batch_bytes or position == file_bytes:
            yield unframe_records(records)
            records, batch_start = [], position
