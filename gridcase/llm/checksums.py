"""CRC-32 checksums of many words at once, equal to those of ``zlib.crc32``."""

from __future__ import annotations

import zlib

import numpy as np

ONES = np.uint32(0xFFFFFFFF)
# How each byte value changes the register.
STEPS = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)
LONG = 64  # bytes from which on a word is worth a call of its own


def add_byte(checksums: np.ndarray, byte: int | np.ndarray) -> np.ndarray:
    """Each checksum after one more byte."""
    register = checksums ^ ONES
    return STEPS[(register ^ byte) & np.uint32(0xFF)] ^ (register >> np.uint32(8)) ^ ONES


class WordChecksums:
    """The words ``data[start:end]``, ready to be appended to other checksums.

    The bytes lie in columns, first bytes first, with longer words in front, so
    one step of the register runs over all words that still have a byte.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.long = [(i, data[starts[i]:ends[i]]) for i in np.flatnonzero(ends - starts > LONG)]
        lengths = ends - starts
        lengths = np.where(lengths > LONG, 0, lengths).astype(np.uint8)
        self.order = np.argsort(np.uint8(255) - lengths, kind="stable")
        left = len(starts) - np.cumsum(np.bincount(lengths, minlength=1))
        first = starts[self.order]
        self.columns = [data[first[:n] + i] for i, n in enumerate(left) if n]

    def after(self, checksums: np.ndarray) -> np.ndarray:
        """The checksums of what ``checksums`` stand for, each with its word behind."""
        register = checksums[self.order] ^ ONES
        for column in self.columns:
            now = register[:len(column)]
            register[:len(column)] = STEPS[(now ^ column) & np.uint32(0xFF)] ^ (now >> np.uint32(8))
        done = np.empty_like(register)
        done[self.order] = register ^ ONES
        for i, word in self.long:
            done[i] = zlib.crc32(word, int(checksums[i]))
        return done
