"""Compression as a measure of likeness: text compresses best with a dictionary of its own kind."""

from __future__ import annotations

import itertools
import random
from collections.abc import Sequence

import numpy as np
import zstandard

def raw_dictionary(texts: Sequence[str], size: int, piece: int) -> bytes:
    """``size`` bytes of short pieces from random places of the texts, which take turns until it is full."""
    rng, pieces, room = random.Random(0), [], size
    sources = [data for data in (text.encode() for text in texts) if data]
    for data in itertools.cycle(sources):
        start = rng.randrange(max(1, len(data) - piece))
        pieces.append(data[start : start + min(piece, room)])
        room -= len(pieces[-1]) + 1
        if room <= 0:
            break
    return b"\n".join(pieces)


class DictionarySizes:
    """Compressed sizes of a text under each of several raw-content dictionaries.

    ``window`` bytes are compressed at a time: longer input would become its own
    dictionary and hide the difference.
    """

    def __init__(self, dictionaries: Sequence[bytes], window: int = 4096, level: int = 3):
        self.window = window
        self.compressors = []
        for content in dictionaries:
            kind = zstandard.ZstdCompressionDict(content or b"\n" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            kind.precompute_compress(level=level)
            self.compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=kind, level=level, write_content_size=False, write_checksum=False, write_dict_id=False
                )
            )

    def ratios(self, text: str) -> np.ndarray:
        """Compressed bytes for each byte of text, by dictionary; zeros for an empty text."""
        data = text.encode()
        sizes = np.zeros(len(self.compressors))
        for start in range(0, len(data), self.window):
            window = data[start : start + self.window]
            sizes += [len(compressor.compress(window)) for compressor in self.compressors]
        return sizes / max(len(data), 1)
