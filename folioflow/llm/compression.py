"""Compressed lengths of short texts under a dictionary of raw text."""

from __future__ import annotations

import zstandard

# Control characters that open every text and end every dictionary: the first match is then
# certain, and a compressed length tells apart single matches in the few bytes that follow.
LEAD = bytes([*range(0x01, 0x09), *range(0x0B, 0x0D), *range(0x0E, 0x1C)])


def compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    """A compressor whose window begins with ``content``, used as it is."""
    raw = zstandard.ZstdCompressionDict(content + LEAD, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    raw.precompute_compress(level=level)
    return zstandard.ZstdCompressor(level=level, dict_data=raw, write_content_size=False)
