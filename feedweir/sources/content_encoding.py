"""Undoing the compression that an HTTP answer names in its ``Content-Encoding`` header."""

from __future__ import annotations

import gzip
import zlib

import pyarrow as pa


def decompress(content: bytes, header: str | None) -> bytes:
    """Decompress ``content`` using the encodings listed in ``header``, ignoring unknown ones.

    Raises ``ValueError`` if the content does not match the declared encoding.
    """
    for encoding in reversed((header or "").lower().split(",")):
        try:
            content = content and _decode_content(encoding.strip(), content)
        except (OSError, EOFError, zlib.error) as error:
            raise ValueError(f"The content is not {encoding}") from error
    return content


def _decode_content(encoding: str, content: bytes) -> bytes:
    match encoding:
        case "gzip" | "x-gzip":
            return gzip.decompress(content)
        case "deflate":
            # Some servers omit the zlib header, whose first two bytes form a multiple of 31.
            has_header = (
                content[0] & 0x0F == zlib.DEFLATED
                and int.from_bytes(content[:2]) % 31 == 0
            )
            return zlib.decompress(
                content, zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS
            )
        case "br" | "zstd":
            codec = "brotli" if encoding == "br" else encoding
            return pa.CompressedInputStream(pa.BufferReader(content), codec).read()
    return content
