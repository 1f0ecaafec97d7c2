"""Decode the encoded parts of a text while tracking each character's source offsets.

Decoded bytes are stored as Latin-1 text, one character per byte, so that decoders can be chained in
any order and ASCII within UTF-8 is unchanged.
"""

import bz2
import lzma
import re
import zlib
from base64 import b64decode
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from typing import NamedTuple

import numpy as np

# These patterns behave the same in Python and in Arrow, which uses them to prefilter the texts.
PERCENT_ESCAPE = r"%[0-9A-Fa-f]{2}"
UNICODE_ESCAPE = "|".join(
    [
        r"[\\%]u[0-9A-Fa-f]{4}",
        r"\\U000[0-9A-Fa-f]{5}",
        r"\\x[0-9A-Fa-f]{2}",
        r"""\\["'/]""",
        r"&#[xX][0-9A-Fa-f]{1,5};",
        r"&#[0-9]{1,6};",
        # Full-width ASCII and invisible characters, such as the null bytes in UTF-16.
        "[\uff01-\uff5e\\x00\u00ad\u200b-\u200d\u2060\ufeff]",
    ]
)
BASE64_RUN = r"[A-Za-z0-9+/_-]{16,}"
# Magic bytes and decompressor factory for each compression format.
COMPRESSIONS = {
    "gzip": ("\x1f\x8b\x08", partial(zlib.decompressobj, zlib.MAX_WBITS | 16)),
    "zlib": ("\x78[\x01\x5e\x9c\xda]", zlib.decompressobj),
    "bzip2": ("BZh[1-9]1AY&SY", bz2.BZ2Decompressor),
    "xz": ("\xfd7zXZ", partial(lzma.LZMADecompressor, memlimit=128 * 1024 * 1024)),
}
ENCODING_PATTERNS = (
    PERCENT_ESCAPE,
    UNICODE_ESCAPE,
    BASE64_RUN,
    *[magic for magic, _ in COMPRESSIONS.values()],
)

# MIME and PEM wrap base64 into lines of 76 or 64 characters.
_BASE64_BLOCK = re.compile(
    rf"(?:[A-Za-z0-9+/]{{60,}}+\r?\n)+[A-Za-z0-9+/]*|{BASE64_RUN}"
)
_COMPRESSED = re.compile(
    "|".join(f"(?P<{name}>{magic})" for name, (magic, _) in COMPRESSIONS.items())
)
# The UTF-8 bytes of the full-width and invisible characters above.
_MULTIBYTE_UTF8_CHARACTER = "\xc2\xad|(?:\xe2[\x80\x81]|\xef[\xbb-\xbd])[\x80-\xbf]"
# Long words also match base64 but decode to noise, so require text or a compressed stream.
_PLAUSIBLE_PAYLOAD = re.compile(
    f"(?:[ -~\x00]|{_MULTIBYTE_UTF8_CHARACTER}){{12}}|{_COMPRESSED.pattern}"
)
_CHUNK_BYTES = 256
_REST_OF_LINE = re.compile(".*")
_FULL_WIDTH_OFFSET = ord("Ａ") - ord("A")


class Layer(NamedTuple):
    """A text, each character's span in the source document, and the decodings applied so far."""

    text: str
    starts: np.ndarray
    ends: np.ndarray
    decodings: tuple[str, ...] = ()

    @classmethod
    def of_document(cls, text: str) -> "Layer":
        offsets = np.arange(len(text) + 1, dtype=np.int32)
        return cls(text, offsets[:-1], offsets[1:])

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Return the source document span that ``text[start:end]`` was decoded from."""
        return int(self.starts[start]), int(self.ends[end - 1])

    def decoded(
        self,
        decoding: str,
        text: str,
        first_indices: np.ndarray,
        last_indices: np.ndarray,
    ) -> "Layer":
        """Build a child layer, given each decoded character's first and last index in this one."""
        return Layer(
            text,
            self.starts[first_indices],
            self.ends[last_indices],
            (*self.decodings, decoding),
        )


def decode_layer(layer: Layer, get_max_chars: Callable[[], int]) -> Iterator[Layer]:
    """Yield a child layer for each decodable part of ``layer``, decoding one level deep.

    Decompressed output is capped at ``get_max_chars()``, which is re-evaluated for each stream.
    """
    yield from _unescape_lines(
        layer, "url", PERCENT_ESCAPE, lambda escape: chr(int(escape[1:], 16))
    )
    yield from _unescape_lines(layer, "unicode", UNICODE_ESCAPE, _decode_unicode_escape)
    if layer.decodings:
        yield from _unescape_lines(
            layer, "utf8", _MULTIBYTE_UTF8_CHARACTER, _decode_utf8_character
        )
    yield from _decode_base64_blocks(layer)
    yield from _decompress_streams(layer, get_max_chars)


def _unescape_lines(
    layer: Layer, decoding: str, pattern: str, decode_escape: Callable[[str], str]
) -> Iterator[Layer]:
    """Yield a layer per line containing escapes, replacing each with its character, if any."""
    text = layer.text
    escape = re.compile(pattern)
    end = 0
    while match := escape.search(text, end):
        start = text.rfind("\n", end, match.start()) + 1
        end = _REST_OF_LINE.match(text, match.end()).end()
        unescaped, first_indices, last_indices = _unescape(
            text[start:end], escape, decode_escape
        )
        if unescaped:
            yield layer.decoded(
                decoding, unescaped, start + first_indices, start + last_indices
            )


def _unescape(
    line: str, escape: re.Pattern, decode_escape: Callable[[str], str]
) -> tuple[str, np.ndarray, np.ndarray]:
    """Return the unescaped line, and each output character's first and last index in ``line``."""
    is_first, is_last = np.ones((2, len(line)), bool)

    def replace(match: re.Match) -> str:
        start, end, replacement = *match.span(), decode_escape(match.group())
        is_first[start + len(replacement) : end] = is_last[
            start : end - len(replacement)
        ] = False
        return replacement

    return escape.sub(replace, line), np.flatnonzero(is_first), np.flatnonzero(is_last)


def _decode_unicode_escape(escape: str) -> str:
    if len(escape) == 1:
        return chr(ord(escape) - _FULL_WIDTH_OFFSET) if "！" <= escape <= "～" else ""
    if len(escape) == 2:
        return escape[1]
    is_decimal = escape.startswith("&#") and escape[2].isdigit()
    return chr(int(escape[2:].strip("xX;"), 10 if is_decimal else 16))


def _decode_utf8_character(encoded: str) -> str:
    return encoded.encode("latin-1").decode()


def _decode_base64_blocks(layer: Layer) -> Iterator[Layer]:
    """Decode each standard or URL-safe base64 block at all four alignments.

    A block may start with unrelated base64 characters, as in a path, which shift its alignment.
    """
    for block in _BASE64_BLOCK.finditer(layer.text):
        characters = np.frombuffer(block.group().encode(), np.uint8)
        is_digit = characters > ord(" ")
        digits = characters[is_digit].tobytes()
        positions = block.start() + np.flatnonzero(is_digit)
        for shift in range(4):
            size = (len(digits) - shift) * 6 // 8
            padded = digits[shift:] + b"A" * ((shift - len(digits)) % 4)
            text = b64decode(padded, altchars=b"-_")[:size].decode("latin-1")
            if _PLAUSIBLE_PAYLOAD.search(text):
                bit_offsets = 6 * shift + 8 * np.arange(size)
                yield layer.decoded(
                    "base64",
                    text,
                    positions[bit_offsets // 6],
                    positions[(bit_offsets + 7) // 6],
                )


def _decompress_streams(
    layer: Layer, get_max_chars: Callable[[], int]
) -> Iterator[Layer]:
    """Decompress each stream up to any corruption. Each character maps to the whole stream."""
    headers = list(_COMPRESSED.finditer(layer.text))
    content = memoryview(layer.text.encode("latin-1", "replace") if headers else b"")
    for header in headers:
        decompressor = COMPRESSIONS[header.lastgroup][1]()
        output, end, limit = bytearray(), header.start(), get_max_chars()
        with suppress(zlib.error, OSError, lzma.LZMAError):
            while end < len(content) and not decompressor.eof and len(output) < limit:
                chunk = content[end : end + _CHUNK_BYTES]
                output += decompressor.decompress(chunk, limit - len(output))
                end += len(chunk) - len(decompressor.unused_data)
        if output:
            source_span = layer.origin(
                header.start(), end if len(output) < limit else len(content)
            )
            bounds = [
                np.broadcast_to(np.int32(offset), len(output)) for offset in source_span
            ]
            yield Layer(
                output.decode("latin-1"), *bounds, (*layer.decodings, header.lastgroup)
            )
