"""Find credentials in texts, also where they are URL-, Unicode-, base64-encoded or compressed.

Every text is scanned as it stands. Encoded stretches go on a worklist: each is
decoded, base64 data from each of its four possible starts, the result is
scanned and searched for further encoded stretches, and so on until nothing new
appears. A layer whose content was already seen in the
text is not opened again, so cycles end. Findings in a decoded layer are mapped
back to the stretch of the original text that holds them.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.arrowmap import append_columns
from roastery.llm.textarrays import text_buffer

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_NEXT_LINE = re.compile(r"[\x20\t]*\r?\n[\x20\t]*([A-Za-z0-9+/_-]+={0,2})")
_COMPRESSED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
# The shortest credential has so many characters, so shorter contents need no look.
_LEAST_CONTENT = 12
# A compressed stretch may unfold to at most so many bytes for each of its own, as real deflate streams do.
_MOST_UNFOLDED = 1032
# Compression inside compression may reach any size from a few bytes; each inner layer is read up to so many.
_MOST_INNER_BYTES = 1 << 26
_READ_AT_ONCE = 1 << 14

# Where each character of a layer comes from in the original text: start and end positions.
Layer = tuple[str, np.ndarray, np.ndarray]


def scan(text: str) -> list[tuple[str, int, int]]:
    """Credentials in one layer, as (kind, start, end)."""
    found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return found


def _byte_widths(text: str) -> np.ndarray:
    """How many bytes each character of decoded bytes comes from; those that are no UTF-8 are a character each."""
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where((code >= 0xDC80) & (code <= 0xDCFF), 1, 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000))


def _unescaped(text: str) -> tuple[str, np.ndarray]:
    """``text`` without URL and Unicode escapes, also those that decoding makes; and where each character began, with the end.

    One pass does it, however often the text was escaped: a decoded character
    may complete the escape before it.
    """
    out: list[str] = []
    at: list[int] = []
    for run in re.finditer(r"[%\\]|[^%\\]+", text):
        for place in range(run.start(), run.end()):
            if text[place] not in "%\\" and "%" not in out[-2:] and "\\" not in out[-5:]:
                out.extend(text[place:run.end()])
                at.extend(range(place, run.end()))
                break
            out.append(text[place])
            at.append(place)
            while (size := 3 if out[-3:-2] == ["%"] else 6 if out[-6:-5] == ["\\"] else 0) and _ESCAPE.fullmatch("".join(out[-size:])):
                code = int("".join(out[-size:]).lstrip("%\\u"), 16)
                # Bytes beyond ASCII wait for the others of their character.
                out[-size:] = [chr(code + 0xDC00 if size == 3 and code > 0x7F else code)]
                del at[len(out):]
    # Halves of a UTF-16 pair become one character, then bytes of a UTF-8 sequence do.
    joined = "".join(out)
    whole = joined.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "surrogatepass")
    units = 1 + (np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32) >= 0x10000)
    was = 1 + (np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32) >= 0x10000)
    places = np.repeat(np.array(at, np.int64), was)[np.cumsum(units) - units]
    whole = re.sub("[\ud800-\udc7f\udd00-\udfff]", "�", whole)
    places = np.repeat(places, _byte_widths(whole))
    whole = whole.encode("utf-8", "surrogateescape").decode("utf-8", "surrogateescape")
    widths = _byte_widths(whole)
    return whole, np.append(places[np.cumsum(widths) - widths], len(text))


def _base64_stretches(text: str) -> Iterator[tuple[np.ndarray, str]]:
    """Characters of each base64 stretch with their positions. Lines of one width, up to a shorter last one, are one stretch."""
    done = 0
    for m in _BASE64.finditer(text):
        if m.start() < done:
            continue
        lines, width = [m.span()], m.end() - m.start()
        while width % 4 == 0 and text[lines[-1][1] - 1] != "=" and lines[-1][1] - lines[-1][0] == width:
            line = _NEXT_LINE.match(text, lines[-1][1])
            if not line or len(line[1]) > width:
                break
            lines.append(line.span(1))
        done = lines[-1][1]
        letters = "".join(text[a:b] for a, b in lines).rstrip("=")
        yield np.concatenate([np.arange(a, b) for a, b in lines])[:len(letters)], letters.replace("-", "+").replace("_", "/")


def _stream(data: bytes, at: int, most: int) -> tuple[bytes, int]:
    """What the compressed data at ``at`` holds, as far as it can be read, and where it ends. Gzip data may have several members."""
    out, size, reader = [], 0, zlib.decompressobj(47)
    while at < len(data) and size < most:
        piece = data[at:at + _READ_AT_ONCE]
        try:
            out.append(reader.decompress(piece, most - size))
        except zlib.error:
            break
        size += len(out[-1])
        at += len(piece) - len(reader.unused_data) - len(reader.unconsumed_tail)
        if reader.eof:
            if data[at:at + 2] != b"\x1f\x8b":
                break
            reader = zlib.decompressobj(47)
    return b"".join(out), at


def _unfolded(data: bytes) -> list[tuple[int, bytes]]:
    """Contents of all compressed data in ``data``, with its place there, and of what is compressed inside them."""
    found: dict[tuple[int, bytes], None] = {}
    work: list[tuple[int | None, bytes]] = [(None, data)]
    while work:
        outer, data = work.pop()
        at = 0
        while m := _COMPRESSED.search(data, at):
            most = _MOST_UNFOLDED * (len(data) - m.start()) + 64
            content, end = _stream(data, m.start(), most if outer is None else min(most, _MOST_INNER_BYTES))
            at = max(end, m.start() + 1)
            layer = (m.start() if outer is None else outer, content)
            if len(content) >= _LEAST_CONTENT and layer not in found:  # some data unfolds to itself
                found[layer] = None
                work.append(layer)
    return list(found)


def decoded_layers(layer: Layer) -> list[Layer]:
    """Every encoded stretch of a layer, decoded."""
    text, start, end = layer
    found: list[Layer] = []
    if _ESCAPE.search(text):
        decoded, at = _unescaped(text)
        found.append((decoded, start[at[:-1]], end[np.maximum(at[1:] - 1, at[:-1])]))
    for stretch, letters in _base64_stretches(text):
        for skipped in range(4):  # the data may follow other letters, such as those of a path
            places, body = stretch[skipped:], letters[skipped:]
            body = body[:-1] if len(body) % 4 == 1 else body
            data = base64.b64decode(body + "=" * (-len(body) % 4))
            # Bytes that are no text may stand beside a credential, so every layer counts.
            decoded = data.decode("utf-8", "surrogateescape")
            widths = _byte_widths(decoded)
            last = np.cumsum(widths)
            final = np.minimum((last * 4 + 2) // 3, len(places)) - 1
            found.append((decoded, start[places[(last - widths) * 4 // 3]], end[places[final]]))
            for at, content in _unfolded(data):  # positions are lost in compression: each character stands for the whole stretch
                decoded = content.decode("utf-8", "surrogateescape")
                found.append((decoded, np.broadcast_to(start[places[at * 4 // 3]], len(decoded)), np.broadcast_to(end[places[-1]], len(decoded))))
    return found


def find_secrets(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Credentials of the text as it stands, and these together with those of its decoded layers.

    Positions are code points of ``text``, end exclusive. Both lists are ordered
    by start, then kind.
    """
    order = lambda spans: sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    base = order(scan(text))
    places = np.arange(len(text) + 1)
    work: list[Layer] = decoded_layers((text, places[:-1], places[1:]))
    seen, hidden = {text}, set()
    while work:
        layer = work.pop()
        # The same content elsewhere in the text is a finding of its own; the same content in the same place is a cycle.
        mark = (layer[0], int(layer[1][0]), int(layer[2][-1])) if layer[0] else ""
        if mark in seen or not mark:
            continue
        seen.add(mark)
        hidden.update((kind, int(layer[1][a]), int(layer[2][b - 1])) for kind, a, b in scan(layer[0]))
        work += decoded_layers(layer)
    return base, order(hidden | set(base))


def _long_runs(allowed: np.ndarray, offsets: np.ndarray, least: int) -> np.ndarray:
    """Which texts hold a run of ``least`` allowed bytes; a run may seem to go on into the next text."""
    breaks = np.concatenate([[-1], np.flatnonzero(~allowed), [len(allowed)]])
    long = np.flatnonzero(np.diff(breaks) > least)
    flagged = np.zeros(len(offsets) - 1, bool)
    for a, b in zip(breaks[long] + 1, breaks[long + 1], strict=True):
        flagged[np.searchsorted(offsets, a, "right") - 1:np.searchsorted(offsets, b, "left")] = True
    return flagged


_HEX_BYTES = np.array([chr(b) in "0123456789abcdef" for b in range(256)])
_BASE64_BYTES = np.array([b < 128 and (chr(b).isalnum() or chr(b) in "+/_-") for b in range(256)])
_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key", b"akia", b"%", b"\\u")


def worth_scanning(column: pa.Array) -> np.ndarray:
    """Which texts can hold a credential or an encoded stretch at all: a quick test without misses."""
    raw, offsets = text_buffer(column)
    flagged = _long_runs(_HEX_BYTES[raw], offsets, 24) | _long_runs(_BASE64_BYTES[raw], offsets, 16)
    lowered = raw.tobytes().lower()
    for word in _WORDS:
        at = lowered.find(word)
        while at >= 0:
            i = int(np.searchsorted(offsets, at, "right")) - 1
            flagged[i] = True
            at = lowered.find(word, int(offsets[i + 1]))
    return flagged


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``base`` and ``spans``: arrays of (kind, start, end) found in each whole text.

    ``base`` are findings in the text as it stands; ``spans`` are these and
    those of its decoded layers. Null and empty texts have none. Input columns
    of these two names are replaced.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def kernel(column: pa.Array) -> list[pa.Array]:
        flagged = worth_scanning(column)
        found = [find_secrets(column[i].as_py() or "") if flag else ((), ()) for i, flag in enumerate(flagged)]
        return [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in f[k]] for f in found], pa.list_(span))
                for k in range(2)]

    added = ", ".join(f"{c} array<struct<kind: string, start: int, end: int>>" for c in ("base", "spans"))
    return append_columns(docs, text, added, kernel)


def secret_report(spark, folder: str) -> DataFrame:
    """For every document: counts of credentials by kind, a digest of them, and all positions including decoded layers."""
    docs = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select("doc_id", *[count(k) for k in KINDS], F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
