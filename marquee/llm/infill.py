"""Fill-in-the-middle training texts, cut and reordered as compressed frames.

A text is stored as independent zstandard frames, each with the number of units and
characters up to its end.  A unit is a run of ASCII letters or any other single
character.  To cut a text at a unit, only the frame that holds it is decompressed;
all other frames move to their new place as they are.  Digests are taken frame by
frame, so that no text is ever whole in memory besides its compressed form.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

MARKS = ("<P>", "<S>", "<M>")
FRAME_BYTES = 1 << 16
LETTER = np.zeros(256, bool)
LETTER[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True

FRAME = pa.struct([("data", pa.binary()), ("units", pa.int64()), ("chars", pa.int64())])


def unit_starts(text: bytes, inside: bool = False) -> tuple[np.ndarray, int]:
    """Where units start in UTF-8 bytes, and the number of characters; ``inside`` tells that a letter comes before."""
    codes = np.frombuffer(text, np.uint8)
    letters, leads = np.r_[inside, LETTER[codes]], (codes & 0xC0) != 0x80
    return np.flatnonzero(leads & ~(letters[1:] & letters[:-1])), int(np.count_nonzero(leads))


def to_frames(text: bytes, frame_bytes: int, packer: ZstdCompressor) -> list[tuple[bytes, int, int]]:
    """A text's frames: data, and units and characters up to its end."""
    out, units, chars, inside = [], 0, 0, False
    for at in range(0, len(text), frame_bytes):
        part = text[at : at + frame_bytes]
        starts, n = unit_starts(part, inside)
        units, chars, inside = units + len(starts), chars + n, bool(LETTER[part[-1]])
        out.append((packer.compress(part), units, chars))
    return out


class FramedText:
    """One stored text, of which only the frames that are cut get decompressed."""

    def __init__(self, frames: Sequence[dict], packer: ZstdCompressor, reader: ZstdDecompressor):
        self.data, self.packer, self.reader = [f["data"] for f in frames], packer, reader
        self.units, self.chars = ([0, *(f[c] for f in frames)] for c in ("units", "chars"))

    def cut(self, unit: int) -> tuple[int, int, int]:
        """The place before a unit, or the text's end: frame, byte in it, characters before."""
        if not unit:
            return 0, 0, 0
        frame = int(np.searchsorted(self.units, unit, side="right")) - 1
        if frame == len(self.data):
            return frame, 0, self.chars[-1]
        text = self.reader.decompress(self.data[frame])
        starts, own = unit_starts(text)[0], self.units[frame + 1] - self.units[frame]
        # A frame that goes on with the letters of the one before has one start more when seen alone.
        at = int(starts[len(starts) - own + unit - self.units[frame]])
        return frame, at, self.chars[frame] + unit_starts(text[:at])[1]

    def part(self, start: tuple[int, int, int], end: tuple[int, int, int]) -> list[bytes]:
        """Frames of the text between two cuts."""
        (first, a, _), (last, b, _) = start, end
        if first == last:
            return [self._piece(first, a, b)] if a < b else []
        head = [self._piece(first, a, None)] if a else [self.data[first]]
        return head + self.data[first + 1 : last] + ([self._piece(last, 0, b)] if b else [])

    def _piece(self, frame: int, a: int, b: int | None) -> bytes:
        return self.packer.compress(self.reader.decompress(self.data[frame])[a:b])


def store_frames(docs: DataFrame, marks: Sequence[str] = MARKS, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Every text as frames: ``doc_id``, ``frames`` and whether the text contains one of ``marks`` (``marked``).

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and repeated rows
    stay.  A NULL text is an empty one, which has no frames.  Text that isn't valid
    UTF-8 is kept byte for byte.
    """
    signs = [m.encode() for m in marks]

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = ZstdCompressor(level=1)
        for batch in batches:
            frames, marked = [], []
            for text in batch["text"]:
                text = text.as_py() or b""
                frames.append([dict(zip(("data", "units", "chars"), f, strict=True)) for f in to_frames(text, frame_bytes, packer)])
                marked.append(any(s in text for s in signs))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(frames, pa.list_(FRAME)), pa.array(marked)], ["doc_id", "frames", "marked"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = "array<struct<data: binary, units: long, chars: long>>"
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(store, f"doc_id {kind}, frames {fields}, marked boolean")


def fill_in_middle(
    stored: DataFrame, marks: Sequence[str] = MARKS, percent: int = 90, suffix_first_percent: int = 20, seed: int = 1
) -> DataFrame:
    """Move the middle of stored texts to their end, so that a model learns to fill it in.

    ``marks`` stand before the prefix, the suffix and the middle.  Two random units
    cut a text; the draw depends on ``seed`` and ``doc_id`` only.  Of all texts,
    ``percent`` are reordered, and ``suffix_first_percent`` of those begin with the
    suffix.  The others, empty texts and texts that contain a mark stay as they are.

    Returns ``doc_id``, ``n`` (the text's units), ``form`` (``psm``, ``spm`` or
    ``plain``), ``prefix_chars`` and ``middle_chars`` (NULL if plain), and ``output``:
    frames whose texts, one after another, are the training text.
    """

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        packer, reader = ZstdCompressor(level=1), ZstdDecompressor()
        before_prefix, before_suffix, before_middle = ([packer.compress(m.encode())] for m in marks)
        for doc_id, frames, marked in zip(*(batch[c].to_pylist() for c in ("doc_id", "frames", "marked")), strict=True):
            text = FramedText(frames, packer, reader)
            n = text.units[-1]
            draw = np.frombuffer(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest(), ">u4").tolist()
            if not n or marked or draw[2] % 100 >= percent:
                yield n, "plain", None, None, text.data
                continue
            start, first, second, end = map(text.cut, sorted((0, n, *(d % (n + 1) for d in draw[:2]))))
            prefix, middle, suffix = text.part(start, first), text.part(first, second), text.part(second, end)
            suffix_first = draw[3] % 100 < suffix_first_percent
            heads = (before_suffix + suffix, before_prefix + prefix) if suffix_first else (before_prefix + prefix, before_suffix + suffix)
            output = [*heads[0], *heads[1], *before_middle, *middle]
            yield n, "spm" if suffix_first else "psm", first[2], second[2] - first[2], output

    def reorder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary()))
        for batch in batches:
            if batch.num_rows:
                columns = [pa.array(c, k) for c, k in zip(zip(*rows(batch), strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = stored.schema["doc_id"].dataType.simpleString()
    return stored.select("doc_id", "frames", "marked").mapInArrow(
        reorder, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output array<binary>"
    )


def original_order(output: Sequence[bytes], form: str, marks: Sequence[str] = MARKS) -> list[bytes]:
    """The frames of the text that a training text was made from."""
    if form == "plain":
        return list(output)
    reader, parts, part = ZstdDecompressor(), {}, []
    signs = {m.encode(): i for i, m in enumerate(marks)}
    for frame in output:
        # Only short frames can be marks, and a reordered text contains none besides.
        text = reader.decompress(frame) if len(frame) < 64 else b""
        if text in signs:
            part = parts.setdefault(signs[text], [])
        else:
            part.append(frame)
    return parts[0] + parts[2] + parts[1]


def frames_sha256(frames: Iterable[bytes], reader: ZstdDecompressor) -> str:
    """Digest of the text in frames, read one at a time."""
    digest = hashlib.sha256()
    for frame in frames:
        digest.update(reader.decompress(frame))
    return digest.hexdigest()


def with_digests(made: DataFrame, marks: Sequence[str] = MARKS) -> DataFrame:
    """Replace ``output`` by the digests of its text (``output_sha256``) and of the original text rebuilt from it (``restored_sha256``)."""
    kept = [f for f in made.schema if f.name != "output"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ZstdDecompressor()
        for batch in batches:
            made, restored = [], []
            for frames, form in zip(batch["output"], batch["form"].to_pylist(), strict=True):
                frames = frames.as_py()
                made.append(frames_sha256(frames, reader))
                restored.append(made[-1] if form == "plain" else frames_sha256(original_order(frames, form, marks), reader))
            columns = [batch[f.name] for f in kept] + [pa.array(x, pa.string()) for x in (made, restored)]
            yield pa.RecordBatch.from_arrays(columns, [*(f.name for f in kept), "output_sha256", "restored_sha256"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return made.mapInArrow(digest, f"{fields}, output_sha256 string, restored_sha256 string")
