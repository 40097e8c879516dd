"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut in two places into prefix, middle and suffix.  It is then written as prefix, suffix,
middle (``psm``) or suffix, prefix, middle (``spm``), each part after its marker.

Cuts are drawn in words or in characters, while texts are stored as UTF-8 bytes.  Only characters of
several bytes are recorded for the conversion: where they start, and how many excess bytes they and
those before them take.  Between them, bytes and characters run in step.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscope.llm.shingles import WORD, run_bounds, text_buffer
from regiscope.llm.staging import text_chunks

#: What precedes the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")


class CharacterIndex:
    """Byte places of one UTF-8 text as character places, and back."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes]
        self.excess = np.zeros(len(lead) + 1, np.int64)
        np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0), out=self.excess[1:])
        self.characters = self.bytes - self.excess[:-1]

    def to_characters(self, places: np.ndarray) -> np.ndarray:
        return places - self.excess[np.searchsorted(self.bytes, places)]

    def to_bytes(self, places: np.ndarray) -> np.ndarray:
        return places + self.excess[np.searchsorted(self.characters, places)]


def drawn(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the document alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k : k + 4]) for k in (0, 4, 8, 12)]


def fill_in_middle(
    documents: DataFrame,
    seed: int = 42,
    percent: int = 50,
    spm_percent: int = 80,
    unit: str = "words",
    markers: tuple[str, str, str] = MARKERS,
) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, text) for every row of ``documents``.

    ``percent`` of the texts are rearranged, ``spm_percent`` of these suffix first; the others have
    the form ``plain`` and stay as they are.  Empty texts and texts that contain a marker are always
    plain.  ``n`` counts the units between which a text may be cut: words, each with the white space
    before it (white space at the end is a unit of its own), or characters.

    The draw depends on the seed and doc_id, so a rerun gives the same rows, and repeated rows are
    treated alike.  A NULL text counts as empty; a NULL doc_id is one more id.  Other columns are ignored.
    """
    if unit not in ("words", "characters"):
        raise ValueError("unit must be words or characters")
    before_prefix, before_suffix, before_middle = marks = [m.encode() for m in markers]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            data, bounds = text_buffer(chunk.column("text"))
            word_ends = run_bounds(data, bounds, WORD)[1] if unit == "words" else bounds
            words = np.searchsorted(word_ends, bounds, "right")
            rows = []
            for row, doc_id in enumerate(chunk.column("doc_id").to_pylist()):
                start, end = bounds[row], bounds[row + 1]
                text = data[start:end].tobytes()
                index = CharacterIndex(data[start:end])
                if unit == "words":
                    cuts = word_ends[words[row] : words[row + 1]] - start
                    n = len(cuts) + int(len(text) > (cuts[-1] if len(cuts) else 0))
                else:
                    n = int(index.to_characters(np.array([len(text)]))[0])
                first, second, third, fourth = drawn(seed, doc_id)
                if not text or third % 100 >= percent or any(m in text for m in marks):
                    rows.append((n, "plain", None, None, text))
                    continue
                places = np.sort([first % (n + 1), second % (n + 1)])
                if unit == "words":
                    a, b = (0 if k == 0 else len(text) if k == n else int(cuts[k - 1]) for k in places)
                    places = index.to_characters(np.array([a, b]))
                else:
                    a, b = index.to_bytes(places).tolist()
                prefix, middle, suffix = text[:a], text[a:b], text[b:]
                if fourth % 100 < spm_percent:
                    form, parts = "spm", (before_suffix, suffix, before_prefix, prefix, before_middle, middle)
                else:
                    form, parts = "psm", (before_prefix, prefix, before_suffix, suffix, before_middle, middle)
                rows.append((n, form, int(places[0]), int(places[1] - places[0]), b"".join(parts)))
            n, form, prefix_chars, middle_chars, texts = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [
                    chunk.column("doc_id"),
                    pa.array(n, pa.int64()),
                    pa.array(form, pa.string()),
                    pa.array(prefix_chars, pa.int64()),
                    pa.array(middle_chars, pa.int64()),
                    pa.array(texts, pa.string()),
                ],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"],
            )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string"
    )


def original_text(text: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` rearranged.  Its parts hold no marker, so they are found by the markers."""
    prefix, suffix, middle = (re.escape(m) for m in markers)
    return (
        F.when(form == "psm", F.regexp_replace(text, f"(?s)^{prefix}(.*){suffix}(.*){middle}(.*)$", "$1$3$2"))
        .when(form == "spm", F.regexp_replace(text, f"(?s)^{suffix}(.*){prefix}(.*){middle}(.*)$", "$2$3$1"))
        .otherwise(text)
    )
