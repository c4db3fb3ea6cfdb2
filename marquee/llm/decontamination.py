"""Find benchmark passages in documents, small edits included.

A test item may differ in a number of characters from what a document holds.
Cut into one more piece than that number, at least one piece must occur
unchanged, and all pieces are searched at once. Around each hit the edit
distance decides, computed for a whole item at a time in the bits of integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import slices

ERROR_SHARE = 0.06
LEAST_PIECE = 12
# A shorter item has no room for edits; it may be an everyday word or phrase.
SHORT_ITEM = 2 * LEAST_PIECE
BLOCK_CHARS = 2_000_000


def plain(text: str | None) -> str:
    """Lower case with single-character blanks, of the same length as the text."""
    return (text or "").replace("İ", "i").lower().translate({9: 32, 10: 32, 11: 32, 12: 32, 13: 32})


def error_budget(item: str) -> int:
    return max(0, min(int(len(item) * ERROR_SHARE), len(item) // LEAST_PIECE - 1))


def stands_alone(text: str, start: int, end: int) -> bool:
    """True if a part of the text begins and ends between words."""
    return not (text[max(0, start - 1):start + 1].isalnum() and start or text[end - 1:end + 1].isalnum() and end < len(text))


class Passages:
    """A searchable block of test items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(key, text, error_budget(text)) for key, text in items]
        self.masks: dict[int, dict[str, int]] = {}
        places: dict[str, list[tuple[int, int]]] = {}
        for i, (_, text, errors) in enumerate(self.items):
            cuts = [len(text) * k // (errors + 1) for k in range(errors + 2)]
            for start, end in zip(cuts, cuts[1:]):
                places.setdefault(text[start:end], []).append((i, end))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, found)
        self.pieces.make_automaton()

    def distance(self, i: int, window: str) -> tuple[int, int]:
        """The least edit distance of item i to any part of the window, and where the first such part ends."""
        _, item, errors = self.items[i]
        if i not in self.masks:
            self.masks[i] = {}
            for at, c in enumerate(item):
                self.masks[i][c] = self.masks[i].get(c, 0) | 1 << at
        masks, every, top = self.masks[i], (1 << len(item)) - 1, 1 << len(item) - 1
        more, less, score, best = every, 0, len(item), (errors + 1, 0)
        for at, c in enumerate(window):
            equal = masks.get(c, 0)
            across = (((equal & more) + more) ^ more) | equal | less
            up, down = less | ~(across | more) & every, more & across
            score += bool(up & top) - bool(down & top)
            up, down = up << 1 & every, down << 1 & every
            more, less = down | ~((equal | less) | up) & every, up & (equal | less)
            if score < best[0]:
                best = score, at + 1
        return best

    def search(self, text: str | None) -> list[tuple[int, int, int]]:
        """Each item found in the text, with its least distance and the end of its first such part."""
        text = plain(text)
        tried: set[tuple[int, int]] = set()
        found: dict[int, tuple[int, int]] = {}
        if not self.items or not text:
            return []
        for last, places in self.pieces.iter(text):
            for i, piece_end in places:
                _, item, errors = self.items[i]
                start = last + 1 - piece_end
                if found.get(i, (1,))[0] == 0 or len(item) < SHORT_ITEM and not stands_alone(text, start, last + 1):
                    continue
                if start >= 0 and text.startswith(item, start):
                    found[i] = 0, start + len(item)
                    continue
                # One window serves a range of errors + 1 starts, which may lie before the text if the item's head is cut.
                reach = start // (errors + 1)
                if (i, reach) in tried:
                    continue
                tried.add((i, reach))
                first = reach * (errors + 1)
                begin, end = max(0, first - errors), first + len(item) + 2 * errors
                score, at = self.distance(i, text[begin:end])
                if score <= errors:
                    found[i] = min(found.get(i, (score, begin + at)), (score, begin + at))
        return [(self.items[i][0], score, end) for i, (score, end) in sorted(found.items())]


def item_blocks(benchmark: DataFrame, least_chars: int = 1) -> Iterator[list[tuple[int, str]]]:
    """The test items in blocks of about ``BLOCK_CHARS`` characters, each small enough to send to all tasks.

    Items shorter than ``least_chars`` are left out.
    """
    block, chars = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        if len(text := plain(row.text).strip()) >= least_chars:
            block.append((row.item_id, text))
            chars += len(text)
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    yield block


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and test item that it holds: doc_id, item_id, distance, end.

    An item may differ in ``ERROR_SHARE`` of its characters, in letter case and
    in kinds of blanks. One shorter than ``SHORT_ITEM`` must occur unchanged and
    as whole words. ``end`` is where its closest part ends in the document.
    Null and empty texts hold nothing and occur in nothing.
    """
    found = None
    for block in item_blocks(benchmark):
        items = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches, items=items):
            passages = Passages(items.value)
            for batch in slices(batches, "text"):
                rows = [(doc, *hit) for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                        for hit in passages.search(text)]
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                                                 names=["doc_id", "item_id", "distance", "end"])

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "doc_id long, item_id long, distance int, end int")
        found = part if found is None else found.unionAll(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no test item, unchanged. Items shorter than ``SHORT_ITEM`` prove no leak."""
    for block in item_blocks(benchmark, SHORT_ITEM):
        items = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches, items=items):
            passages = Passages(items.value)
            for batch in slices(batches, "text"):
                yield batch.filter(pa.array([not passages.search(t) for t in batch.column("text").to_pylist()], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
