"""Reading files that each hold one JSON array, of any size, by many tasks at once.

Spark's readers take such a file as a single value, in one task and up to 2 GB.
Here the text is cut at opening braces instead, so that Spark can split a file
anywhere.  What a brace means depends on the text before it: it may stand inside
a string, in an element or between elements.  A first pass therefore notes how
each split changes that state, and a second one cuts out the elements.  Only those
that cross splits are shuffled to be joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of elements passed on together.
BATCH_CHARACTERS = 1 << 24
#: Stands for an element in the text between elements.
ELEMENT = "e"


@dataclass(frozen=True)
class _State:
    """Where in its array a split begins: in a string, below how many braces, in which element."""

    quoted: bool = False
    depth: int = 0
    element: int = -1


def _closed(text: str, quoted: bool) -> tuple[int, bool]:
    """Closing braces outside strings, and whether ``text`` ends inside a string."""
    if "\\" in text:
        text = text.replace("\\\\", "").replace('\\"', "")
    parts = text.split('"')
    return sum(part.count("}") for part in parts[quoted::2]), quoted ^ (len(parts) % 2 == 0)


def _splits(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[tuple[str, str]]]]:
    """Each (file, start) with its pieces of text and the brace before each, if any."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (file, start), found in groupby(rows, key=lambda row: row[:2]):
        # Only a file's first piece has no brace before it.
        yield (file, start), (("{" if start or k else "", text) for k, (_, _, text) in enumerate(found))


def _changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How each split changes the state, both if it begins outside and inside a string."""
    for (file, start), pieces in _splits(batches):
        quoted, depth, opened = [False, True], [0, 0], [Counter(), Counter()]
        for brace, text in pieces:
            for begun in (0, 1):
                if brace and not quoted[begun]:
                    opened[begun][-depth[begun]] += 1
                    depth[begun] += 1
                closed, quoted[begun] = _closed(text, quoted[begun])
                depth[begun] -= closed
        # Elements begin at the depth where no brace is open, which is never above that of the start.
        at = [[count[k] for k in range(max(count, default=0) + 1)] for count in opened]
        yield pa.RecordBatch.from_pylist(
            [{"file": file, "start": start, "quoted": quoted, "depth": depth, "opened": at}],
            schema=pa.schema(
                [("file", pa.string()), ("start", pa.int64()), ("quoted", pa.list_(pa.bool_())),
                 ("depth", pa.list_(pa.int64())), ("opened", pa.list_(pa.list_(pa.int64())))]
            ),
        )


def _states(changes: DataFrame) -> dict[tuple[str, int], _State]:
    """The state at the start of each split: a few numbers for each 128 MB or so of text."""
    states, file, state = {}, None, _State()
    for row in sorted(changes.collect(), key=lambda row: (row["file"], row["start"])):
        if row["file"] != file:
            file, state = row["file"], _State()
        states[file, row["start"]] = state
        opened = row["opened"][state.quoted]
        begun = opened[state.depth] if state.depth < len(opened) else 0
        state = _State(row["quoted"][state.quoted], state.depth + row["depth"][state.quoted], state.element + begun)
    return states


def _cut(pieces: Iterator[tuple[str, str]], state: _State) -> Iterator[tuple[int, str]]:
    """(element, text) of each element or part of one, and last (-1, what stands between elements)."""
    quoted, depth, element = state.quoted, state.depth, state.element
    part, between = [], []
    for brace, text in pieces:
        if brace and not quoted:
            if depth == 0:
                element += 1
                between.append(ELEMENT)
            depth += 1
        inside = depth > 0
        closed, quoted = _closed(text, quoted)
        depth -= closed
        end = 0 if not inside else len(text) if depth > 0 else text.rindex("}") + 1
        if inside:
            part += [brace, text[:end]]
        if depth <= 0:
            if part:
                yield element, "".join(part)
                part = []
            between += text[end:].split()
            # More braces were closed than opened.
            between += "}" * -depth
    if part:
        yield element, "".join(part)
    yield -1, "".join(between)


def read_elements(spark: SparkSession, path: str) -> DataFrame:
    """(file, position, element): the JSON text of each object in the arrays, one array per file.

    An empty array gives one row without position and element.  A file that
    isn't an array of objects is an error; one of no bytes is left out, as by
    Spark's own readers.
    """
    pieces = spark.read.text(path, lineSep="{").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value"
    )
    changes = pieces.mapInArrow(
        _changes, "file string, start long, quoted array<boolean>, depth array<long>, opened array<array<long>>"
    )
    known = _states(changes)
    # Elements that go on in another split, at most one per split.
    crossing = {(file, state.element) for (file, _), state in known.items() if state.depth > 0}
    shared = spark.sparkContext.broadcast((known, crossing))

    def parts(whole: bool) -> DataFrame:
        """Elements that lie whole in a split, or else parts of the others and what stands between elements."""

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = ["file", "start", "position", "part"]
            rows, size = [], 0
            states, crossing = shared.value
            for (file, start), found in _splits(batches):
                for position, text in _cut(found, states[file, start]):
                    if whole != (position >= 0 and (file, position) not in crossing):
                        continue
                    rows.append((file, start, position, text))
                    size += len(text)
                    if size > BATCH_CHARACTERS:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows])
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows])

        return pieces.mapInArrow(cut, "file string, start long, position long, part string")

    joined = parts(whole=False).groupBy("file", "position").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("start", "part")))["part"], "").alias("element")
    )
    between = F.when(F.col("element").rlike(rf"^\[({ELEMENT}(,{ELEMENT})*)?\]$"), F.col("element") == "[]").otherwise(
        F.raise_error(F.concat(F.lit("not a JSON array of objects: "), F.col("file"))).cast("boolean")
    )
    found = F.col("position") >= 0
    others = joined.where(F.when(found, True).otherwise(between)).select(
        "file", F.when(found, F.col("position")).alias("position"), F.when(found, F.col("element")).alias("element")
    )
    return parts(whole=True).select("file", "position", F.col("part").alias("element")).unionByName(others)
