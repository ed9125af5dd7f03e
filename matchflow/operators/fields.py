"""A catalogue of what raw documents hold, without a declared schema."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# JSON types of parsed values. Objects are parsed to tuples of their members, so that a repeated name is not lost.
TYPES = {tuple: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


class _Field:
    """A path of the documents: per JSON type its values, its documents and the last of these."""

    def __init__(self, path: str) -> None:
        self.path, self.types, self.below = path, {}, {}


class Fields:
    """Counts how often each (path, type) occurs in JSON objects. Member names are joined by dots, and
    elements of an array stand below its name and ``[]``.

    All values that a document has at a path are counted together, so that a single value costs little.
    """

    def __init__(self) -> None:
        self.paths, self.documents = {"": _Field("")}, 0

    def _below(self, field: _Field, name: str | None) -> _Field:
        path = field.path + "[]" if name is None else f"{field.path}.{name}" if field.path else name
        found = field.below[name] = self.paths.setdefault(path, _Field(path))
        return found

    def _count(self, field: _Field, kind: type, values: int) -> None:
        counts = field.types.setdefault(TYPES.get(kind, "number"), [0, 0, 0])
        counts[0] += values
        if counts[2] != self.documents:
            counts[1] += 1
            counts[2] = self.documents

    def add(self, document: str) -> None:
        self.documents += 1
        left = [(self.paths[""], tuple, [json.loads(document, object_pairs_hook=tuple)])]
        while left:
            field, outer, containers = left.pop()  # all objects, or all arrays, that the document has there
            if outer is tuple:
                inside = defaultdict(list)
                for name, value in chain.from_iterable(containers):
                    inside[name].append(value)
            else:
                inside = {None: [*chain.from_iterable(containers)]}
            for name, values in inside.items():
                inner = field.below.get(name) or self._below(field, name)
                kinds = [*map(type, values)]
                for kind in set(kinds):
                    self._count(inner, kind, kinds.count(kind))
                    if kind is tuple or kind is list:
                        left.append((inner, kind, [v for v in values if type(v) is kind]))

    def rows(self) -> list[tuple[str, str, int, int]]:
        """(path, type, values, documents)"""
        return [(f.path, kind, values, documents) for f in self.paths.values()
                for kind, (values, documents, _) in f.types.items()]


def field_types(document: str) -> Counter:
    """How often each (path, type) occurs in a JSON object."""
    fields = Fields()
    fields.add(document)
    return Counter({(path, kind): values for path, kind, values, _ in fields.rows()})


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = defaultdict(Fields)
    for batch in batches:
        for dataset, body in zip(batch["dataset"].to_pylist(), batch["body"]):
            found[dataset].add(body.as_py())
            if len(found[dataset].paths) > 100_000:  # documents whose member names differ without end
                yield _rows({dataset: found.pop(dataset)})
    yield _rows(found)


def _rows(found: dict[str, Fields]) -> pa.RecordBatch:
    rows = [(dataset, *row) for dataset, fields in found.items() for row in fields.rows()]
    names = ["dataset", "path", "type", "occurrences", "documents"]
    return pa.record_batch([pa.array([r[i] for r in rows], pa.string() if i < 3 else pa.int64()) for i in range(5)], names=names)


def field_catalogue(documents: DataFrame) -> DataFrame:
    """(dataset, path, type, occurrences, documents) of all values in the JSON objects of ``body``.

    Each document is read once where it lies, and only the counts of a task travel. ``documents`` has
    dataset and body, which must be one JSON object each.
    """
    return (documents.select("dataset", "body").mapInArrow(
        _counted, "dataset string, path string, type string, occurrences bigint, documents bigint")
        .groupBy("dataset", "path", "type").agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents")))
