"""Licences mentioned in documents, found by ordered signature rules.

A rule runs only on texts that hold one of its keywords. Where detections
overlap, one that lies inside a detection of higher priority, or inside a
longer one of the same priority, is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sceneflow.llm.license_rules import Rule, rules
from sceneflow.llm.pieces import once_per_process
from sceneflow.session import ship_package

# Phrases that always give their label, wherever their words stand in a row.
PHRASES = {b"mit license": "mit", b"apache license": "apache", b"general public license": "gpl"}

# Every phrase and every rule contains one of these, so most texts need no rule at all.
SIGNS = (
    b"licen", b"gpl", b" psl ", b"cc0", b" cc by ", b"creative commons", b"permission", b"redistribut", b"domain",
    b"warranty", b"rights", b"released under", b"distributed under", b"available under", b"published under",
    b"provided under", b"covered under", b"wtfpl", b"artistic control", b" a beer", b"advertising materials", b"good not evil",
    b"without fee",
)

# Upper-case ASCII letters become lower-case, other ASCII except digits a space.
_WORDS = bytes(
    b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)
)

SCHEMA = (
    "id {id}, n_words bigint, phrases array<struct<label:string,word:bigint>>, "
    "detections array<struct<label:string,first_word:bigint,last_word:bigint,certainty:double>>"
)


def detect(line: bytes, ruleset: list[Rule]) -> list[tuple[str, int, int, float]]:
    """(label, start, end, certainty) in a line of words, after suppression, in text order."""
    present: dict[bytes, bool] = {}
    found = []
    for order, rule in enumerate(ruleset):
        if any(present[k] if k in present else present.setdefault(k, k in line) for k in rule.keywords):
            found += [(-rule.priority, m.start() - m.end(), order, m, rule) for m in rule.pattern.finditer(line)]
    found.sort(key=lambda x: x[:3])
    kept: list[tuple[str, int, int, float]] = []
    for *_, m, rule in found:
        if not any(a <= m.start() and m.end() <= b for _, a, b, _ in kept):
            kept.append((rule.label, m.start(), m.end(), rule.certainty))
    return sorted(kept, key=lambda x: x[1:3])


def scan_text(text: bytes | None, ruleset: list[Rule]) -> tuple[int, list, list]:
    """(number of words, phrase places, detections with word positions)."""
    words = (text or b"").translate(_WORDS).split()
    line = b" " + b" ".join(words) + b" "
    if not any(sign in line for sign in SIGNS):
        return len(words), [], []
    places = []
    for phrase, label in PHRASES.items():
        at = line.find(b" " + phrase + b" ")
        while at >= 0:
            places.append((at + 1, label))
            at = line.find(b" " + phrase + b" ", at + 1)
    kept = detect(line, ruleset)
    # Word numbers of all character positions needed, in one pass over the line.
    number, seen, at = {}, 0, 0
    for p in sorted({p for p, _ in places} | {x for _, a, b, _ in kept for x in (a, b)}):
        seen += line.count(b" ", at, p)
        at = p
        number[p] = seen - 1
    phrases = [{"label": label, "word": number[p]} for p, label in sorted(places)]
    detections = [
        {"label": label, "first_word": number[a], "last_word": number[b], "certainty": certainty}
        for label, a, b, certainty in kept
    ]
    return len(words), phrases, detections


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, phrases, detections) for every whole text.

    Words are runs of digits, ASCII letters without regard to case, and
    characters outside ASCII, numbered from 0. Null counts as the empty text.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ruleset = once_per_process("license-rules", rules)
        for batch in batches:
            rows = [scan_text(t, ruleset) for t in batch.column(1).to_pylist()]
            place = pa.struct([("label", pa.string()), ("word", pa.int64())])
            detection = pa.struct(
                [("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("certainty", pa.float64())]
            )
            columns = [
                batch.column(0),
                pa.array([r[0] for r in rows], pa.int64()),
                pa.array([r[1] for r in rows], pa.list_(place)),
                pa.array([r[2] for r in rows], pa.list_(detection)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "phrases", "detections"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(run, SCHEMA.format(id=kind)).withColumnRenamed("id", id_col)
