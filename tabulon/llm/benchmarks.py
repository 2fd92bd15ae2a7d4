"""Benchmark decontamination by pigeonhole pieces and bit-parallel edit distance.

An item may appear in a document with up to ``k`` edits.  Cut into ``k + 1``
pieces, at least one piece then appears unchanged, so exact piece hits find
every candidate place, and Myers' bit-parallel distance checks it.  Short items must
appear unchanged, as whole words.
"""

from __future__ import annotations

import functools
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.blocks import row_blocks

#: Items held by a task at a time; more are handled in further scans.
ITEM_BLOCK = 20_000
_GAPS = re.compile(r"[\W_]+")
#: Letters of scripts that put no space between words: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")

MATCHES = "doc_id bigint, item_id bigint, distance int, item_chars int"


def normalize(text: str | None) -> str:
    """Lower-case letters and digits, everything between them as one space."""
    return _GAPS.sub(" ", text.lower()).strip() if text else ""


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` pieces of nearly equal length with their offsets."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def least_distance(item: str, text: str) -> int:
    """Least edit distance between ``item`` and any part of ``text``."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, score = full, 0, len(item)
    best = score
    for c in text:
        match = masks.get(c, 0)
        diagonal = (((match & plus) + plus) ^ plus) | match | minus
        up = minus | ~(diagonal | plus) & full
        down = plus & diagonal
        if up & last:
            score += 1
        elif down & last:
            score -= 1
        up, down = up << 1 & full, down << 1 & full
        plus = down | ~(diagonal | up) & full
        minus = up & diagonal
        best = min(best, score)
    return best


def allowed_errors(item: str, rate: float, min_chars: int) -> int:
    return int(len(item) * rate) if len(item) >= min_chars else 0


def _whole_words(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` begins and ends where words may."""
    return all(at in (0, len(text)) or " " in (pair := text[at - 1 : at + 1]) or bool(_UNSPACED.search(pair)) for at in (start, end))


def _automaton(items: dict[int, str], rate: float, min_chars: int):
    found: dict[str, list[tuple[int, int]]] = {}
    for item_id, item in items.items():
        for offset, piece in pieces(item, allowed_errors(item, rate, min_chars)):
            found.setdefault(piece, []).append((item_id, offset))
    automaton = ahocorasick.Automaton()
    for piece, places in found.items():
        automaton.add_word(piece, (len(piece), places))
    automaton.make_automaton()
    return automaton


def _matches(text: str, automaton, items: dict[int, str], rate: float, min_chars: int) -> list[tuple[int, int]]:
    """``(item, distance)`` for every item within its error budget somewhere in ``text``."""
    areas: dict[int, list[list[int]]] = {}
    short: set[int] = set()
    for end, (length, places) in automaton.iter(text):
        for item_id, offset in places:
            size = len(items[item_id])
            if size < min_chars:
                if item_id not in short and _whole_words(text, end + 1 - size, end + 1):
                    short.add(item_id)
                continue
            errors = allowed_errors(items[item_id], rate, min_chars)
            start = end + 1 - length - offset - errors
            area = areas.setdefault(item_id, [])
            if area and start <= area[-1][1] and start >= area[-1][0]:
                area[-1][1] = max(area[-1][1], start + size + 2 * errors)
            else:
                area.append([start, start + size + 2 * errors])
    found = [(item_id, 0) for item_id in short]
    for item_id, area in areas.items():
        item = items[item_id]
        errors = allowed_errors(item, rate, min_chars)
        least = errors + 1
        for a, b in area:
            part = text[max(0, a) : b]
            least = min(least, 0 if item in part else least_distance(item, part))
            if not least:
                break
        if least <= errors:
            found.append((item_id, least))
    return found


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.05,
    min_chars: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Every (document, item) pair where the document holds the whole item with few edits.

    Texts are compared as lower-case letters and digits with single spaces
    between words.  An item of ``n`` such characters may differ by
    ``error_rate * n`` of them.  Returns ``doc_id``, ``item_id``, ``distance``
    (the least) and ``item_chars``.  Items under ``min_chars`` characters must
    appear unchanged and as whole words.  Items without a letter or digit, null
    texts and null item ids take no part; of several items with one id the
    longest counts, and repeated documents each get their rows.
    """
    rows = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    items = (
        benchmark.select(F.col(item_id_col).cast("bigint").alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
        .where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
        .groupBy("item_id")
        .agg(F.max_by("text", F.struct(F.length("text"), "text")).alias("text"))
    )

    def scan(wanted: dict[int, str]):
        def match(batches):
            automaton = _automaton(wanted, error_rate, min_chars)
            for batch in batches:
                found = []
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    found += [(doc_id, item_id, least, len(wanted[item_id])) for item_id, least in _matches(normalize(text), automaton, wanted, error_rate, min_chars)] if text else []
                columns = list(zip(*found, strict=True)) or [[]] * 4
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)], names=["doc_id", "item_id", "distance", "item_chars"])

        return rows.mapInArrow(match, MATCHES)

    found = []
    for block in row_blocks(items, "item_id", ITEM_BLOCK):
        wanted = {r["item_id"]: text for r in block if (text := normalize(r["text"]))}
        if wanted:
            found.append(scan(wanted))
    return functools.reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], MATCHES)
