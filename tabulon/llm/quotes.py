"""Conversations rebuilt from quotations.

A message's lines carry their quote level as leading ``>`` signs.  Quoted
passages, down to single lines and sentences, are hashed in a normal form and
linked to the latest earlier message that wrote them, which gives reply links;
following these to their start gives conversations in reply order, with the
quotes taken out.
"""

from __future__ import annotations

import hashlib
import itertools
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.llm.store import stored

_SIGNS = re.compile(r"\s{0,3}((?:>[ \t]?)*)")
_ATTRIBUTION = re.compile(r"(wrote|écrit|schrieb|escribió)\s*:\s*$")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|(?<=[。！？])")


def _passages(lines: list[str]) -> set[str]:
    """The lines as a whole, and each paragraph, sentence and line, without regard to case and white space.

    Paragraphs and sentences outlast a new line width, lines a cut within a sentence.
    """
    lines = [" ".join(line.lower().split()) for line in lines]
    paragraphs = [" ".join(part) for filled, part in itertools.groupby(lines, key=bool) if filled]
    sentences = [sentence.strip() for paragraph in paragraphs for sentence in _SENTENCE_END.split(paragraph)]
    return {" ".join(paragraphs), *paragraphs, *sentences, *lines} - {""}


def _hash(passage: str) -> int:
    return int.from_bytes(hashlib.blake2b(passage.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def parse_quotes(text: str) -> tuple[str, set[str], set[str]]:
    """The author's own text, the passages it holds, and those quoted at the first level.

    A line that announces a quote ("... wrote:") belongs to none of them.
    """
    levels = []
    for line in text.splitlines():
        signs = _SIGNS.match(line)
        level = signs[1].count(">")
        levels.append((level, line[signs.end() :] if level else line))
    own, passages = [], (set(), set())
    runs = [(level, [line for _, line in lines]) for level, lines in itertools.groupby(levels, key=lambda x: x[0])]
    for (level, lines), following in itertools.zip_longest(runs, runs[1:]):
        if following and following[0] > level and _ATTRIBUTION.search(lines[-1]):
            lines.pop()
        if level < 2:
            passages[level].update(_passages(lines))
        if not level:
            own += lines
    return "\n".join(own).strip(), *passages


def link_replies(messages: DataFrame, scope_col: str = "conv_id", id_col: str = "turn", text_col: str = "text") -> DataFrame:
    """Each message with the message it answers and its text without quotes.

    Returns ``scope``, ``message_id``, ``reply_to`` (null where a conversation
    starts) and ``text``.  Ids order the messages of a scope (a mailbox,
    channel or thread).  A quote may hold any part of a message down to a line
    or sentence.  A message answers the latest earlier one that alone wrote a
    passage it quotes at the first level.  If several wrote each of them (a
    greeting, a short answer), the latest writer of the longest one counts.
    Rows with a null scope or id take no part, of repeated ids the greatest
    text counts, and a null text is empty.
    """
    rows = (
        messages.select(F.col(scope_col).alias("scope"), F.col(id_col).cast("bigint").alias("message_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
        .where("scope is not null and message_id is not null")
        .groupBy("scope", "message_id")
        .agg(F.max("text").alias("text"))
    )
    passage = pa.list_(pa.struct([("hash", pa.int64()), ("chars", pa.int32()), ("wrote", pa.bool_()), ("quoted", pa.bool_())]))

    def parse(batches):
        for batch in batches:
            parsed = [parse_quotes(t) for t in batch.column(2).to_pylist()]
            own = pa.array([text for text, _, _ in parsed], pa.string())
            found = pa.array([[{"hash": _hash(p), "chars": len(p), "wrote": p in wrote, "quoted": p in quoted} for p in wrote | quoted] for _, wrote, quoted in parsed], passage)
            yield pa.record_batch([*batch.columns[:2], own, found], names=[*batch.schema.names, "passages"])

    passages = T.StructType.fromDDL("passages array<struct<hash: bigint, chars: int, wrote: boolean, quoted: boolean>>")["passages"]
    parsed = stored(rows.mapInArrow(parse, T.StructType([*rows.schema.fields, passages])))
    before = Window.partitionBy("scope", "hash").orderBy("message_id").rowsBetween(Window.unboundedPreceding, -1)
    writer = F.when(F.col("wrote"), F.col("message_id"))
    alone = F.col("first") == F.col("original")
    answered = (
        parsed.select("scope", "message_id", F.inline("passages"))
        .select("scope", "message_id", "chars", "quoted", F.min(writer).over(before).alias("first"), F.max(writer).over(before).alias("original"))
        .where("quoted and original is not null")
        .groupBy("scope", "message_id")
        .agg(F.max(F.struct(alone.alias("alone"), F.when(alone, 0).otherwise(F.col("chars")).alias("chars"), "original"))["original"].alias("reply_to"))
    )
    return parsed.join(answered, ["scope", "message_id"], "left").select("scope", "message_id", "reply_to", "text")


def thread_messages(links: DataFrame) -> DataFrame:
    """Follow ``reply_to`` links to each conversation's first message.

    Adds ``root_id`` and ``depth`` (0 at the root); sorted by ``scope``,
    ``root_id``, ``depth`` and ``message_id``, conversations read in reply
    order.  Every pass doubles the distance looked back, for the messages whose
    start is not found yet.
    """
    links = stored(links)
    depth = F.when(F.col("reply_to").isNull(), 0).otherwise(1).alias("depth")
    steps = links.select("scope", "message_id", F.coalesce("reply_to", "message_id").alias("root_id"), depth, F.col("reply_to").isNull().alias("done"))
    finished, open_steps = steps.where("done"), steps.where("not done")
    while not open_steps.isEmpty():
        above = finished.unionByName(open_steps).toDF("scope", "root_id", "next", "more", "over")
        looked = stored(
            open_steps.join(above, ["scope", "root_id"]).select("scope", "message_id", F.col("next").alias("root_id"), (F.col("depth") + F.col("more")).alias("depth"), F.col("over").alias("done"))
        )
        finished, open_steps = finished.unionByName(looked.where("done")), looked.where("not done")
    return links.join(finished.drop("done"), ["scope", "message_id"])
