"""Formatting conversations as training texts of limited length, with a mask for the loss.

Running totals of turn tokens cut a conversation into windows at whole turns. Each
window after the first repeats the system turn and the last turns before it as
context. Only assistant turns that a window shows for the first time count for the
loss, so every answer is learned once. A text can always be read back exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.llm.running_totals import with_running_totals
from attrition.llm.tokens import encoder
from attrition.sources.work import stage

WINDOW_TOKENS = 1024
HISTORY_TOKENS = 256
#: Tokens that a turn's marks take, at most.
MARK_TOKENS = 16

#: A turn is ``<s>role[INST]text[/INST]</s>``. A mark inside a role or text gets one backslash more than it has.
_MARK = r"(?:s>|INST\])"
_TURN = r"(?s)<s>(.*?)\[INST\](.*?)\[/INST\]</s>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]/?)(\\*{_MARK})", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]/?)\\(\\*{_MARK})", "$1$2")


def count_tokens(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``turns`` with ``tokens``, the length of each text with its marks."""
    names = turns.columns

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.diff(bounds) for _, _, bounds in encoder(vocabulary).encode(batch.column(names.index("text")))]
            tokens = np.concatenate(sizes or [np.empty(0, np.int64)]) + MARK_TOKENS
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tokens.astype(np.int64))], names=[*names, "tokens"])

    return turns.mapInArrow(counted, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in turns.schema) + ", tokens long")


def chat_windows(conversations: DataFrame, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """Windows of every conversation: ``conv_id``, ``window``, ``text``, ``loss_spans``, ``n_repeated``.

    Uses ``conv_id``, ``turn``, ``role`` and ``text``. Turns with the same number
    follow each other by role and text; a null text or role counts as empty. New turns
    of a window have ``budget`` tokens at most, unless a single turn is longer: it then
    has a window of its own, uncut. ``loss_spans`` are the code points (start, end) of
    the new assistant texts, ``n_repeated`` the number of turns that earlier windows
    have shown. Windows are numbered in order, not without gaps.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    counted = with_running_totals(count_tokens(turns, vocabulary), ["conv_id"], ["turn", "role", "text"], "tokens", "before", "index")
    # Turns that lie within one stretch of the budget share a window; one that crosses its end stands alone.
    stretch = F.floor(F.col("before") / budget)
    crosses = (F.floor((F.col("before") + F.col("tokens") - 1) / budget) > stretch).cast("long")
    turns = stage(counted.select(
        "conv_id", "index", "role", "text", "tokens", "before", (stretch * 2 + crosses).alias("window")), name="turns")

    in_order = Window.partitionBy("conv_id").orderBy("window")
    windows = turns.groupBy("conv_id", "window").agg(F.max(F.col("before") + F.col("tokens")).alias("end")).withColumn(
        "next", F.lead("window").over(in_order)).withColumn("starts", F.row_number().over(in_order) == 1)
    turn = F.struct("index", F.lit(True).alias("new"), "role", "text")
    again = F.struct("index", F.lit(False).alias("new"), "role", "text")
    repeated = turns.join(windows.where("next is not null"), ["conv_id", "window"]).where(
        F.col("end") - F.col("before") <= history).where("not (index = 0 and role = 'system')")
    system = turns.where("index = 0 and role = 'system'").drop("window").join(windows.where("not starts").select("conv_id", "window"), "conv_id")
    shown = turns.select("conv_id", "window", turn.alias("turn")).unionByName(
        repeated.select("conv_id", F.col("next").alias("window"), again.alias("turn"))).unionByName(
        system.select("conv_id", "window", again.alias("turn")))
    return shown.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", "window", F.array_join(F.transform("turns", lambda t: F.concat(_head(t), escaped(t["text"]), F.lit("[/INST]</s>"))), "").alias("text"),
        _loss_spans("turns").alias("loss_spans"), F.size(F.filter("turns", lambda t: ~t["new"])).alias("n_repeated"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<s>"), escaped(turn["role"]), F.lit("[INST]"))


def _loss_spans(turns: str) -> Column:
    nothing = F.array().cast("array<struct<start: int, end: int>>")

    def add(so_far: Column, turn: Column) -> Column:
        start = so_far["at"] + F.char_length(_head(turn))
        end = start + F.char_length(escaped(turn["text"]))
        spans = F.when(turn["new"] & (turn["role"] == "assistant"), F.concat(so_far["spans"], F.array(F.struct(start.alias("start"), end.alias("end")))))
        return F.struct((end + len("[/INST]</s>")).alias("at"), spans.otherwise(so_far["spans"]).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add, lambda done: done["spans"])


def read_back(windows: DataFrame) -> DataFrame:
    """The new turns of each window and its loss texts: ``conv_id``, ``window``, ``roles``, ``texts``, ``losses``, ``chars``."""
    new = [F.slice(F.transform(F.regexp_extract_all("text", F.lit(_TURN), F.lit(k)), unescaped), F.col("n_repeated") + 1, F.size(
        F.regexp_extract_all("text", F.lit(_TURN), F.lit(k)))) for k in (1, 2)]
    losses = F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    return windows.select("conv_id", "window", new[0].alias("roles"), new[1].alias("texts"), losses.alias("losses"), F.char_length("text").cast("long").alias("chars"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, from its windows alone: number of turns and characters, and checksums of all turns and of all text under the loss."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    ordered = read_back(windows).repartition("conv_id").sortWithinPartitions("conv_id", "window")

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            for conv, _, roles, texts, losses, chars in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or conv != current[0]:
                    if current is not None:
                        done.append(_finished(current))
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in zip(roles, texts, strict=True):
                    current[2].update(f"{role}\n{text}\n".encode())
                current[1] += len(roles)
                for text in losses:
                    current[3] += len(text)
                    current[4].update(text.encode())
                current[5] += chars
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in done], schema=schema)
                done = []
        if current is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(names, _finished(current), strict=True))], schema=schema)

    schema = pa.schema([(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names])
    return ordered.mapInArrow(digested, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _finished(row: list) -> list:
    return [x.hexdigest() if hasattr(x, "hexdigest") else x for x in row]


def formatted_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Format the whole table ``conversations`` and describe what reads back from the result."""
    return conversation_digests(stage(chat_windows(spark.read.parquet(f"{source}/conversations.parquet")), name="windows"))
