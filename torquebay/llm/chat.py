"""Chat formatting at the level of tokens.

A conversation becomes one sequence of token ids.  The segments of a turn (its
role and its text) are encoded separately and joined by reserved ids above the
vocabulary, which no text can produce.  The loss mask marks the texts of
assistant turns; it is the prefix sum of the segments' starts and ends.

The formatted text shows the reserved ids as control strings.  Control strings
that occur in a role or text are escaped with a backslash and restored when
reading back.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torquebay.llm.bpe import ByteBpe, bpe_of

CONTROLS = ("<|turn|>", "<|text|>", "<|end|>")
TURN, TEXT, END = range(3)
LEARNED_ROLE = "assistant"
TURNS = "array<struct<role:string,text:string>>"


def escape(text: str) -> str:
    """Break up every ``<|`` so that no control string is left; each run of backslashes in it grows by one."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: list[tuple[str, str]], bpe: ByteBpe) -> tuple[np.ndarray, np.ndarray, str]:
    """Token ids, loss mask and formatted text of one conversation."""
    segments, learned, shown = [], [], []
    for role, text in turns:
        role_text, own_text = escape(role), escape(text)
        parts = ([bpe.size + TURN], bpe.encode(role_text, special=False), [bpe.size + TEXT],
                 bpe.encode(own_text, special=False), [bpe.size + END])
        segments += parts
        learned += [0, 0, 0, int(role == LEARNED_ROLE), 0]
        shown += [CONTROLS[TURN], role_text, CONTROLS[TEXT], own_text, CONTROLS[END]]
    ids = np.concatenate([np.zeros(0, np.int32), *segments]).astype(np.int32)
    ends = np.cumsum([len(s) for s in segments], dtype=np.int64)
    steps = np.zeros(len(ids) + 1, np.int8)
    np.add.at(steps, np.concatenate([[0], ends[:-1]]).astype(int)[:len(learned)], learned)
    np.subtract.at(steps, ends, learned)
    return ids, np.cumsum(steps[:-1], dtype=np.int8).astype(bool), "".join(shown)


def read_turns(ids: np.ndarray, bpe: ByteBpe) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    marks = np.flatnonzero(ids >= bpe.size).reshape(-1, 3)
    part = lambda first, last: unescape(bpe.decode(ids[first + 1:last]))
    return [(part(turn, text), part(text, end)) for turn, text, end in marks]


def read_learned(ids: np.ndarray, mask: np.ndarray, bpe: ByteBpe) -> list[str]:
    """The texts under the loss mask, in order."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    return [unescape(bpe.decode(ids[first:last])) for first, last in edges.reshape(-1, 2)]


def format_conversations(turns: DataFrame, vocabulary: Broadcast, conv_id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id, token_ids, loss_mask, formatted``.

    Turns are taken in the order of ``turn``, nulls first; ties are ordered by
    role and text, and repeated rows are repeated turns.

    Defined results: null roles and texts are empty ones; rows without a
    conversation id form one conversation; a conversation without assistant
    turns has an empty loss mask.
    """

    @F.arrow_udf("struct<token_ids:array<int>,loss_mask:array<boolean>,formatted:string>")
    def assemble(conversations: pa.Array) -> pa.Array:
        bpe = bpe_of(vocabulary)
        made = [format_turns([(t["role"], t["text"]) for t in c.as_py()], bpe) for c in conversations]
        return pa.array([{"token_ids": ids, "loss_mask": mask, "formatted": shown} for ids, mask, shown in made],
                        pa.struct([("token_ids", pa.list_(pa.int32())), ("loss_mask", pa.list_(pa.bool_())),
                                   ("formatted", pa.string())]))

    empty = F.lit("")
    rows = turns.select(F.col(conv_id).alias("conv_id"),
                        F.struct(F.col(turn).alias("turn"), F.coalesce(role, empty).alias("role"),
                                 F.coalesce(text, empty).alias("text")).alias("row"))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return ordered.select("conv_id", assemble("rows").alias("made")).select("conv_id", "made.*")


def read_conversations(formatted: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Add the ``turns`` and the ``learned`` texts read back from token ids and loss mask."""

    @F.arrow_udf(f"struct<turns:{TURNS},learned:array<string>>")
    def read(token_ids: pa.Array, loss_mask: pa.Array) -> pa.Array:
        bpe, out = bpe_of(vocabulary), []
        for ids, mask in zip(token_ids, loss_mask, strict=True):
            ids = ids.values.to_numpy(zero_copy_only=False)
            mask = mask.values.to_numpy(zero_copy_only=False)
            out.append({"turns": [{"role": r, "text": t} for r, t in read_turns(ids, bpe)],
                        "learned": read_learned(ids, mask, bpe)})
        text = pa.string()
        return pa.array(out, pa.struct([("turns", pa.list_(pa.struct([("role", text), ("text", text)]))),
                                        ("learned", pa.list_(text))]))

    return formatted.withColumn("__read", read("token_ids", "loss_mask")).select("*", "__read.*").drop("__read")
