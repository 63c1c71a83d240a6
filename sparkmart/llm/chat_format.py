"""Chat formatting with loss masks aligned by offsets.

A conversation is rendered as one text and encoded once.  The encoder tells the characters
each token stands for; binary search over the sorted spans of assistant turns marks the tokens
to learn from.  Control strings open and close turns and are tokens of their own, so no token
lies on both sides of a turn's edge.

Template: an assistant turn is ``text</s>``; any other turn is ``<s>role[INST]text[/INST]``.
A control string inside a role or text gets a backslash behind its first character, and one
that already has backslashes there gets one more, so the original can always be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from sparkmart.llm.files import ship_file, shipped_path

LEARNED_ROLE = "assistant"
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")

_PLAIN = re.compile(r"([<\[]\\*)(?=/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(?=\\*(?:/?s>|/?INST\]))")
_TURN = re.compile(r"<s>(.*?)\[INST\](.*?)\[/INST\]|(.*?)</s>", re.DOTALL)

FORMATTED = (
    "conv_id long, n_turns long, formatted string, token_ids array<int>, "
    "token_starts array<int>, token_ends array<int>, loss_mask array<boolean>"
)


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one text, and the sorted spans of what is learned from it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        text = escape(text)
        if role == LEARNED_ROLE:
            if text:
                spans.append((at, at + len(text)))
            part = f"{text}</s>"
        else:
            part = f"<s>{escape(role)}[INST]{text}[/INST]"
        parts.append(part)
        at += len(part)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts read back from a rendered conversation."""
    return [
        (LEARNED_ROLE, unescape(m[3])) if m[3] is not None else (unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)
    ]


def mask_tokens(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens share a character with one of the sorted, disjoint spans."""
    if not spans:
        return np.zeros(len(starts), dtype=bool)
    opens, closes = np.array(spans, dtype=np.int64).T
    following = np.searchsorted(closes, starts, side="right")  # first span that ends behind the token's start
    return (following < len(spans)) & (opens[np.minimum(following, len(spans) - 1)] < ends)


def learned_texts(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> list[str]:
    """The texts under a loss mask, one for each unbroken run of characters."""
    texts, begin, upto = [], -1, -1
    for start, end in zip(starts[mask].tolist(), ends[mask].tolist()):
        if start > upto:
            if upto >= 0:
                texts.append(unescape(formatted[begin:upto]))
            begin, upto = start, end
        upto = max(upto, end)
    return [*texts, unescape(formatted[begin:upto])] if upto >= 0 else texts


@lru_cache(maxsize=2)
def _encoder(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # the vocabulary's own special strings are plain text here
    tokenizer.add_tokens([AddedToken(c, normalized=False) for c in CONTROLS])
    return tokenizer


def format_conversations(turns: DataFrame, vocabulary: str) -> DataFrame:
    """One row per conversation: the rendered text, its token ids and offsets, and the loss mask.

    ``turns`` has a row per turn (conv_id, turn, role, text); other columns are ignored.  Turns
    follow their number, with ties by role and text; repeated rows are repeated turns.  Null
    roles and texts count as empty, null turn numbers come first, and rows without a conv_id
    make up one conversation.  A conversation is the unit of training text, so its turns are
    brought together whole.
    """
    file = ship_file(turns.sparkSession, vocabulary)
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    gathered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shipped_path(file))
        schema = pa.schema(
            [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("formatted", pa.string())]
            + [(name, pa.list_(pa.int32())) for name in ("token_ids", "token_starts", "token_ends")]
            + [("loss_mask", pa.list_(pa.bool_()))]
        )
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200).to_pylist()
                rendered = [render([(t["role"], t["text"]) for t in row["turns"]]) for row in rows]
                out = []
                for row, (whole, spans), code in zip(rows, rendered, encoder.encode_batch([r[0] for r in rendered], add_special_tokens=False)):
                    starts, ends = np.array(code.offsets, dtype=np.int32).reshape(-1, 2).T
                    out.append((row["conv_id"], len(row["turns"]), whole, code.ids, starts, ends, mask_tokens(starts, ends, spans)))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return gathered.mapInArrow(run, FORMATTED)


def formatted_digests(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Per conversation, digests of what can be read back from its formatted text and mask."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: [] for name in ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_tokens")}
            for number in range(batch.num_rows):
                row = {name: batch.column(name)[number] for name in batch.schema.names}
                formatted = row["formatted"].as_py()
                read = parse(formatted)
                starts, ends, mask = (row[c].values.to_numpy(zero_copy_only=False) for c in ("token_starts", "token_ends", "loss_mask"))
                learned = "".join(learned_texts(formatted, starts, ends, mask))
                values = (
                    row["conv_id"].as_py(),
                    len(read),
                    hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in read).encode()).hexdigest(),
                    len(learned),
                    hashlib.sha256(learned.encode()).hexdigest(),
                    len(formatted),
                    len(starts),
                )
                for name, value in zip(out, values):
                    out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([(n, pa.string() if "sha" in n else pa.int64()) for n in out]))

    return format_conversations(turns, vocabulary).mapInArrow(
        run,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long",
    )
