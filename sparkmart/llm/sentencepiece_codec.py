"""SentencePiece encoding and decoding of whole texts with a merge-type vocabulary.

The encoder starts from single characters and keeps an agenda of adjacent symbol pairs that
form a piece, ordered by piece score, then by position.  The best pair is merged until no
pair is left.  A pair can only merge where some piece holds both neighbouring characters, so
a text falls apart at white space and line ends into short parts that merge on their own;
each Python worker remembers the ids of parts it has seen, until it has had nothing to encode for
a while.  Workers live on between jobs, and other jobs need the memory.

The parts that an Arrow batch brings for the first time are checked against the sentencepiece
library in one call.  Should the two ever differ, the library's ids are taken.
"""

from __future__ import annotations

import heapq
import os
import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.files import ship_file, shipped_path
from sparkmart.llm.tables import read_table, schema_with

#: Parts remembered per Python worker before the memo starts afresh; it only saves time.
MEMO_PARTS = 700_000
#: Seconds without a text after which a worker forgets these parts.
MEMO_SECONDS = 2.0
#: Parts of up to so many characters keep their agenda as a plain list, longer ones as a heap.
SHORT_PART = 48
#: Characters encoded at a time, so that a batch of long texts stays small in memory.
BLOCK_CHARS = 500_000

SPACE = "▁"
_NEVER = float("inf")
_PART = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class _Parts(dict):
    """Part of a text -> its ids as little-endian unsigned 32-bit integers.

    ``fresh`` lists the parts added since the last check against the library.
    """

    def __init__(self, encode, prefix: str) -> None:
        super().__init__()
        self.fresh: list[str] = []
        self._encode, self._prefix = encode, prefix

    def __missing__(self, part: str) -> bytes:
        if len(self) >= MEMO_PARTS:
            self.clear()
        value = self[part] = self._encode(self._prefix + part)
        self.fresh.append(part)
        return value


class AgendaEncoder:
    """Merge encoder for the vocabulary of a loaded sentencepiece model.

    It covers models with the identity normaliser, a leading space and byte fallback, and
    refuses any other model rather than encode it wrongly.
    """

    def __init__(self, model: sentencepiece.SentencePieceProcessor) -> None:
        size = model.get_piece_size()
        self._model = model
        self._begin = np.uint32(model.bos_id()).tobytes()
        self._end = np.uint32(model.eos_id()).tobytes()
        self._ids = {
            model.id_to_piece(i): i
            for i in range(size)
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        }
        self._costs = {piece: -model.get_score(i) for piece, i in self._ids.items()}
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(model.is_byte(i) for i in self._bytes) or model.encode("ﬁ  a") != self.encode_one(f"{SPACE}ﬁ{SPACE * 2}a"):
            raise ValueError("only merge-type models with the identity normaliser and byte fallback are supported")
        inner = [p for p in self._ids if len(p) > 1]
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in inner):
            raise ValueError("a piece spans white space, so texts can't be encoded part by part")
        self._line_end = self._pack("\n")
        self._first = _Parts(self._pack, "")
        self._later = _Parts(self._pack, SPACE)
        self._rest = threading.Timer(0, self.forget)

    def forget(self) -> None:
        """Give up the memory of all parts seen so far."""
        self._first.clear()
        self._later.clear()

    @contextmanager
    def remembering(self) -> Iterator[None]:
        """Keep the parts seen inside, and for ``MEMO_SECONDS`` after, in case another task follows."""
        self._rest.cancel()
        if self._rest.is_alive():
            self._rest.join()
        try:
            yield
        finally:
            self._rest = threading.Timer(MEMO_SECONDS, self.forget)
            self._rest.daemon = True
            self._rest.start()

    def encode_one(self, part: str) -> list[int]:
        """Ids of one part whose spaces are already written as the space symbol."""
        symbols = self._merge_short(list(part)) if len(part) <= SHORT_PART else self._merge_long(list(part))
        ids: list[int] = []
        for symbol in symbols:
            known = self._ids.get(symbol)
            ids += [known] if known is not None else [self._bytes[b] for b in symbol.encode()]
        return ids

    def _merge_short(self, symbols: list[str]) -> list[str]:
        """Merge by an agenda with one cost per adjacent pair; the first lowest one goes next."""
        cost = self._costs.get
        agenda = [cost(a + b, _NEVER) for a, b in zip(symbols, symbols[1:])]
        while agenda and (best := min(agenda)) < _NEVER:
            at = agenda.index(best)
            symbols[at] += symbols.pop(at + 1)
            del agenda[at]
            if at:
                agenda[at - 1] = cost(symbols[at - 1] + symbols[at], _NEVER)
            if at < len(agenda):
                agenda[at] = cost(symbols[at] + symbols[at + 1], _NEVER)
        return symbols

    def _merge_long(self, symbols: list[str | None]) -> list[str]:
        """The same merges with the agenda in a heap and neighbours linked by position."""
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        agenda: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols):
                pair = symbols[left] + symbols[right]
                if pair in self._costs:
                    heapq.heappush(agenda, (self._costs[pair], left, right, pair))

        for left in range(len(symbols) - 1):
            offer(left, left + 1)
        while agenda:
            _, left, right, pair = heapq.heappop(agenda)
            if symbols[left] is None or symbols[right] is None or symbols[left] + symbols[right] != pair:
                continue  # one of the two has merged with another neighbour since
            symbols[left], symbols[right] = pair, None
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [s for s in symbols if s is not None]

    def _pack(self, part: str) -> bytes:
        return np.array(self.encode_one(part), dtype="<u4").tobytes() if part else b""

    def _line(self, line: str, first: bool) -> bytes:
        """``first``: the line opens the text and so has a space symbol before it."""
        if "  " in line or line.endswith(" ") or (first and line.startswith(" ")) or SPACE in line:
            parts = _PART.findall((SPACE if first else "") + line.replace(" ", SPACE))
            return b"".join(map(self._first.__getitem__, parts))
        words = line.split(" ")
        if first:
            return b"".join(map(self._later.__getitem__, words))
        return self._first[words[0]] + b"".join(map(self._later.__getitem__, words[1:]))

    def encode(self, text: str) -> bytes:
        """Begin id, the text's ids and end id, as little-endian unsigned 32-bit integers."""
        if not text:
            return self._begin + self._end
        first, *rest = text.split("\n")
        lines = [self._line(first, True) if first else self._first[SPACE]]
        lines += [self._line(line, False) for line in rest]
        return self._begin + self._line_end.join(lines) + self._end

    def encode_checked(self, texts: list[str]) -> list[bytes]:
        """``encode`` for each text, after its new parts were compared with the library's ids."""
        ids = [self.encode(text) for text in texts]
        corrected = False
        # The library puts a space symbol before a text; a line end keeps it apart from the part.
        for parts, lead, skip in ((self._later, "", 0), (self._first, "\n", 2)):
            fresh, parts.fresh = parts.fresh, []
            for part, theirs in zip(fresh, self._model.encode([lead + p for p in fresh], num_threads=1)):
                packed = np.array(theirs[skip:], dtype="<u4").tobytes()
                if parts.get(part, packed) != packed:
                    parts[part] = packed
                    corrected = True
        return [self.encode(text) for text in texts] if corrected else ids


@lru_cache(maxsize=2)
def _codec(path: str) -> tuple[sentencepiece.SentencePieceProcessor, AgendaEncoder]:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return model, AgendaEncoder(model)


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts of a column in lists of about ``BLOCK_CHARS``; a null text is empty."""
    block, chars = [], 0
    for text in (t or "" for at in range(0, len(texts), 100) for t in texts.slice(at, 100).to_pylist()):
        if block and chars + len(text) > BLOCK_CHARS:
            yield block
            block, chars = [], 0
        block.append(text)
        chars += len(text)
    if block:
        yield block


def encode_texts(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``docs`` with the encoded and the decoded text in two new columns.

    ``piece_ids`` holds begin id, ids and end id as a binary of little-endian unsigned 32-bit
    integers, ``piece_text`` the text decoded from them by the library.  A null text counts as
    empty.  Rows are handled one by one: repeated rows, null columns and any further columns are
    kept as they are.  Columns that already have one of the two names are replaced.
    """
    model_file = ship_file(docs.sparkSession, model_path)
    added = ("piece_ids", "piece_text")
    kept = docs.drop(*added)
    names = kept.columns
    at = names.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, agenda = _codec(shipped_path(model_file))
        with agenda.remembering():
            for batch in batches:
                start = 0
                for block in _blocks(batch.column(at)):
                    ids = agenda.encode_checked(block)
                    decoded = model.decode([np.frombuffer(i, dtype="<u4").tolist() for i in ids], num_threads=1)
                    rows = batch.slice(start, len(block))
                    start += len(block)
                    yield pa.RecordBatch.from_arrays(
                        [*rows.columns, pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                        names=[*names, *added],
                    )

    return kept.mapInArrow(run, schema_with(kept, "piece_ids binary, piece_text string"))


def encoded_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document: number of ids, digest of the ids and digest of the decoded text."""
    encoded = encode_texts(docs.select("doc_id", "text"), model_path)
    return encoded.select(
        "doc_id",
        F.expr("cast(octet_length(piece_ids) / 4 as long)").alias("n_tokens"),
        F.sha2("piece_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("piece_text", "UTF-8"), 256).alias("decoded_sha256"),
    )


def run_encoded_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document with the vocabulary in ``TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoded_digests(read_table(spark, sf_dir, "documents"), model)
