"""Byte-level BPE encoding and decoding by a table of last tokens.

For every prefix of a byte string exactly one vocabulary token can end its BPE
encoding. ``PrefixEncoder.table`` stores that token for each prefix, so

* the encoding is read backwards from the table,
* appending bytes continues the table (``extend``) and never revisits it,
* after an edit only the entries near it are recomputed (``edit``).

A token may follow another exactly if no merge of the BPE order would join bytes
across their border; this is decided from the merges that formed the two tokens.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces and token pairs remembered by one task; the memory is emptied when full.
MEMO_ENTRIES = 400_000
LONGEST_MEMO = 64
#: Bytes of a piece whose table is kept, as many pieces begin alike.
HEAD = 6
#: Last bytes by which the tokens that may end a prefix are looked up.
TAIL = 3
SLICE_CHARS = 1 << 20
_NEVER = 1 << 62


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """A rank file (base64 token, space, rank on each line) as token bytes to rank."""
    if "://" not in path:
        path = f"file://{path}"
    lines = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = lines.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(lines)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in text.splitlines() if line)}


class PrefixEncoder:
    """Encodes byte strings with the tokens of ``ranks`` (token bytes to rank)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.halves = {rank: self._last_merge(token, rank) for token, rank in ranks.items()}
        self.reachable = {t: r for t, r in ranks.items() if len(t) == 1 or self.halves[r]}
        self.longest = max(map(len, ranks), default=1)
        self.sizes = self._sizes_by_tail()
        self.apart: dict[tuple[int, int], bool] = {}
        self.heads: dict[bytes, list[int]] = {}

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge forms ``token``; none if merging its bytes leads elsewhere."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best, at = min((self.ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best >= rank:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def _sizes_by_tail(self) -> dict[bytes, tuple[int, ...]]:
        """For each ending of ``TAIL`` bytes, the sizes of the tokens that may end there, longest first."""
        sizes: dict[bytes, set[int]] = {b"": set()}
        for token in self.reachable:
            if len(token) >= TAIL:
                sizes.setdefault(token[-TAIL:], set()).add(len(token))
        return {tail: (*sorted(found, reverse=True), *range(TAIL - 1, 0, -1)) for tail, found in sizes.items()}

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins the end of ``left`` to the start of ``right``."""
        x, x_until = left, _NEVER
        while True:
            y, y_until = right, _NEVER
            while True:
                merged = self.ranks.get(self.token[x] + self.token[y], _NEVER)
                if merged < x_until and merged <= y_until and merged != _NEVER:
                    return False
                if not self.halves[y]:
                    break
                y_until, y = y, self.halves[y][0]
            if not self.halves[x]:
                return True
            x_until, x = x, self.halves[x][1]

    def extend(self, data: bytes, table: list[int], upto: int | None = None) -> list[int]:
        """Continue ``table``, right for the first bytes of ``data``, to ``upto`` (default: all)."""
        find, apart, sizes, short = self.reachable.get, self.apart, self.sizes.get, self.sizes[b""]
        for end in range(len(table) + 1, (len(data) if upto is None else upto) + 1):
            for size in sizes(data[end - TAIL : end], short) if end >= TAIL else short:
                if size > end or (token := find(data[end - size : end])) is None:
                    continue
                if size < end:
                    pair = (table[end - size - 1], token)
                    ok = apart.get(pair)
                    if ok is None:
                        if len(apart) >= MEMO_ENTRIES:
                            apart.clear()
                        ok = apart[pair] = self._stay_apart(*pair)
                    if not ok:
                        continue
                table.append(token)
                break
            else:
                raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")
        return table

    def table(self, data: bytes) -> list[int]:
        """For each prefix of ``data``, the last token of its encoding."""
        return self.extend(data, [])

    def edit(self, data: bytes, table: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``data[start:stop]`` by ``new``; entries before the edit, and those after it
        from where ``longest`` of them in a row equal the old ones, are taken over."""
        edited = data[:start] + new + data[stop:]
        out, same, shift = table[:start], 0, len(new) - (stop - start)
        for end in range(start + 1, len(edited) + 1):
            self.extend(edited, out, end)
            old = end - 1 - shift
            same = same + 1 if end > start + len(new) and out[-1] == table[old] else 0
            if same >= self.longest:
                return edited, out + table[old + 1 :]
        return edited, out

    def read(self, table: list[int]) -> list[int]:
        """The token ids that a table of last tokens stands for."""
        ids, end = [], len(table)
        while end:
            ids.append(table[end - 1])
            end -= len(self.token[table[end - 1]])
        return ids[::-1]

    def encode(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        head = piece[:HEAD]
        table = self.heads.get(head)
        if table is None:
            if len(self.heads) >= MEMO_ENTRIES:
                self.heads.clear()
            table = self.heads[head] = self.table(head)
        return self.read(self.extend(piece, table.copy()))


class _Pieces(dict):
    """Pieces of text to their token ids as 32-bit integers, filled as pieces are met."""

    def __init__(self, encoder: PrefixEncoder):
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encoder.encode(piece.encode()), np.int32).tobytes()
        if len(piece) <= LONGEST_MEMO:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[piece] = ids
        return ids


_CUT = regex.compile(r"(?<=\S) (?=\S)")


def _parts(text: str) -> Iterator[str]:
    """Long texts in slices; a single space between two words always begins a new piece."""
    at = 0
    while len(text) - at > SLICE_CHARS and (cut := _CUT.search(text, at + SLICE_CHARS)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:] if at else text


def encode_column(encoder: PrefixEncoder, text: Column, pattern: str = PATTERN) -> Column:
    """Token ids of a text column as array<int>; each match of ``pattern`` is encoded separately.

    A null text gives an empty array.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split, known = regex.compile(pattern).findall, _Pieces(encoder)
        for texts in batches:
            ids = [b"".join([b"".join(map(known.__getitem__, split(part))) for part in _parts(t.as_py() or "")]) for t in texts]
            ends = np.cumsum([0] + [len(x) // 4 for x in ids], dtype=np.int64)
            if ends[-1] < 1 << 31:
                yield pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            else:
                raise ValueError("too many tokens in one batch: lower spark.sql.execution.arrow.maxRecordsPerBatch")

    encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode, "array<int>")(text)


def decode_column(encoder: PrefixEncoder, ids: Column) -> Column:
    """The bytes that token ids stand for. Null ids give no bytes; an unknown id is an error."""
    size = max(encoder.token, default=-1) + 1
    tokens = [encoder.token.get(i) for i in range(size)]

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            out = []
            for row in column:
                known = [] if row.values is None else row.values.to_numpy().tolist()
                out.append(b"".join(map(tokens.__getitem__, known)))
            yield pa.array(out, pa.binary())

    decode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(decode, "binary")(ids)


def encode_documents(docs: DataFrame, encoder: PrefixEncoder, text_col: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each text in the column ``into`` (replaced if it exists)."""
    return docs.withColumn(into, encode_column(encoder, F.col(text_col)))
