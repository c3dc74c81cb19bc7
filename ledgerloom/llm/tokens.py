"""Byte-level BPE encoding and decoding with recursive SQL queries.

Texts are cut into pieces by the tokenizer's split pattern. Inside each
partition DuckDB encodes the distinct pieces: the rows of a recursive query are
pieces as rows of tokens, which join the merge table at every position; the
pair of the smallest rank is contracted until no pair can be merged. Decoding
joins token positions with the vocabulary and concatenates them in order.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.columns import OtherColumns
from ledgerloom.llm.textbytes import chunks

# Letters, numbers, other signs and white space (all by Unicode), words with the space before them.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPLIT = regex.compile(SPLIT_PATTERN)

# A token is one character in the queries, so that a piece is a string of tokens.
_FIRST = 0x10000
# Pieces that a process remembers and that a query encodes at once, bytes of text cut at once, and ids that a query decodes at once.
_KNOWN_PIECES = 300_000
_PIECES_AT_ONCE = 10_000
_ENCODED_AT_ONCE = 4 << 20
_DECODED_AT_ONCE = 100_000

_CONTRACT = """
WITH RECURSIVE merging(piece, step, tokens) AS (
    SELECT piece, 0, tokens FROM pieces
    UNION ALL
    -- The merged token stands before its pair, so the smallest string has the smallest rank.
    SELECT piece, step + 1, replace(tokens, best[2:3], best[1])
    FROM (SELECT piece, any_value(step) AS step, any_value(tokens) AS tokens, min(merge) AS best
          FROM (SELECT piece, step, tokens, unnest(place) || unnest(place[2:]) AS pair
                FROM (SELECT *, string_split(tokens, '') AS place FROM merging))
          JOIN merges USING (pair)
          GROUP BY piece))
SELECT arg_max(tokens, step) AS tokens FROM merging GROUP BY piece ORDER BY piece
"""

_DECODE = """
SELECT text, string_agg(bytes, '') AS bytes
FROM (SELECT text, bytes
      FROM (SELECT text, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM encoded)
      JOIN vocabulary USING (token)
      ORDER BY text, place)
GROUP BY text ORDER BY text
"""


def read_ranks(path: str) -> list[tuple[bytes, int]]:
    """Tokens and ranks of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return [(base64.b64decode(token), int(rank)) for token, rank in map(bytes.split, lines)]


class Codec:
    """A vocabulary as DuckDB tables, in the memory of one Python process."""

    def __init__(self, ranks: list[tuple[bytes, int]]):
        rank = dict(ranks)
        self._byte = {b: chr(rank[bytes([b])] + _FIRST) for b in range(256)}
        self._whole = {token.decode("latin-1"): chr(r + _FIRST) for token, r in ranks}
        merges = np.fromiter((n + _FIRST for token, r in ranks for k in range(1, len(token))
                              if (a := token[:k]) in rank and (b := token[k:]) in rank for n in (rank[a], rank[b], r)),
                             np.int32).reshape(-1, 3)
        # Without a temporary folder DuckDB keeps off the machine's disk.
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB", "temp_directory": ""})
        self._load("merges", "chr(a) || chr(b) AS pair, chr(merged) || chr(a) || chr(b) AS merge",
                   **dict(zip(("a", "b", "merged"), merges.T.copy(), strict=True)))
        self._ranks, self._can_decode = ranks, False
        self._known: dict[str, str] = {}

    def _load(self, name: str, values: str = "*", **columns) -> None:
        self._db.register("given", pa.table(columns))
        self._db.execute(f"CREATE TABLE {name} AS SELECT {values} FROM given")
        self._db.unregister("given")

    def _query(self, name: str, table: pa.Table, query: str) -> pa.Table:
        self._db.register(name, table)
        try:
            return self._db.sql(query).to_arrow_table()
        finally:
            self._db.unregister(name)

    def _learn(self, pieces: set[str]) -> None:
        """Encode the pieces that are not known yet, each as a string of token characters."""
        if len(self._known) > _KNOWN_PIECES:
            self._known = {}
        new = [p for p in pieces if p not in self._known]
        for k in range(0, len(new), _PIECES_AT_ONCE):
            self._known.update(self._encoded(new[k:k + _PIECES_AT_ONCE]))

    def _encoded(self, new: list[str]) -> Iterator[tuple[str, str]]:
        """Each piece with its string of token characters."""
        raw = [p.encode().decode("latin-1") for p in new]
        found = [self._whole.get(r) for r in raw]
        rest = [k for k, f in enumerate(found) if f is None]
        if rest:
            table = pa.table({"piece": pa.array(range(len(rest)), pa.int32()),
                              "tokens": [raw[k].translate(self._byte) for k in rest]})
            for k, tokens in zip(rest, self._query("pieces", table, _CONTRACT)["tokens"].to_pylist(), strict=True):
                found[k] = tokens
        return zip(new, found, strict=True)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Token ids of each text."""
        pieces = [_SPLIT.findall(text or "") for text in texts.to_pylist()]
        self._learn(set().union(*pieces))
        tokens = ["".join(map(self._known.__getitem__, text)) for text in pieces]
        ids = np.frombuffer("".join(tokens).encode("utf-32-le"), dtype=np.int32) - _FIRST
        ends = np.cumsum([0, *map(len, tokens)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))

    def decode(self, tokens: pa.ListArray) -> list[bytes]:
        """The bytes of each list of token ids."""
        if not self._can_decode:
            # Bytes as characters from 256 on, since a text value may not hold all of the first ones.
            self._load("vocabulary", token=pa.array([r for _, r in self._ranks], pa.int32()),
                       bytes=["".join(chr(b + 256) for b in token) for token, _ in self._ranks])
            self._can_decode = True
        return [text for part in _slices(tokens, _DECODED_AT_ONCE) for text in self._decode(part)]

    def _decode(self, tokens: pa.ListArray) -> list[bytes]:
        table = pa.table({"text": pa.array(range(len(tokens)), pa.int32()), "tokens": tokens})
        out = [b""] * len(tokens)
        found = self._query("encoded", table, _DECODE)
        for text, characters in zip(found["text"].to_pylist(), found["bytes"].to_pylist(), strict=True):
            out[text] = np.frombuffer(characters.encode("utf-16-le"), np.uint8)[::2].tobytes()
        return out


class Vocabulary:
    """A rank file for the tasks of a job. A process keeps the codec of the last one only.

    Jobs with the same ranks share the codec, which takes most of a process's memory.
    """

    _kept: dict[str, Codec] = {}

    def __init__(self, spark: SparkSession, path: str):
        ranks = read_ranks(path)
        self._digest = hashlib.sha256(repr(ranks).encode()).hexdigest()
        self._ranks = spark.sparkContext.broadcast(ranks)

    def codec(self) -> Codec:
        if self._digest not in self._kept:
            # The old one goes first, so that there are never two.
            self._kept.clear()
            self._kept[self._digest] = Codec(self._ranks.value)
        return self._kept[self._digest]


def _slices(tokens: pa.ListArray, most: int) -> Iterator[pa.ListArray]:
    """A list column cut so that each part holds about ``most`` values."""
    ends = np.cumsum(pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(tokens):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most, side="right")))
        yield tokens.slice(start, stop - start)
        start = stop


def _with_results(df: DataFrame, value: str, run, results: dict[str, T.DataType], *left_out: str, parts=iter) -> DataFrame:
    """``df`` with new columns that ``run`` makes from the column ``value``; they replace columns of their names.

    ``parts`` may cut the record batches into smaller ones, whose results are sent on one by one.
    """
    others = OtherColumns(df, *left_out, *results)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            yield pa.RecordBatch.from_arrays([batch["rest"], *run(batch["value"])], ["rest", *results])

    schema = T.StructType([others.field, *(T.StructField(name, kind) for name, kind in results.items())])
    return (df.select(others.value, F.col(f"`{value}`").alias("value")).mapInArrow(apply, schema)
            .select(*others.columns(), *(F.col(f"`{name}`") for name in results)))


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", tokens: str = "tokens",
                 decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each text instead of the text.

    Special tokens are not recognized: their strings are ordinary text. Null and
    empty texts have no tokens. Repeated rows stay. If ``decoded`` names a
    column, it gets the bytes that the ids decode to, for a check in one pass.
    """
    vocabulary = Vocabulary(docs.sparkSession, ranks_path)

    def run(texts: pa.StringArray) -> list[pa.Array]:
        ids = vocabulary.codec().encode(texts)
        return [ids] + ([pa.array(vocabulary.codec().decode(ids), pa.binary())] if decoded else [])

    results = {tokens: T.ArrayType(T.IntegerType())} | ({decoded: T.BinaryType()} if decoded else {})
    return _with_results(docs, text, run, results, text, parts=lambda batches: chunks(batches, "value", _ENCODED_AT_ONCE))


def decode_tokens(encoded: DataFrame, ranks_path: str, tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that each list of token ids stands for; null lists give empty bytes."""
    vocabulary = Vocabulary(encoded.sparkSession, ranks_path)
    return _with_results(encoded, tokens, lambda ids: [pa.array(vocabulary.codec().decode(ids), pa.binary())],
                         {decoded: T.BinaryType()})
