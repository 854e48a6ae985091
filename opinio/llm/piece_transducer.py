"""SentencePiece encoding and decoding by a weighted finite-state transducer.

The model file is compiled into three machines:

* the *normaliser* puts a space before the text and writes spaces as ``▁``;
* the *pieces* map character sequences to ids.  The weight between two pieces
  is zero if the model's merges leave them side by side, else infinite;
* *byte fallback* spells characters that are no piece in UTF-8 bytes.

Their composition with an input is a lattice over its characters, and the
shortest path in the tropical semiring (least sum of weights) is the encoding.
As merges are deterministic, each prefix has exactly one path of finite
weight.  The search follows the longest pieces first, along a prefix tree.

No piece holds a space after another character.  The lattice therefore falls
apart before each run of spaces, and equal parts of different texts are solved once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.llm.words import Words, byte_class, split_words, text_blocks, text_column

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Solved parts that each task remembers.
REMEMBERED = 200_000

_NO_MERGE = 1 << 60


def model_path(path: str | None = None) -> str:
    """``path``, or the model in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceTransducer:
    """The compiled machines. Characters without a piece have negative ids within the lattice."""

    def __init__(self, pieces: list[str], ranks: list[float], byte_ids: list[int]):
        self.ids = {p: i for i, p in enumerate(pieces) if p}
        self.pieces, self.byte_ids = pieces, byte_ids
        self.ranks = [-r for r in ranks]
        self._tree: dict = {}
        self._merges: dict[int, list] = {}
        self._side_by_side: dict[tuple[int | None, int], bool] = {}
        self._solved: dict[int, np.ndarray] = {}

    @classmethod
    def compile(cls, path: str) -> PieceTransducer:
        """From a model file of merges (BPE) with byte fallback, whose normaliser leaves characters as they are."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        probe = "a  ① ﬁ"
        size = model.vocab_size()
        byte_ids = [i for i in range(size) if model.is_byte(i)]
        pieces = ["" if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
                  else model.id_to_piece(i) for i in range(size)]
        inner = any(SPACE in p.lstrip(SPACE) for p in pieces)
        if model.normalize(probe) != (SPACE + probe).replace(" ", SPACE) or len(byte_ids) != 256 or inner:
            raise ValueError(f"{path} needs a normaliser or pieces that aren't supported")
        return cls(pieces, [model.get_score(i) for i in range(size)], byte_ids)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_tree": {}, "_merges": {}, "_side_by_side": {}, "_solved": {}}

    def _text(self, symbol: int) -> str:
        return self.pieces[symbol] if symbol >= 0 else chr(-symbol)

    def _merge_steps(self, symbol: int) -> list[tuple[float, int, int]]:
        """How merges build a piece: the rank of each, and the piece's first and last part after it.

        Starts with the first and last character.  A piece that merges don't
        build ends with two different parts.
        """
        steps = self._merges.get(symbol)
        if steps is None:
            parts = [self.ids.get(c, -ord(c)) for c in self._text(symbol)]
            steps = [(0.0, parts[0], parts[-1])]
            while len(parts) > 1:
                options = [(self._rank(a, b), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
                rank, i = min(options)
                if rank == _NO_MERGE:
                    break
                parts[i:i + 2] = [self.ids[self._text(parts[i]) + self._text(parts[i + 1])]]
                steps.append((rank, parts[0], parts[-1]))
            if len(parts) > 1:
                steps.append((_NO_MERGE, parts[0], -1))
            self._merges[symbol] = steps
        return steps

    def _rank(self, a: int, b: int) -> float:
        joined = self.ids.get(self._text(a) + self._text(b))
        return _NO_MERGE if joined is None else self.ranks[joined]

    def weight_is_finite(self, a: int | None, b: int) -> bool:
        """Whether merges over both pieces' characters end with just these two; ``None`` is the start of a text."""
        left, right = [] if a is None else self._merge_steps(a), self._merge_steps(b)
        if right[-1][0] == _NO_MERGE:
            return False  # merges never build this piece
        i = j = 0
        while left:
            across = self._rank(left[i][2], right[j][1])
            next_left = left[i + 1][0] if i + 1 < len(left) else _NO_MERGE
            next_right = right[j + 1][0] if j + 1 < len(right) else _NO_MERGE
            # The best merge comes first, and of equals the leftmost.
            if next_left <= across and next_left <= next_right and next_left < _NO_MERGE:
                i += 1
            elif across <= next_right and across < _NO_MERGE:
                return False
            elif next_right < _NO_MERGE:
                j += 1
            else:
                break
        return True

    def _prefix_tree(self) -> dict:
        """All pieces by character; the key ``""`` holds the id of the piece that ends at a node."""
        tree: dict = {}
        for piece, symbol in self.ids.items():
            node = tree
            for c in piece:
                node = node.setdefault(c, {})
            node[""] = symbol
        return tree

    def _arcs(self, text: str, start: int) -> list[tuple[int, int]]:
        """Symbol and end of each arc that leaves a place of the lattice, shortest first."""
        node, end, size, arcs = self._tree, start, len(text), []
        while end < size:
            node = node.get(text[end])
            if node is None:
                break
            end += 1
            if "" in node:
                arcs.append((node[""], end))
        if not arcs or arcs[0][1] > start + 1:
            arcs.insert(0, (-ord(text[start]), start + 1))
        return arcs

    def shortest_path(self, text: str) -> list[int]:
        """Ids of a normalised text.

        Arcs are tried longest first.  A place is reached by one path of finite
        weight only, so one that led nowhere is never tried again.
        """
        if not text:
            return []
        if not self._tree:
            self._tree = self._prefix_tree()
        known, size = self._side_by_side, len(text)
        if len(known) > REMEMBERED:
            known.clear()
        path: list = [None]
        places, open_arcs, dead = [0], [self._arcs(text, 0)], set()
        while places[-1] < size:
            last, arcs = path[-1], open_arcs[-1]
            while arcs:
                symbol, end = arcs.pop()
                finite = known.get((last, symbol))
                if finite is None:
                    finite = known[last, symbol] = self.weight_is_finite(last, symbol)
                if finite and end not in dead:
                    path.append(symbol)
                    places.append(end)
                    open_arcs.append(self._arcs(text, end) if end < size else [])
                    break
            else:
                dead.add(places.pop())
                path.pop()
                open_arcs.pop()
        if min(path[1:]) >= 0:
            return path[1:]
        return [i for s in path[1:] for i in ([s] if s >= 0 else [self.byte_ids[b] for b in chr(-s).encode()])]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a ``text_column``, and the offsets of each text in them."""
        parts = _parts(texts)
        _, first, back = np.unique(parts.hashes, return_index=True, return_inverse=True)
        if len(self._solved) > REMEMBERED:
            self._solved.clear()
        solved = []
        for key, i in zip(parts.hashes[first].tolist(), first.tolist()):
            ids = self._solved.get(key)
            if ids is None:
                text = parts.data[parts.starts[i]:parts.ends[i]].tobytes().decode()
                ids = self._solved[key] = np.array(self.shortest_path(text.replace(" ", SPACE)), np.int32)
            solved.append(ids)
        flat = np.concatenate([*solved, np.zeros(0, np.int32)])
        size = np.array([len(x) for x in solved], np.int64)
        begin = np.cumsum(size) - size
        count = size[back]
        ends = np.cumsum(count)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin[back] - ends + count, count)
        return flat[at], np.concatenate([[0], ends])[parts.offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts from their ids. Bytes that aren't UTF-8 become U+FFFD; ids without a text are left out."""
        spelled = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for value, i in enumerate(self.byte_ids):
            spelled[i] = bytes([value])
        data = np.frombuffer(b"".join(spelled), np.uint8)
        size = np.array([len(x) for x in spelled], np.int64)
        begin = np.cumsum(size) - size
        count = size[ids]
        ends = np.cumsum(count)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin[ids] - ends + count, count)
        out, cuts = data[at], np.concatenate([[0], ends])[offsets]
        # The first space is the normaliser's.
        opens = cuts[:-1] + ((np.diff(cuts) > 0) & (out[np.minimum(cuts[:-1], max(0, len(out) - 1))] == 32)
                             if len(out) else 0)
        return pa.array([out[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(opens, cuts[1:])], pa.large_string())


_SPACED_PARTS = byte_class(b"")


def _parts(texts: pa.Array) -> Words:
    """Each run of spaces with what follows it, as ``Words``; texts are normalised."""
    texts = pc.replace_substring(texts, SPACE, " ")
    texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(
        pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string())))
    return split_words(texts, _SPACED_PARTS, lower=False, opens=b" ")


def _encoded(batches: Iterator[pa.RecordBatch], transducer, at: int, restored: bool) -> Iterator[pa.RecordBatch]:
    transducer = transducer.value
    for batch in batches:
        texts = text_column(batch.column(at))
        kept = [c for i, c in enumerate(batch.columns) if i != at]
        for start, end in text_blocks(texts):
            ids, offsets = transducer.encode(texts[start:end])
            new = [pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))]
            if restored:
                new.append(transducer.decode(ids, offsets).cast(pa.string()))
            columns = [*(c.slice(start, end - start) for c in kept), *new]
            yield pa.RecordBatch.from_arrays(columns, [str(i) for i in range(len(columns))])


def encode_pieces(docs: DataFrame, path: str | None = None, text: str = "text", keep: list[str] | None = None,
                  restored: bool = False) -> DataFrame:
    """The columns ``keep`` (default: all but the text) with ``n_tokens`` and ``ids`` of the whole text.

    ``restored`` adds the text decoded from the ids as a column of that name.
    Null and empty texts have no ids.  The ids are those of the model's own
    library; ``▁`` in a text counts as a space.  Kept columns that are called
    like a result are replaced by it.
    """
    names = ["n_tokens", "ids"] + ["restored"] * restored
    keep = [c for c in (docs.columns if keep is None else keep) if c != text and c not in names]
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias("_text"))
    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]),
                        "n_tokens long", "ids array<int>"] + ["restored string"] * restored)
    transducer = docs.sparkSession.sparkContext.broadcast(PieceTransducer.compile(model_path(path)))
    return rows.mapInArrow(partial(_encoded, transducer=transducer, at=len(keep), restored=restored), fields)


def _decoded(batches, transducer, at):
    for batch in batches:
        ids = batch.column(at)
        size = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        flat = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        texts = transducer.value.decode(flat, np.concatenate([[0], np.cumsum(size)]))
        columns = [*(c for i, c in enumerate(batch.columns) if i != at), texts.cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, [str(i) for i in range(len(columns))])


def decode_pieces(docs: DataFrame, path: str | None = None, ids: str = "ids", name: str = "text") -> DataFrame:
    """Replaces a column of ids by the text they stand for, as the last column; null lists give empty texts."""
    keep = [c for c in docs.columns if c not in (ids, name)]
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{ids}`").alias("_ids"))
    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]), f"`{name}` string"])
    transducer = docs.sparkSession.sparkContext.broadcast(PieceTransducer.compile(model_path(path)))
    return rows.mapInArrow(partial(_decoded, transducer=transducer, at=len(keep)), fields)
