"""SentencePiece encoding and decoding in numpy batches.

A text is cut into segments that no piece crosses. The distinct segments of a
batch are grouped by length, and all segments of one length advance together:
their substring hashes are looked up among the sorted hashes of the pieces,
which gives a lattice of possible pieces. For unigram models a Viterbi pass
keeps the best score and a backpointer at every position. Models trained by
pair merging define their result by the order of merges and not by a best
path, so there the best merge of every segment is applied in each step.

Characters outside the vocabulary become byte pieces. Null counts as an empty
text, which has no tokens. As in the file format itself, the character U+2581
stands for a space and comes back as one. Every row is encoded by itself, so
repeated rows get the same ids, and all other columns are kept.
"""

from __future__ import annotations

import heapq
import os
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.text import read_documents, steps

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
UNIGRAM, MERGES = 1, 2
SEGMENT = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
LONG_SEGMENT = 64  # characters; longer ones are merged one by one with a heap
LATTICE_CELLS = 1_000_000
BATCH_CHARS = 4_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)
LEAD_BITS = 21
LEAD_SHIFT = np.uint64(64 - LEAD_BITS)
NONE = -1


@dataclass
class Pieces:
    """A vocabulary: hashes of the pieces in sorted order, their ids, scores and bytes."""

    kind: int
    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray  # by id
    surface: np.ndarray  # by id: the bytes that a piece stands for
    byte_ids: np.ndarray
    longest: int
    leads: np.ndarray  # whether any piece's hash begins with these bits

    @property
    def unknown_score(self) -> float:
        return float(self.scores.min()) - 10.0


def hash_step(state: np.ndarray, chars: np.ndarray) -> np.ndarray:
    state = (state ^ chars) * BASE
    return state ^ (state >> np.uint64(29))


def hash_piece(piece: str) -> int:
    state = np.zeros(1, np.uint64)
    for c in piece:
        state = hash_step(state, np.array([ord(c)], np.uint64))
    return int(state[0])


def make_pieces(kind: int, pieces: list[tuple[str, float]], byte_ids: dict[int, int],
                special: set[int]) -> Pieces:
    """``pieces`` in id order; ``byte_ids`` maps byte values to ids; ``special`` never matches."""
    own = [i for i in range(len(pieces)) if i not in special and i not in byte_ids.values()]
    keys = np.array([hash_piece(pieces[i][0]) for i in own], np.uint64)
    order = np.argsort(keys)
    if len(np.unique(keys)) < len(keys):
        raise ValueError("two pieces have the same hash")
    if any("\n" in pieces[i][0] or SPACE in pieces[i][0].lstrip(SPACE) for i in own):
        raise ValueError("pieces must not span words or lines")
    surface = np.array([p.replace(SPACE, " ").encode() for p, _ in pieces], object)
    surface[list(special)] = b""
    for value, i in byte_ids.items():
        surface[i] = bytes([value])
    return Pieces(kind, keys[order], np.array(own, np.int32)[order],
                  np.array([s for _, s in pieces]), surface,
                  np.array([byte_ids[b] for b in range(256)], np.int32),
                  max(len(pieces[i][0]) for i in own),
                  np.bincount(keys >> LEAD_SHIFT, minlength=1 << LEAD_BITS) > 0)


def load_pieces(path: str) -> Pieces:
    """Read a model file on the driver; its vocabulary then travels with the tasks."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    normal, of = model.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
    if normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.add_dummy_prefix:
        raise ValueError("only models that keep texts as they are can be read")
    byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == of.BYTE}
    special = {i for i, p in enumerate(model.pieces) if p.type not in (of.NORMAL, of.BYTE)}
    return make_pieces(model.trainer_spec.model_type, [(p.piece, p.score) for p in model.pieces],
                       byte_ids, special)


def lattice(chars: np.ndarray, pieces: Pieces) -> np.ndarray:
    """For segments of one length: the id of the piece at [row, start, length - 1], or NONE."""
    rows, length = chars.shape
    found = np.full((rows, length, min(length, pieces.longest)), NONE, np.int32)
    state = np.zeros_like(chars)
    for size in range(found.shape[2]):
        state = hash_step(state[:, :length - size], chars[:, size:])
        row, start = np.nonzero(pieces.leads[state >> LEAD_SHIFT])  # most strings are no piece
        probe = state[row, start]
        at = np.minimum(np.searchsorted(pieces.keys, probe), len(pieces.keys) - 1)
        found[row, start, size] = np.where(pieces.keys[at] == probe, pieces.ids[at], NONE)
    return found


def best_paths(found: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Viterbi: for each row and position, the end of the piece that starts there, or 0."""
    rows, length, longest = found.shape
    scores = np.where(found == NONE, -np.inf, pieces.scores[found])
    scores[:, :, 0] = np.where(found[:, :, 0] == NONE, pieces.unknown_score, scores[:, :, 0])
    best = np.zeros((rows, length + 1))
    back = np.zeros((rows, length + 1), np.int32)
    for end in range(1, length + 1):
        starts = np.arange(max(0, end - longest), end)
        reach = best[:, starts] + scores[:, starts, end - starts - 1]
        choice = reach.argmax(1)
        best[:, end] = reach[np.arange(rows), choice]
        back[:, end] = starts[choice]
    ends = np.zeros((rows, length), np.int32)
    at, row = np.full(rows, length), np.arange(rows)
    while row.size:
        start = back[row, at]
        ends[row, start] = at
        row, at = row[start > 0], start[start > 0]
    return ends


def merged(found: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Best merge first, the leftmost of equals; the result is as for best_paths."""
    rows, length, longest = found.shape
    scores = np.where(found == NONE, -np.inf, pieces.scores[found]).astype(np.float32)
    ends = np.tile(np.arange(1, length + 2, dtype=np.int32), (rows, 1))
    before = np.tile(np.arange(-1, length, dtype=np.int32), (rows, 1))
    gain = np.full((rows, length), -np.inf, np.float32)  # of merging a piece with the next
    if length > 1:
        gain[:, :-1] = scores[:, :-1, 1]
    live = np.arange(rows)

    def merge_gain(row: np.ndarray, left: np.ndarray, end: np.ndarray) -> np.ndarray:
        can = (left >= 0) & (end <= length) & (end - left <= longest)
        return np.where(can, scores[row, left, np.where(can, end - left - 1, 0)], -np.inf)

    while live.size:
        left = gain.argmax(1)
        on = gain[np.arange(live.size), left] > -np.inf
        gain, live, left = gain[on], live[on], left[on]
        row = np.arange(live.size)
        middle = ends[live, left]
        end = ends[live, middle]
        ends[live, left], ends[live, middle], before[live, end] = end, 0, left
        gain[row, middle] = -np.inf
        gain[row, left] = merge_gain(live, left, ends[live, end])
        first = before[live, left]
        has = first >= 0
        gain[row[has], first[has]] = merge_gain(live[has], first[has], end[has])
    return ends[:, :length]


def merged_long(found: np.ndarray, pieces: Pieces) -> np.ndarray:
    """As ``merged`` for a single long segment, in n log n steps."""
    length, longest = found.shape[1:]
    ends, before = list(range(1, length + 1)), list(range(-1, length))
    heap: list[tuple[float, int, int, int]] = []

    def offer(left: int) -> None:
        if left >= 0 and ends[left] < length:
            end = ends[ends[left]]
            if end - left <= longest and (piece := found[0, left, end - left - 1]) != NONE:
                heapq.heappush(heap, (-pieces.scores[piece], left, ends[left], end))

    for i in range(length - 1):
        offer(i)
    while heap:
        _, left, middle, end = heapq.heappop(heap)
        if ends[left] == middle and ends[middle] == end:
            ends[left], ends[middle] = end, 0
            if end < length:
                before[end] = left
            offer(left)
            offer(before[left])
    return np.array([ends], np.int32)


def encode_segments(segments: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all segments in one array, and how many each segment has."""
    lengths = np.fromiter(map(len, segments), np.int64, len(segments))
    owner, place, ids = [], [], []
    for length in np.unique(lengths):
        of_length = np.flatnonzero(lengths == length)
        step = max(1, LATTICE_CELLS // int(length * min(length, pieces.longest)))
        for members in np.split(of_length, range(step, len(of_length), step)):
            joined = "".join([segments[i] for i in members]).encode("utf-32-le", "surrogatepass")
            chars = np.frombuffer(joined, np.uint32).reshape(len(members), length).astype(np.uint64)
            found = lattice(chars, pieces)
            if pieces.kind == UNIGRAM:
                ends = best_paths(found, pieces)
            elif length > LONG_SEGMENT:
                ends = np.vstack([merged_long(found[i:i + 1], pieces) for i in range(len(members))])
            else:
                ends = merged(found, pieces)
            row, start = np.nonzero(ends)
            piece = found[row, start, ends[row, start] - start - 1]
            unknown = piece == NONE
            owner.append(members[row[~unknown]])
            place.append(start[~unknown] * 4)
            ids.append(piece[~unknown])
            if unknown.any():
                row, start = row[unknown], start[unknown]
                letters, code = np.unique(chars[row, start], return_inverse=True)
                raw = [chr(c).encode("utf-8", "replace") for c in letters]
                for k in range(4):
                    has = np.array([len(r) > k for r in raw])[code]
                    value = np.array([r[k] if len(r) > k else 0 for r in raw])[code[has]]
                    owner.append(members[row[has]])
                    place.append(start[has] * 4 + k)
                    ids.append(pieces.byte_ids[value])
    if not ids:
        return np.zeros(0, np.int32), np.zeros(len(segments), np.int64)
    owner, place, ids = map(np.concatenate, (owner, place, ids))
    return ids[np.lexsort((place, owner))], np.bincount(owner, minlength=len(segments))


def encode_texts(texts: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in one array, and how many each text has."""
    cut = [SEGMENT.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
    per_text = np.fromiter(map(len, cut), np.int64, len(cut))
    codes, distinct = pd.factorize(np.array([s for c in cut for s in c], object))
    ids, sizes = encode_segments(list(distinct), pieces)
    starts = np.cumsum(sizes) - sizes
    lengths = sizes[codes]
    ends = np.cumsum(lengths)
    gather = np.repeat(starts[codes] - (ends - lengths), lengths) + np.arange(lengths.sum())
    total = np.concatenate([[0], ends])
    bounds = total[np.concatenate([[0], np.cumsum(per_text)])]
    return ids[gather], np.diff(bounds)


def encode_array(column: pa.Array, pieces: Pieces) -> pa.Array:
    """The token ids of each text, in steps of bounded size."""
    texts = [t or "" for t in column.to_pylist()]
    parts = [encode_texts(texts[a:b], pieces)
             for a, b in steps([len(t) for t in texts], BATCH_CHARS)]
    if not parts:
        return pa.array([], pa.list_(pa.int32()))
    ids, sizes = (np.concatenate(x) for x in zip(*parts, strict=True))
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))


def decode_array(column: pa.Array, pieces: Pieces) -> pa.Array:
    """The text of each list of ids. Bytes that form no character become U+FFFD."""
    flat = pieces.surface[column.flatten().to_numpy(zero_copy_only=False)]
    ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    texts, start = [], 0
    for end in ends.tolist():
        joined = b"".join(flat[start:end].tolist()).decode("utf-8", "replace")
        texts.append(joined[1:] if joined.startswith(" ") else joined)
        start = end
    return pa.array(texts, pa.string())


def encode(text: Column, pieces: Pieces) -> Column:
    """The token ids of a text column."""
    return F.arrow_udf(lambda column: encode_array(column, pieces), "array<int>")(text)


def decode(ids: Column, pieces: Pieces) -> Column:
    """The text of a column of token ids."""
    return F.arrow_udf(lambda column: decode_array(column, pieces), "string")(ids)


def encoded_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """doc_id, token ids, their number, and whether decoding them restores the text.

    One function encodes and decodes, so each text is encoded once.
    """
    pieces = load_pieces(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode_array(texts, pieces)
        restored = pc.equal(decode_array(ids, pieces), pc.replace_substring(texts, SPACE, " "))
        return pa.StructArray.from_arrays([ids, restored], ["token_ids", "restored"])

    coded = F.arrow_udf(round_trip, "token_ids array<int>, restored boolean")
    return (docs.select("doc_id", coded(F.coalesce("text", F.lit(""))).alias("coded"))
            .select("doc_id", "coded.token_ids", F.size("coded.token_ids").alias("n_tokens"),
                    "coded.restored"))


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    return encoded_documents(read_documents(spark, tables))
