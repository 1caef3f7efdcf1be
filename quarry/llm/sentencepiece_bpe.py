"""SentencePiece encoding and decoding with a shared-prefix dynamic program.

White space is marked, so a text is a row of marked words and no piece of the vocabulary reaches
into the next one. Each batch's distinct words are sorted, which lays them out as the depth-first
walk of a trie: a word keeps the forward states of the prefix it shares with the word before it
and only computes the rest.

For a BPE vocabulary the forward state of a prefix is the last piece of that prefix's encoding.
A piece can follow another exactly when merging the two texts together gives the same two pieces,
so one pass from left to right finds the result of all merges, without performing them.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import textbytes as tb
from quarry.tables import load

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
#: Texts are encoded in slices of about this many bytes, whose distinct words share one trie.
SLICE_BYTES = 4 << 20
#: Forward states, and answers on which pieces may meet, are kept for later words; beyond so many they
#: are dropped and built anew. Together they take about 200 MB.
MAX_STATES, MAX_ANSWERS = 200_000, 400_000
#: Stands for a character outside the vocabulary, and for the start of a word.
OUTSIDE = -1


class _State:
    """What the rest of a word can depend on: the last piece so far, and the pieces that have
    begun and may go on, as (characters so far, trie node, piece before it)."""

    __slots__ = ("last", "begun", "after")

    def __init__(self, last: int, begun: tuple[tuple[int, int, int], ...]):
        self.last, self.begun, self.after = last, begun, {}


class Vocabulary:
    """The pieces of one model file: a trie over their characters, scores, and byte pieces."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        sp, self.score, self.pieces = self.processor, {}, []
        #: The trie: for each node its children by character, and the piece that ends there.
        self.kids: list[dict[str, int]] = [{}]
        self.ends: list[int] = [OUTSIDE]
        self.byte_ids, self.unknown = {}, sp.unk_id()
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            self.pieces.append(piece)
            if sp.is_byte(i):
                self.byte_ids[int(piece[3:-1], 16)] = i
            elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
                if MARK in piece.lstrip(MARK):
                    raise ValueError(f"piece {piece!r} reaches across words")
                node = 0
                for ch in piece:
                    if ch not in self.kids[node]:
                        self.kids[node][ch] = len(self.kids)
                        self.kids.append({})
                        self.ends.append(OUTSIDE)
                    node = self.kids[node][ch]
                self.ends[node] = i
                self.score[piece] = sp.get_score(i)
        self._fits: dict[int, bool] = {}
        self._states: dict[tuple, _State] = {}
        self._start = _State(OUTSIDE, ())
        #: Whether encoding puts a mark before the first word, which decoding takes off again.
        self.prefixed = sp.normalize("a") != "a"
        plain = [self._bytes(i) for i in range(len(self.pieces))]
        self.plain = np.frombuffer(b"".join(plain), np.uint8)
        self.plain_ends = np.concatenate([[0], np.cumsum([len(x) for x in plain])])

    def _bytes(self, i: int) -> bytes:
        if self.processor.is_byte(i):
            return bytes([int(self.pieces[i][3:-1], 16)])
        if self.processor.is_control(i):
            return b""
        return self.pieces[i].replace(MARK, " ").encode()

    def merge(self, text: str) -> list[str]:
        """The definition: join the neighbours whose union scores highest, leftmost first."""
        parts = list(text)
        while True:
            best = max(((self.score[p], -k) for k in range(len(parts) - 1)
                        if (p := parts[k] + parts[k + 1]) in self.score), default=None)
            if best is None:
                return parts
            k = -best[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def follows(self, left: int, right: int) -> bool:
        """Whether both pieces survive next to each other."""
        pair = left * len(self.pieces) + right
        found = self._fits.get(pair)
        if found is None:
            if len(self._fits) >= MAX_ANSWERS:
                self._fits.clear()
            a, b = self.pieces[left], self.pieces[right]
            found = self._fits[pair] = self.merge(a + b) == [a, b]
        return found

    def _step(self, state: _State, ch: str) -> tuple[_State, int, int]:
        """The state after one more character, with the last piece and its length."""
        kids = self.kids
        begun = tuple((n + 1, kid, left) for n, node, left in ((0, 0, state.last), *state.begun)
                      if (kid := kids[node].get(ch)))
        last, length = OUTSIDE, 1
        for n, node, left in reversed(begun):
            piece = self.ends[node]
            if piece >= 0 and (left < 0 or self.follows(left, piece)):
                last, length = piece, n
                break
        after = self._states.get((last, begun))
        if after is None:
            after = self._states[last, begun] = _State(last, begun)
        found = state.after[ch] = (after, last, length)
        return found

    def encode_sorted(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Piece ids of each word; ``words`` are distinct and in sorted order.

        The path holds, for every prefix of the current word, its forward state, the last piece
        of its encoding and that piece's length.
        """
        path, before = [(self._start, OUTSIDE, 0)], ""
        for word in words:
            if len(self._states) > MAX_STATES:
                self._states, self._start = {}, _State(OUTSIDE, ())
                path, before = [(self._start, OUTSIDE, 0)], ""
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del path[shared + 1:]
            state = path[-1][0]
            for ch in word[shared:]:
                found = state.after.get(ch) or self._step(state, ch)
                path.append(found)
                state = found[0]
            before, ids, d = word, [], len(word)
            while d:
                _, piece, length = path[d]
                if piece >= 0:
                    ids.append(piece)
                else:
                    ids.extend(self.byte_ids.get(b, self.unknown)
                               for b in reversed(word[d - 1].encode()))
                d -= length
            ids.reverse()
            yield ids


@functools.lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary of a model file's content, built once per Python process."""
    return Vocabulary(model)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The marked words of normalised texts, and the index of each text's first word. A word
    begins with its marks; the array shares the texts' memory."""
    data, offsets = tb.as_bytes(texts)
    mark = np.zeros(len(data) + 3, dtype=bool)
    if len(data) > 2:
        mark[3:-2] = (data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)
    begins = mark[3:] & ~mark[:-3]
    used = offsets[:-1][np.diff(offsets) > 0]
    begins[used] = True
    starts = np.flatnonzero(begins)
    bounds = np.append(starts, len(data)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds),
                                             pa.py_buffer(np.ascontiguousarray(data)))
    return words, np.searchsorted(starts, offsets)


def _spread(values: np.ndarray, bounds: np.ndarray, pick: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
    """Lists number ``pick`` of a ragged array, one after the other, and their new bounds."""
    sizes = np.diff(bounds)[pick]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    kind = np.int32 if max(ends[-1], bounds[-1]) < 2**31 else np.int64
    at = np.repeat((bounds[pick] - ends[:-1]).astype(kind), sizes)
    at += np.arange(ends[-1], dtype=kind)
    return values[at], ends


def encode_texts(vocab: Vocabulary, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(ids, bounds): the piece ids of all texts and where each text's ids begin."""
    plain = pa.array(vocab.processor.normalize(texts.fill_null("").to_pylist()), pa.large_string())
    words, first = _words(plain)
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    order = sorted(range(len(distinct)), key=distinct.__getitem__)
    lists = list(vocab.encode_sorted(distinct[k] for k in order))
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64)
    flat = np.fromiter((i for x in lists for i in x), dtype=np.int32, count=int(bounds[-1]))
    ids, ends = _spread(flat, bounds, place[coded.indices.to_numpy()])
    return ids, ends[first]


def decode_ids(vocab: Vocabulary, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
    """The texts of lists of piece ids; control pieces leave no trace."""
    return [t.decode("utf-8", "replace") for t in _decoded(vocab, ids, bounds)]


def _decoded(vocab: Vocabulary, ids: np.ndarray, bounds: np.ndarray) -> Iterator[bytes]:
    data, at = _spread(vocab.plain, vocab.plain_ends, ids)
    raw, cut = data.tobytes(), at[bounds].tolist()
    lead = b" " if vocab.prefixed else b""
    return (raw[a:b].removeprefix(lead) for a, b in zip(cut[:-1], cut[1:], strict=True))


def read_model(path: str | None = None) -> bytes:
    """The content of a SentencePiece model file, by default the one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes, text_col: str = "text",
           keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row; ``token_ids``, the pieces of its whole text; and
    ``restored``, whether decoding the pieces gives the text back.

    NULL and empty texts have no pieces. Characters outside the vocabulary become byte pieces. A
    text that itself holds the mark character comes back with a space in its place.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(model)
        for batch in batches:
            texts = batch.column(1)
            data, offsets = tb.as_bytes(texts)
            for lo, hi in tb.slices(offsets, SLICE_BYTES):
                ids, bounds = encode_texts(vocab, texts[lo:hi])
                raw, cut = data[offsets[lo]:offsets[hi]].tobytes(), offsets[lo:hi + 1] - offsets[lo]
                same = [raw[a:b] == text for a, b, text in zip(
                    cut[:-1].tolist(), cut[1:].tolist(), _decoded(vocab, ids, bounds), strict=True)]
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[lo:hi], lists, pa.array(same, pa.bool_())],
                    names=["kept", "token_ids", "restored"])

    rows = docs.select(F.struct(*keep).alias("kept"), F.col(text_col).alias("text"))
    kind = rows.schema["kept"].dataType.simpleString()
    return (rows.mapInArrow(run, f"kept {kind}, token_ids array<int>, restored boolean")
            .select("kept.*", "token_ids", "restored"))


def decode(tokens: DataFrame, model: bytes, ids_col: str = "token_ids",
           keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row and ``decoded``, the text its pieces stand for. A NULL
    list gives the empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(model)
        for batch in batches:
            lists = batch.column(1)
            sizes = np.asarray(lists.value_lengths().fill_null(0))
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            texts = decode_ids(vocab, lists.flatten().to_numpy(), bounds)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())],
                                             names=["kept", "decoded"])

    rows = tokens.select(F.struct(*keep).alias("kept"), F.col(ids_col).alias("ids"))
    kind = rows.schema["kept"].dataType.simpleString()
    return rows.mapInArrow(run, f"kept {kind}, decoded string").select("kept.*", "decoded")


def encode_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, and say whether its pieces decode to the same text again."""
    tokens = encode(load(spark, data_dir, "documents"), read_model())
    return tokens.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "restored")
