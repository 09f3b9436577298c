"""Encode text with a SentencePiece byte-pair model by a max-plus scan.

A sequence of pieces is the model's encoding of a text exactly when every two
neighbours stay apart if they are encoded on their own: merges inside two
final neighbours never depend on what lies around them. So encoding is a path
search in which a step from one piece to the next costs nothing or is
forbidden, and a stretch of text acts as a max-plus matrix between the pieces
that cross its two ends. Such matrices combine associatively, which lets the
stretches of a very long text be searched side by side.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from ridelens.llm.text_arrays import joined_bytes, text_bytes

SPACE = "▁"
WORD_START = re.compile(f"[^{SPACE}]{SPACE}")
CACHE_SIZE = 200_000
SHORT = 64
ROWS = 2 * SHORT  # more than the rows of a merge table's words
NEVER = float("inf")
MERGED_AT_ONCE = 1 << 12
PIECE_LISTS = pa.list_(pa.int32())

# A boundary state: how far the piece that crosses or touches the boundary reaches beyond it, and the piece.
State = tuple[int, str]
START: State = (0, "")
# The max-plus matrix of a stretch: the pairs of boundary states, at its start and end, that an allowed path joins.
Transfer = list[tuple[State, State]]


class MergeTable:
    """Byte-pair merging of many words at once, one merge of every word in each step.

    Pieces are numbered here in the order in which they are merged, so the
    number that two neighbours merge into also tells which pair comes first.
    """

    def __init__(self, ids: dict[str, int], rank: dict[str, float]):
        pieces = sorted(ids, key=rank.__getitem__)
        place = {piece: n for n, piece in enumerate(pieces)}
        self.ids = np.array([ids[piece] for piece in pieces], np.int32)
        self.never = len(pieces)
        made = [
            (place[piece[:i]] * (self.never + 1) + place[piece[i:]], n)
            for n, piece in enumerate(pieces)
            for i in range(1, len(piece))
            if piece[:i] in place and piece[i:] in place
        ]
        self.pairs = pd.Index([pair for pair, _ in made], dtype=np.int64)
        self.into = np.array([*[n for _, n in made], self.never])  # its last entry is for pairs that are not found
        self.characters = np.full(0x110000, self.never, np.int64)
        for piece, n in place.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = n

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What each pair of neighbours merges into, or ``never``."""
        return self.into[self.pairs.get_indexer(left * (self.never + 1) + right)]

    def encode(self, characters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Piece numbers of words of up to SHORT characters, each given by its place in ``characters``, which are all pieces."""
        n, never = len(starts), self.never
        # A column for each word, with a row of ``never`` above the longest one and another below.
        row = np.arange(int(lengths.max()) + 2)[:, None]
        inside = (row > 0) & (row <= lengths)
        parts = np.where(inside, characters[np.where(inside, starts + row - 1, 0)], never)
        # What each part merges into with the next one, and its row: the least value is the next merge, the left one of equals.
        merges = np.full(parts.shape, never * ROWS)
        merges[:-1][inside[:-1]] = self.merged(parts[:-1][inside[:-1]], parts[1:][inside[:-1]]) * ROWS
        merges += row
        # Where the rows of the parts before and after each part start in the flat arrays; merged parts drop out.
        before, after = (np.repeat((row + step) * n, n, axis=1).ravel() for step in (-1, 1))
        flat, merge = parts.ravel(), merges.ravel()
        while True:
            best = merges.min(axis=0)
            word = np.flatnonzero(best < never * ROWS)
            if not len(word):
                break
            into, at = np.divmod(best[word], ROWS)
            here = at * n + word
            right = after[here] + word
            beyond = after[right]
            flat[here], flat[right], merge[right] = into, never, never * ROWS
            after[here], before[beyond + word] = beyond, at * n
            merge[here] = self.merged(into, flat[beyond + word]) * ROWS + at
            left = before[here]
            merge[left + word] = self.merged(flat[left + word], into) * ROWS + left // n
        left_over = parts.T < never
        offsets = np.concatenate([[0], np.cumsum(left_over.sum(axis=1))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), self.ids[parts.T[left_over]])


class PieceModel:
    """The pieces and merge order of a byte-pair SentencePiece model."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(library.get_piece_size())
        plain = [i for i in numbers if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        self.ids = {library.id_to_piece(i): i for i in plain}
        self.rank = {library.id_to_piece(i): -library.get_score(i) for i in plain}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        texts = [library.id_to_piece(i).replace(SPACE, " ").encode() for i in numbers]
        for i in numbers:
            if library.is_control(i):
                texts[i] = b""
        for b, i in enumerate(self.bytes):
            texts[i] = bytes([b])
        self.texts = pa.array(texts, pa.large_binary())
        self.reach = max(map(len, self.ids))
        if any(WORD_START.search(piece) for piece in self.ids):
            raise ValueError("pieces that reach across a word's end are not supported")
        self.apart: dict[tuple[str, str], bool] = {}
        self.merges = MergeTable(self.ids, self.rank)

    def merge(self, text: str) -> list[str]:
        """Byte-pair merging by its definition, for short texts: the best pair first, the left one of equals."""
        parts, rank = list(text), self.rank.get
        ranks = [rank(text[i : i + 2], NEVER) for i in range(len(text) - 1)]
        while ranks and (best := min(ranks)) != NEVER:
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], NEVER)
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], NEVER)
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        found = self.apart.get((left, right))
        if found is None:
            if len(self.apart) > CACHE_SIZE:
                self.apart.clear()
            found = self.apart[left, right] = self.merge(left + right) == [x for x in (left, right) if x]
        return found

    def lattice(self, text: str, entries: list[State]) -> list[dict[str, int]]:
        """For each position, the pieces ending there that can be reached, with a bit set for every entry they are reached from."""
        ends: list[dict[str, int]] = [{} for _ in range(len(text) + 1)]
        for n, (at, piece) in enumerate(entries):
            ends[at][piece] = ends[at].get(piece, 0) | 1 << n
        for j, before in enumerate(ends):
            if before:
                for i in range(j + 1, min(j + self.reach, len(text)) + 1):
                    piece = text[j:i]
                    if i == j + 1 or piece in self.ids:
                        bits = 0
                        for left, mask in before.items():
                            if self.stay_apart(left, piece):
                                bits |= mask
                        if bits:
                            ends[i][piece] = ends[i].get(piece, 0) | bits
        return ends

    def path(self, text: str, entry: State, leave: State) -> list[str]:
        """The pieces after ``entry`` up to and with ``leave``, both given by where they end in ``text``."""
        ends, out = self.lattice(text, [entry]), []
        while leave != entry:
            at, piece = leave
            out.append(piece)
            leave = next((at - len(piece), x) for x in ends[at - len(piece)] if self.stay_apart(x, piece))
        return out[::-1]

    def numbers(self, pieces: list[str]) -> list[int]:
        out: list[int] = []
        for piece in pieces:
            number = self.ids.get(piece)
            out += [number] if number is not None else [self.bytes[b] for b in piece.encode()]
        return out

    def encode_word(self, word: str) -> list[int]:
        """Piece numbers of a word that the merge table cannot hold: a very long one, or one with unknown characters."""
        if len(word) <= SHORT:
            return self.numbers(self.merge(word))
        (last,) = self.lattice(word, [START])[-1]
        return self.numbers(self.path(word, START, (len(word), last)))

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Piece numbers of each word. Words of similar length are merged side by side."""
        lengths = np.asarray(pc.utf8_length(words)).astype(np.int64)
        codes = text_bytes(words)[0].tobytes().decode().encode("utf-32-le")
        characters = self.merges.characters[np.frombuffer(codes, np.uint32)]
        starts = np.cumsum(lengths) - lengths
        odd = lengths > SHORT
        odd[np.searchsorted(starts, np.flatnonzero(characters == self.merges.never), "right") - 1] = True
        order = np.lexsort((lengths, odd))
        plain, rest = np.split(order, [len(words) - int(odd.sum())])
        cuts = [plain[a : a + MERGED_AT_ONCE] for a in range(0, len(plain), MERGED_AT_ONCE)]
        found = [self.merges.encode(characters, starts[at], lengths[at]) for at in cuts]
        found.append(pa.array([self.encode_word(x) for x in pc.take(words, pa.array(rest)).to_pylist()], PIECE_LISTS))
        return pc.take(pa.concat_arrays(found), pa.array(np.argsort(order)))

    def forget_pairs(self) -> None:
        """Drop what was kept of earlier texts; idle Python workers would hold on to it."""
        self.apart.clear()

    def encode_spaced(self, texts: list[str]) -> pa.ListArray:
        """Piece numbers of texts in the form that is encoded, but with plain spaces. Each different word is merged once."""
        words, first = cut_words(texts)
        if not len(words):
            return pa.array([[]] * len(texts), PIECE_LISTS)
        found = pc.take(self.encode_words(pc.replace_substring(words.dictionary, " ", SPACE)), words.indices)
        return pa.ListArray.from_arrays(pa.array(np.asarray(found.offsets)[first]), found.values)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Piece numbers of whole texts."""
        return self.encode_spaced([marked(text).replace(SPACE, " ") for text in texts])

    def joined(self, numbers: pa.ListArray) -> list[str]:
        """The texts of piece numbers as they stand inside longer ones; null gives an empty text."""
        return [x.decode(errors="replace") for x in joined_bytes(numbers, self.texts).to_pylist()]

    def decode(self, numbers: pa.ListArray) -> list[str]:
        """The texts of piece numbers, without the space that encoding puts first."""
        return [x.removeprefix(" ") for x in self.joined(numbers)]

    # Long texts: each stretch comes with ``reach`` characters on either side.

    def crossing(self, text: str, at: int) -> list[State]:
        """All pieces of ``text`` that could cross or touch position ``at``, as states of that boundary."""
        found = []
        for i in range(max(0, at - self.reach), at):
            for j in range(at, min(len(text), i + self.reach) + 1):
                if j == i + 1 or text[i:j] in self.ids:
                    found.append((j - at, text[i:j]))
        return found

    def breaks(self, text: str, start: int, end: int) -> tuple[int, int] | None:
        """The first and last word starts between ``start`` and ``end``, which no piece crosses."""
        first = WORD_START.search(text, start, end)
        if first is None:
            return None
        last = text.rfind(SPACE, start, end)
        while text[last - 1] == SPACE:
            last -= 1
        return first.start() + 1, last

    def transfer(self, text: str, start: int, end: int) -> Transfer:
        """The max-plus matrix of the stretch [start, end): the pairs of boundary states joined by an allowed path."""
        entries = self.crossing(text, start) if start else [START]
        leaves = self.crossing(text, end)
        inner = self.breaks(text, min(start + self.reach, end), end)
        at = [(start + e, piece) for e, piece in entries]
        if inner is None:
            ends = self.lattice(text, at)
            return [(u, (e, x)) for e, x in leaves for n, u in enumerate(entries) if ends[end + e].get(x, 0) >> n & 1]
        first, last = inner
        entering = reduce(int.__or__, self.lattice(text[:first], at)[first].values(), 0)
        leaving = self.lattice(text[last:], [START])
        return [(u, (e, x)) for e, x in leaves if x in leaving[end - last + e] for n, u in enumerate(entries) if entering >> n & 1]

    def trace(self, text: str, start: int, end: int, entry: State, leave: State) -> tuple[list[int], str, list[int]]:
        """The stretch [start, end) once its boundary states are known: piece numbers at either end, and the whole words between."""
        entry, leave = (start + entry[0], entry[1]), (end + leave[0], leave[1])
        inner = self.breaks(text, min(start + self.reach, end), end)
        if inner is None:
            return self.numbers(self.path(text, entry, leave)), "", []
        first, last = inner
        (touching,) = self.lattice(text[:first], [entry])[first]
        before = self.numbers(self.path(text[:first], entry, (first, touching)))
        after = self.numbers(self.path(text[last:], START, (leave[0] - last, leave[1])))
        return before, text[first:last], after

    def trace_all(self, stretches: Iterable[tuple[str, int, int, State, State]]) -> pa.ListArray:
        """Piece numbers of stretches, whose whole words are encoded together."""
        traced = [self.trace(*x) for x in stretches]
        inner = self.encode_spaced([words.replace(SPACE, " ") for _, words, _ in traced])
        offsets, numbers = np.asarray(inner.offsets), np.asarray(inner.values)
        found = [
            np.concatenate([np.array(before, np.int32), numbers[a:b], np.array(after, np.int32)])
            for (before, _, after), a, b in zip(traced, offsets, offsets[1:], strict=False)
        ]
        return pa.array(found, PIECE_LISTS)


def cut_words(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, and for each text the number of words before it (one entry more than texts).

    A word starts with all spaces in front of it; a tab or line feed stands alone.
    """
    raw, offsets = text_bytes(pa.array(texts, pa.large_string()))
    space, alone = raw == ord(" "), (raw == ord("\n")) | (raw == ord("\t"))
    starts = space | alone
    starts[1:] &= alone[1:] | ~space[:-1]
    starts[1:] |= alone[:-1]
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    at = np.flatnonzero(starts)
    ends = np.append(at, len(raw))
    words = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(raw))
    return words.dictionary_encode(), np.searchsorted(at, offsets)


def marked(text: str) -> str:
    """The form that is encoded: a space in front, and all spaces visible."""
    return SPACE + text.replace(" ", SPACE) if text else ""


def combine(transfers: list[Transfer]) -> Transfer:
    """The matrix of several stretches in a row: the product of theirs, which may be taken in any grouping."""

    def product(left: Transfer, right: Transfer) -> Transfer:
        onward: dict[State, list[State]] = {}
        for entry, leave in right:
            onward.setdefault(entry, []).append(leave)
        return list(dict.fromkeys((u, w) for u, v in left for w in onward.get(v, ())))

    return reduce(product, transfers)


def boundary_states(transfers: list[Transfer], entry: State = START, leave: State | None = None) -> Transfer:
    """The entry and exit states of every stretch on the only path through all of them; by default to the text's end."""
    reached = [{entry}]
    for pairs in transfers:
        reached.append({v for u, v in pairs if u in reached[-1]})
    if leave is None:
        (leave,) = [x for x in reached[-1] if x[0] == 0]
    out = []
    for pairs, before in zip(reversed(transfers), reversed(reached[:-1]), strict=True):
        (entry,) = [u for u, v in pairs if v == leave and u in before]
        out.append((entry, leave))
        leave = entry
    return out[::-1]
