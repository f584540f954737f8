"""Tokenizing whole texts through their repeated segments.

Subword tokenizers never join characters across certain spaces. A text is cut
at those spaces, each distinct segment is tokenized once per worker, in
batches, and the text's result is put together from its segments. Corpora
repeat most words, so few segments are new.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Segments, and their characters, that a worker learns before it forgets those that it hasn't met since the last time.
MAX_SEGMENTS = 300_000
MAX_CHARS = 12 << 20
#: Characters of one text that are cut into segments at a time.
CHUNK_CHARS = 1 << 20
#: Bytes of words and their ids that a worker holds in Arrow arrays before it forgets those not met since the last time.
MAX_WORD_BYTES = 32 << 20
#: Bytes of text looked up at a time: each batch indexes all known words anew, which small batches repeat too often.
WORD_BATCH_BYTES = 16 << 20


class SegmentCoder:
    """Results of a tokenizer for texts, one value per segment.

    ``encode(segments, first)`` tokenizes a batch; ``first`` tells whether the
    segments open their texts or follow a space. ``boundary`` finds the spaces
    that part segments. Mostly all spaces do; ``odd`` tells of a piece between
    two spaces whether one of them doesn't. ``ending`` has closing punctuation that
    is tokenized apart from the letter or digit before it, if the tokenizer has
    any; words are then learnt without it.
    """

    def __init__(self, encode: Callable[[list[str], bool], Iterable], odd: Callable[[str], bool], boundary: re.Pattern, ending: str = ""):
        self.encode, self.odd, self.boundary, self.ending = encode, odd, boundary, ending
        self.endings: dict[str, object] = {}
        self.opening: dict[str, object] = {}
        self.following: dict[str, object] = {}
        self.older: dict[str, object] = {}
        self.chars = 0

    def split(self, text: str) -> list[str]:
        """Segments of a text, found a stretch of it at a time."""
        parts, at = [], 0
        while at <= len(text):
            cut = self.boundary.search(text, at + CHUNK_CHARS)
            end = cut.start() if cut else len(text)
            parts += self.boundary.split(text[at:end])
            at = end + 1
        return parts

    def learn(self, known: dict[str, object], new: set[str], first: bool) -> None:
        self.chars += sum(map(len, new))
        bare = [s.rstrip(self.ending) for s in new] if self.ending else []
        closed = {s: word for s, word in zip(new, bare, strict=True) if s is not word and word[-1:].isalnum()} if bare else {}
        ends = {s: s[len(word) :] for s, word in closed.items()}
        self._add(self.endings, list(set(ends.values()).difference(self.endings)), True)
        self._add(known, list(new.difference(closed).union(closed.values()).difference(known)), first)
        known.update([(s, known[word] + self.endings[ends[s]]) for s, word in closed.items()])

    def _add(self, known: dict[str, object], new: list[str], first: bool) -> None:
        known.update(zip(new, self.encode(new, first), strict=True))

    def values(self, texts: list[str]) -> list[list]:
        """For each text, the values of its segments in order."""
        if len(self.following) > MAX_SEGMENTS or self.chars > MAX_CHARS:
            self.older, self.following = self.following, {}
            self.opening.clear()
            self.endings.clear()
            self.chars = 0
        known, older = self.following, self.older
        parts = [t.split(" ") if len(t) <= CHUNK_CHARS else self.split(t) for t in texts]
        heads = [p.pop(0) for p in parts]
        new = set().union(*parts).difference(known)
        odd = set(filter(self.odd, new))
        for k, text in enumerate(texts):
            if len(text) <= CHUNK_CHARS and (self.odd(heads[k]) or odd and not odd.isdisjoint(parts[k])):
                parts[k] = self.boundary.split(text)
                heads[k] = parts[k].pop(0)
                more = set(parts[k]).difference(known)
                new |= more
                odd |= set(filter(self.odd, more))
        new -= odd
        if older:  # what was known before the last clearing needn't be learnt again
            known.update([(s, older[s]) for s in new if s in older])
            new.difference_update(known)
        self.learn(known, new, False)
        for s in odd:
            (known[s],) = self.encode([s], False)
        self.learn(self.opening, set(heads).difference(self.opening), True)
        out = [[self.opening[head], *map(known.__getitem__, p)] for head, p in zip(heads, parts, strict=True)]
        for s in odd:  # so that the next texts with them are noticed
            del known[s]
        return out


class IdCoder(SegmentCoder):
    """A coder whose values are bytes, with what it learnt about words in Arrow arrays.

    ``encode_words`` gives the values of words that follow a space as one
    array. Words are split, looked up and put together in Arrow, so Python
    meets only those that are new.
    """

    def __init__(self, encode_words: Callable[[list[str]], pa.Array], *args: object):
        super().__init__(*args)
        self.encode_words = encode_words
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        self.met = np.zeros(0, bool)

    def _add_words(self, words: pa.Array, ids: pa.Array) -> None:
        self.words, self.ids = pa.concat_arrays([self.words, words]), pa.concat_arrays([self.ids, ids])
        self.met = np.concatenate([self.met, np.ones(len(words), bool)])

    def _learn_words(self, new: pa.Array) -> None:
        """Learn distinct words; closing punctuation is tokenized apart from the word before it."""
        bare = pc.utf8_rtrim(new, self.ending)
        closed = pc.and_(pc.not_equal(bare, new), pc.utf8_is_alnum(pc.utf8_slice_codeunits(bare, -1)))
        words, stems = new.filter(closed), bare.filter(closed).dictionary_encode()
        known = pc.index_in(stems.dictionary, self.words)
        first = len(self.words)
        fresh = pa.concat_arrays([new.filter(pc.invert(closed)), stems.dictionary.filter(known.is_null())]).unique()
        self._add_words(fresh, self.encode_words(fresh.to_pylist()))
        if len(words):
            late = pc.add(pc.index_in(stems.dictionary.filter(known.is_null()), fresh), pa.scalar(first, pa.int32()))
            found = self.ids.take(pc.replace_with_mask(known, known.is_null(), late)).take(stems.indices)
            ends = pc.struct_field(pc.extract_regex(words, f"(?P<end>[{re.escape(self.ending)}]+)$"), "end").dictionary_encode()
            texts = ends.dictionary.to_pylist()
            self._add(self.endings, [s for s in texts if s not in self.endings], True)
            closing = pa.array([self.endings[s] for s in texts], pa.large_binary()).take(ends.indices)
            self._add_words(words, pc.binary_join_element_wise(found, closing, pa.scalar(b"", pa.large_binary())))

    def joined(self, texts: pa.Array) -> list[bytes]:
        """For each text, the values of its segments put together."""
        if self.words.nbytes + self.ids.nbytes > MAX_WORD_BYTES:
            kept = pa.array(self.met)
            self.words, self.ids = self.words.filter(kept), self.ids.filter(kept)
            self.met = np.zeros(len(self.words), bool)
        parts = pc.split_pattern(texts.cast(pa.large_string()), " ")
        starts = parts.offsets.to_numpy()
        follows = np.ones(len(parts.values), bool)
        follows[starts[:-1]] = False
        heads = parts.values.filter(pa.array(~follows)).to_pylist()
        words = parts.values.filter(pa.array(follows))
        starts = starts - np.arange(len(starts))  # among the words that follow a space

        at = pc.index_in(words, self.words)
        new = words.filter(at.is_null()).unique()
        odd = np.fromiter(map(self.odd, new.to_pylist()), bool, len(new))
        whole = np.fromiter(map(self.odd, heads), bool, len(heads))  # texts that must be cut with more care
        if odd.any():
            places = np.flatnonzero(pc.is_in(words, new.filter(pa.array(odd))).to_numpy(zero_copy_only=False))
            whole[np.searchsorted(starts, places, side="right") - 1] = True
            new = new.filter(pa.array(~odd))
        if len(new):
            known = len(self.words)
            self._learn_words(new)
            late = pc.add(pc.index_in(words.filter(at.is_null()), self.words.slice(known)), pa.scalar(known, pa.int32()))
            at = pc.replace_with_mask(at, at.is_null(), late)
        self.met[at.drop_null().to_numpy()] = True
        found = self.ids.take(at)
        _, offsets, data = found.buffers()
        cuts = np.frombuffer(offsets, np.int64)[starts].tolist()
        self.learn(self.opening, {h for h, w in zip(heads, whole.tolist(), strict=True) if not w}.difference(self.opening), True)
        ids = [None if w else self.opening[h] + data[a:b].to_pybytes() for h, w, a, b in zip(heads, whole.tolist(), cuts, cuts[1:])]
        careful = np.flatnonzero(whole).tolist()
        for i, values in zip(careful, self.values(texts.take(pa.array(careful, pa.int64())).to_pylist()), strict=True):
            ids[i] = b"".join(values)
        return ids


_CODERS: dict[tuple[str, str], SegmentCoder] = {}


def piece_counter(model_path: str) -> SegmentCoder:
    """Token counts of a SentencePiece model whose pieces hold no inner space.

    Such a model writes a space as U+2581, so a text is cut at single spaces
    that touch neither another space nor that character.
    """
    if ("counts", model_path) not in _CODERS:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)

        def counts(segments: list[str], first: bool) -> list[int]:
            out: list[int] = []
            for batch in _byte_balanced(segments):
                out += map(len, model.encode(batch, num_threads=1))
            return out

        _CODERS["counts", model_path] = SegmentCoder(counts, lambda s: not s or " " in s or "▁" in s, re.compile("(?<=[^ ▁]) (?=[^ ▁])"))
    return _CODERS["counts", model_path]


def id_coder(tokenizer_path: str) -> IdCoder:
    """Token ids, as little-endian unsigned 32-bit bytes, of a byte-level BPE tokenizer file.

    A space before a visible character opens that word's first token, so a
    text is cut before the spaces that stand between two visible characters.
    Punctuation after a letter or digit opens a token as well, but for
    apostrophes and the characters of special tokens.
    """
    if ("ids", tokenizer_path) not in _CODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_path)
        opens = np.zeros(tokenizer.get_vocab_size(), bool)  # tokens that begin with a space
        for token, i in tokenizer.get_vocab().items():
            opens[i] = token.startswith("\u0120")

        def whole(segments: list[str]) -> Iterable[bytes]:
            for e in tokenizer.encode_batch_fast(segments, add_special_tokens=False):
                yield pack(f"<{len(e)}I", *e.ids)

        def words(segments: list[str]) -> pa.Array:
            out = [pa.array([], pa.large_binary())]
            for batch in _byte_balanced(segments):
                # Each segment begins with the only space in it, so one call tells them all apart.
                (e,) = tokenizer.encode_batch_fast([" ".join(["", *batch])], add_special_tokens=False)
                found = np.array(e.ids, "<u4")
                starts = np.flatnonzero(opens[found])
                if len(starts) == len(batch):
                    ends = np.append(starts, len(found)).astype(np.int64) * 4
                    out.append(pa.Array.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(ends), pa.py_buffer(found)]))
                else:
                    out.append(pa.array(whole([" " + s for s in batch]), pa.large_binary()))
            return pa.concat_arrays(out)

        def ids(segments: list[str], first: bool) -> list[bytes]:
            return [x for batch in _byte_balanced(segments) for x in whole(batch)] if first else words(segments).to_pylist()

        odd, boundary = lambda s: " " in s or s != s.strip() or not s, re.compile(r"(?<=\S) (?=\S)")
        _CODERS["ids", tokenizer_path] = IdCoder(words, ids, odd, boundary, ",.;:!?*$%&#")
    return _CODERS["ids", tokenizer_path]


def _byte_balanced(segments: list[str], limit: int = 1 << 18) -> Iterable[list[str]]:
    """Cut a list into batches of about ``limit`` characters."""
    ends = np.cumsum(np.fromiter(map(len, segments), np.int64, len(segments)) + 16)
    first, done = 0, 0
    while first < len(segments):
        last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield segments[first:last]
        first, done = last, int(ends[last - 1])
