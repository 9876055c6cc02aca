"""Several distinct segmentations of each text, sampled from a SentencePiece vocabulary.

Models trained on more than one segmentation of the same text learn to spell.  The ways
to cut a text into pieces form a lattice.  Every path gets its log-probability plus
Gumbel noise, and the k best are a sample of k distinct paths without replacement.

The noise of all paths is never drawn.  The best value below a node of the lattice is
itself Gumbel distributed, around the logarithm of the total probability there.  So a
search needs only the noisy best of whole branches: it follows the best branch to its
end, splits off the branches passed on the way, each bounded by its parent's value, and
goes on with the best of those.  This is A* search with an exact heuristic.

Pieces hold blanks only at their start and never mix Latin letters with anything else, so
a text's lattice is a chain of lattices of its words.  Each distinct word is laid out once,
and words laid out together share their endings.  Draws come from a hash of the row's key,
the word's place and the step, so many texts can be walked at a time and a repeated task
draws the same.
"""

from __future__ import annotations

import heapq
import math
import os
import re
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salaria.llm.corpus import read_corpus
from salaria.llm.memory import release_memory

SAMPLES = 2
BLANK = "▁"
#: Below 1, long pieces lose some of their lead and samples differ more.
SHARPNESS = 0.3
#: The lattice is emptied when it holds more states than this.
MOST_STATES = 400_000
#: Texts walked at a time.
GROUP_TEXTS = 256
#: Probabilities are whole multiples of 2**-32; less likely edges are never taken.
_UNITS = 1 << 32
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_STEP, _PLACE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)
#: Endings up to this length are shared between words.
SHARED_CHARS = 48
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Blanks, then a run of Latin letters or of other characters; no piece mixes the two.
_PIECE = re.compile(rf"{BLANK}*(?:[{_LATIN}]+|[^{_LATIN}{BLANK}\n]+)?")
#: The kind of every character: blank, line end, Latin letter or other (0).
_IS_BLANK, _IS_LINE_END, _IS_LATIN = 1, 2, 3
_KINDS = np.zeros(sys.maxunicode + 1, np.int8)
_KINDS[[ord(c) for c in re.findall(f"[{_LATIN}]", "".join(map(chr, range(0x250))))]] = _IS_LATIN
_KINDS[ord(BLANK)], _KINDS[ord("\n")] = _IS_BLANK, _IS_LINE_END

SAMPLE_TYPE = "array<struct<ids:binary,log_probability:double,log_inclusion:double>>"


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


def _words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, in UTF-32, and where each text's words start and the last end.

    A word is a run of Latin letters or of other characters with the blanks before it,
    blanks that no run follows, or a line end.
    """
    joined = "".join([BLANK + t for t in texts if t]).replace(" ", BLANK)
    spelled = joined.encode("utf-32-le", "surrogatepass")
    kinds = _KINDS[np.frombuffer(spelled, "<u4")]
    cuts = np.cumsum([0, *[len(t) + 1 if t else 0 for t in texts]])
    begins = np.ones(len(kinds) + 1, bool)
    begins[1:-1] = ((kinds[1:] != kinds[:-1]) & (kinds[:-1] != _IS_BLANK)) | (kinds[1:] == _IS_LINE_END)
    begins[cuts] = True
    places = np.flatnonzero(begins)
    words = pa.Array.from_buffers(pa.large_binary(), len(places) - 1,
                                  [None, pa.py_buffer(places * 4), pa.py_buffer(spelled)])
    return words, np.searchsorted(places, cuts)


def _extended(hashes: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """Hashes of strings with one more character."""
    hashes = (hashes ^ (chars + np.uint64(1))) * _STEP
    return hashes ^ (hashes >> np.uint64(29))


def _draws(keys: np.ndarray) -> np.ndarray:
    """32 well-mixed bits per 64-bit key."""
    keys = (keys ^ (keys >> np.uint64(30))) * _MIX[0]
    keys = (keys ^ (keys >> np.uint64(27))) * _MIX[1]
    return ((keys ^ (keys >> np.uint64(31))) >> np.uint64(32)).astype(np.int64)


class Pieces:
    """Log-probability and bytes of every piece of a model.

    A BPE model stores merge ranks instead of probabilities; by Zipf's law a piece's
    probability falls with its rank.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.weights: dict[str, tuple[float, int]] = {}
        self.bytes_of: list[bytes] = []
        self.byte_ids = [0] * 256
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.bytes_of.append(b"")
            else:
                if not _PIECE.fullmatch(piece):
                    raise ValueError(f"piece {i} spans two words: words are not independent")
                self.weights[piece] = (-SHARPNESS * math.log(2 - model.get_score(i)), i)
                self.bytes_of.append(piece.replace(BLANK, " ").encode())
        self.longest = max(map(len, self.weights))
        #: By length: sorted hashes of the pieces, their weights and their ids.
        self.tables = []
        for length in range(1, self.longest + 1):
            own = [p for p in self.weights if len(p) == length]
            hashes = np.zeros(len(own), np.uint64)
            chars = _code_points("".join(own)).reshape(-1, length)
            for place in range(length):
                hashes = _extended(hashes, chars[:, place])
            order = np.argsort(hashes)
            # The largest possible hash closes each table, so every search ends inside it.
            self.tables.append((np.append(hashes[order], np.uint64(2**64 - 1)),
                                np.array([self.weights[p][0] for p in own], float)[order],
                                np.array([self.weights[p][1] for p in own], np.int64)[order]))

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` spell."""
        known = self.bytes_of
        spelled = b"".join(map(known.__getitem__, ids.tolist()))
        return spelled.decode("utf-8", "replace").removeprefix(" ")


class Lattice:
    """States are rests of words; their edges are the pieces that can come next.

    State 0 is the end of every word.  A state's edges lie together from ``first`` on,
    likeliest first; ``upto`` adds up their probabilities, in units.
    """

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.clear()

    def clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.spelled: list[str] = []
        self.first = np.zeros(2, np.int64)
        self.upto = np.empty(0, np.int64)
        self.target, self.piece = np.empty(0, np.int32), np.empty(0, np.int32)
        self.logs, self.mass = np.empty(0), np.zeros(1)

    def _number(self, chars: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """States of all places in words that end at ``ends``, and one place of each new state."""
        count = len(self.mass)
        states, new = np.zeros(len(chars), np.int64), []
        sizes = np.diff(ends, prepend=-1) - 1
        # Two rests are equal if their first characters and what follows are.
        for size in range(1, min(SHARED_CHARS, int(sizes.max())) + 1):
            places = ends[sizes >= size] - size
            rests = states[places + 1] << 21 | chars[places].astype(np.int64)
            order = np.argsort(rests)
            fresh = np.diff(rests[order], prepend=-1) != 0
            states[places[order]] = count - 1 + np.cumsum(fresh)
            new.append(places[order[fresh]])
            count += len(new[-1])
        long = np.flatnonzero(np.repeat(ends, sizes + 1) - np.arange(len(chars)) > SHARED_CHARS)
        states[long] = count + np.arange(len(long))
        return states, np.concatenate([*new, long])

    def add(self, words: list[bytes]) -> None:
        """Lay out new words, given in UTF-32, all at once."""
        end = bytes(4)
        chars = np.frombuffer(end.join(words) + end, "<u4").astype(np.uint64)
        ends = np.cumsum([len(w) // 4 + 1 for w in words]) - 1
        states, places = self._number(chars, ends)
        self.known.update(zip(words, states[np.append(0, ends[:-1] + 1)].tolist(), strict=True))
        rest = ends[np.searchsorted(ends, places)] - places
        new = np.arange(len(places))
        sources, lengths, weights, pieces = [], [], [], []
        at, hashes = new, np.zeros(len(new), np.uint64)
        for size, (known, costs, ids) in enumerate(self.pieces.tables, 1):
            fits = rest[at] >= size
            at, hashes = at[fits], _extended(hashes[fits], chars[places[at[fits]] + size - 1])
            found = np.searchsorted(known[:-1], hashes)
            hit = known[found] == hashes
            if size == 1 and not hit.all():
                lone = at[~hit]
                texts = [chr(c) for c in chars[places[lone]].tolist()]
                sources.append(lone)
                lengths.append(np.ones(len(lone), np.int64))
                weights.append(np.array([-10.0 * SHARPNESS * len(t.encode("utf-8", "surrogatepass"))
                                         for t in texts]))
                pieces.append(np.array([self._in_bytes(t) for t in texts]))
            sources.append(at[hit])
            lengths.append(np.full(len(sources[-1]), size))
            weights.append(costs[found[hit]])
            pieces.append(ids[found[hit]])
        source, length, weight, piece = map(np.concatenate, (sources, lengths, weights, pieces))
        target = states[places[source] + length]
        share = self._shares(source, target, weight, rest)

        order = np.lexsort((-share, source))
        source, units = source[order], (share[order] * _UNITS).astype(np.int64)
        first = np.searchsorted(source, new)
        units[first] += _UNITS - np.add.reduceat(units, first)
        edges = len(self.upto)
        self.first = np.concatenate([self.first[:-1], edges + first, [edges + len(source)]])
        self.upto = np.concatenate([self.upto, np.cumsum(units) - source * _UNITS])
        self.target = np.concatenate([self.target, target[order].astype(np.int32)])
        self.piece = np.concatenate([self.piece, piece[order].astype(np.int32)])
        with np.errstate(divide="ignore"):
            self.logs = np.concatenate([self.logs, np.log(units / _UNITS)])

    def _in_bytes(self, char: str) -> int:
        """The id of a one-byte character, or a negative number naming a longer one."""
        if char < "\x80":
            return self.pieces.byte_ids[ord(char)]
        self.spelled.append(char)
        return -len(self.spelled)

    def _shares(self, source: np.ndarray, target: np.ndarray, weight: np.ndarray,
                rest: np.ndarray) -> np.ndarray:
        """Each edge's share of its state's total probability, from the words' ends backwards."""
        base = len(self.mass)
        mass = np.concatenate([self.mass, np.zeros(len(rest))])
        order = np.lexsort((source, rest[source]))
        own, to, cost = source[order], target[order], weight[order]
        starts = np.flatnonzero(np.diff(own, prepend=-1))
        levels = rest[own[starts]]
        cuts = np.flatnonzero(np.diff(levels, prepend=-1, append=-1))
        bounds = np.append(starts, len(own))
        value = np.empty(len(own))
        for low, high in zip(cuts, cuts[1:], strict=False):
            begin, end = bounds[low], bounds[high]
            here = cost[begin:end] + mass[to[begin:end]]
            groups = starts[low:high] - begin
            top = np.maximum.reduceat(here, groups)
            spread = np.repeat(top, np.diff(bounds[low:high + 1]))
            mass[base + own[starts[low:high]]] = top + np.log(
                np.add.reduceat(np.exp(here - spread), groups))
            value[begin:end] = here
        self.mass = mass
        share = np.empty(len(own))
        share[order] = np.exp(value - mass[base + own])
        return share


class _Search:
    """Branches and finished paths of one text."""

    def __init__(self, starts: np.ndarray, seed: int):
        self.starts, self.seed, self.turn = starts, seed, 0
        none = np.empty(0, np.int64)
        noise = -math.log(-math.log((int(self.draw(1)[0]) + 0.5) / _UNITS))
        # A branch: minus its noisy best, a serial number, the path so far with each edge's
        # word, and the edges not to take next.
        self.branches = [(-noise, 0, none, none, ())]
        self.found: list[tuple[np.ndarray, float]] = []

    def draw(self, count: int) -> np.ndarray:
        self.turn += 1
        key = np.uint64(self.seed ^ (self.turn * int(_MIX[1]) % 2**64))
        return _draws(key + np.arange(1, count + 1, dtype=np.uint64) * _STEP)


class Sampler:
    """Draws segmentations of many texts over one lattice."""

    def __init__(self, pieces: Pieces):
        self.lattice = Lattice(pieces)

    def prepare(self, texts: list[str]) -> list[np.ndarray]:
        """The states before each word of each text."""
        if len(self.lattice.first) > MOST_STATES:
            self.lattice.clear()
        words, cuts = _words(texts)
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = self.lattice.known
        new = [w for w in distinct if w not in known]
        if new:
            self.lattice.add(new)
        states = np.array([known[w] for w in distinct], np.int64)[words.indices.to_numpy()]
        return [states[begin:end] for begin, end in zip(cuts, cuts[1:], strict=False)]

    def _walk(self, states: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Random edges from each state to its word's end, in order, and whose they are."""
        own = self.lattice
        edges, walkers, walker = [], [], np.arange(len(states))
        while len(walker):
            keys = keys + _STEP
            drawn, edge = _draws(keys), own.first[states]
            behind = np.flatnonzero(own.upto[edge] <= drawn)
            while len(behind):
                edge[behind] += 1
                behind = behind[own.upto[edge[behind]] <= drawn[behind]]
            edges.append(edge)
            walkers.append(walker)
            states = own.target[edge]
            going = np.flatnonzero(states)
            states, walker, keys = states[going], walker[going], keys[going]
        if not edges:
            return walker, walker
        of_walker = np.concatenate(walkers)
        order = np.argsort(of_walker, kind="stable")
        return np.concatenate(edges)[order], of_walker[order]

    def sample(self, starts: list[np.ndarray], count: int,
               seeds: list[int]) -> list[list[tuple[np.ndarray, float, float]]]:
        """Per text up to ``count`` distinct (edges, log-probability, log-inclusion), best first.

        A text with fewer segmentations gives all of them, each with inclusion 1.
        """
        searches = [_Search(s, seed) for s, seed in zip(starts, seeds, strict=True)]
        for _ in range(count):
            going = [s for s in searches if s.branches]
            taken = [heapq.heappop(s.branches) for s in going]
            states, keys, sizes, heads = [], [], [], []
            for search, (_, _, edges, words, barred) in zip(going, taken, strict=True):
                rest, inside = search.starts, 0
                if barred:
                    edge, word = self._other_edge(barred, int(search.draw(1)[0])), barred[-1][1]
                    inside = int(self.lattice.target[edge])
                    edges, words = np.append(edges, edge), np.append(words, word)
                    rest = rest[word + 1:]
                    if inside:
                        rest = np.concatenate([[inside], rest])
                heads.append((edges, words, len(search.starts) - len(rest)))
                search.turn += 1
                states.append(rest)
                sizes.append(len(rest))
                keys.append(np.arange(len(rest), dtype=np.uint64) * _PLACE
                            + np.uint64(search.seed * (2 * search.turn + 1) % 2**64))
            if not going:
                break
            walked, walkers = self._walk(np.concatenate(states), np.concatenate(keys))
            ends = np.cumsum(sizes)
            cuts = np.searchsorted(walkers, ends)
            begin = 0
            for search, branch, (edges, words, skipped), cut, end, size in zip(
                    going, taken, heads, cuts, ends, sizes, strict=True):
                edges = np.concatenate([edges, walked[begin:cut]])
                words = np.concatenate([words, walkers[begin:cut] - (end - size) + skipped])
                begin = cut
                self._split(search, branch, edges, words, count)
        out = []
        for search in searches:
            threshold = -search.branches[0][0] if search.branches else -math.inf
            out.append([(edges, log, _log_inclusion(log - threshold))
                        for edges, log in search.found])
        return out

    def _split(self, search: _Search, branch: tuple, edges: np.ndarray, words: np.ndarray,
               count: int) -> None:
        """Record the best path of a branch and put back what else the branch holds."""
        best, _, head, _, barred = branch
        kept, logs = len(head), self.lattice.logs[edges]
        so_far = np.cumsum(logs)
        search.found.append((edges, float(so_far[-1]) if len(edges) else 0.0))
        left = -np.expm1(logs[kept:])
        if barred:
            left[0] -= sum(math.exp(self.lattice.logs[e]) for e, _ in barred)
        noise = -np.log((search.draw(len(left)) + 0.5) / _UNITS)
        with np.errstate(divide="ignore", over="ignore"):
            mass = so_far[kept:] - logs[kept:] + np.log(np.where(left > 0.5 / _UNITS, left, 0))
            value = mass - np.log(np.exp(mass + best) + noise)
        # Only the best few branches can still be taken; one more sets the threshold.
        wanted = count - len(search.found) + 1
        top = np.argpartition(-value, wanted)[:wanted] if len(value) > wanted else range(len(value))
        for at in top:
            if value[at] > -np.inf:
                own = kept + int(at)
                now = (int(edges[own]), int(words[own]))
                search.turn += 1
                heapq.heappush(search.branches, (
                    -float(value[at]), search.turn, edges[:own], words[:own],
                    (*barred, now) if at == 0 else (now,)))

    def _other_edge(self, barred: tuple, drawn: int) -> int:
        """An edge from the same state as the barred ones, but none of them."""
        first, taken = self.lattice.first, {e for e, _ in barred}
        state = int(np.searchsorted(first, barred[0][0], "right")) - 1
        others = [e for e in range(first[state], first[state + 1]) if e not in taken]
        shares = np.cumsum(np.exp(self.lattice.logs[others]))
        return others[min(int(np.searchsorted(shares, drawn / _UNITS * shares[-1], "right")),
                          len(others) - 1)]

    def ids(self, edges: np.ndarray) -> np.ndarray:
        """Piece ids along a path, characters without a piece spelled in bytes."""
        pieces = self.lattice.piece[edges]
        if (pieces >= 0).all():
            return pieces.astype("<u4")
        spelled, byte_ids = self.lattice.spelled, self.lattice.pieces.byte_ids
        out: list[int] = []
        for piece in pieces.tolist():
            if piece >= 0:
                out.append(piece)
            else:
                out += [byte_ids[b] for b in spelled[-piece - 1].encode("utf-8", "surrogatepass")]
        return np.array(out, "<u4")


def _log_inclusion(advantage: float) -> float:
    """log(1 - exp(-exp(x))): the chance that a path's noisy value passes the threshold."""
    if advantage > 4:
        return 0.0
    return advantage if advantage < -30 else math.log(-math.expm1(-math.exp(advantage)))


@lru_cache(maxsize=2)
def _pieces(path: str) -> Pieces:
    return Pieces(path)


def _segment(model_path: str, samples: int, seed: int, spell: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The lattice lives as long as the task, not as long as the worker.
        yield from segment(batches, Sampler(_pieces(model_path)))
        release_memory()

    def segment(batches: Iterator[pa.RecordBatch], sampler: Sampler) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, GROUP_TEXTS):
                part = batch.slice(start, GROUP_TEXTS)
                texts = [t or "" for t in part.column(1).to_pylist()]
                seeds = [xxhash.xxh3_64_intdigest(f"{seed}:{key}")
                         for key in part.column(0).to_pylist()]
                drawn = sampler.sample(sampler.prepare(texts), samples, seeds)
                paths = [path for own in drawn for path in own]
                ids = [sampler.ids(edges) for edges, _, _ in paths]
                values = pa.StructArray.from_arrays(
                    [pa.array([i.tobytes() for i in ids], pa.binary()),
                     pa.array([log for _, log, _ in paths], pa.float64()),
                     pa.array([inclusion for _, _, inclusion in paths], pa.float64())],
                    ["ids", "log_probability", "log_inclusion"])
                ends = np.cumsum([0, *map(len, drawn)])
                columns = {"doc_id": part.column(0),
                           "segmentations": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)}
                if spell:
                    decode = sampler.lattice.pieces.decode
                    columns["text"] = pa.array([decode(ids[best]) for best in ends[:-1]], pa.string())
                yield pa.RecordBatch.from_pydict(columns)
    return run


def sampled_segmentations(docs: DataFrame, model_path: str, samples: int = SAMPLES, seed: int = 0,
                          id_col: str = "doc_id", text_col: str = "text", spell: bool = False) -> DataFrame:
    """``doc_id`` and up to ``samples`` distinct segmentations of each whole text, best first.

    ``ids`` are little-endian unsigned 32-bit integers.  The draw depends only on ``seed``,
    the row's id and the text, so a repeated task repeats it.  A null or empty text has
    one segmentation without pieces.  Ids may repeat or be null; every row comes back.
    With ``spell`` there is also ``text``, decoded again from the best segmentation's ids.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
                       ).mapInArrow(_segment(model_path, samples, seed, spell),
                                    f"doc_id long, segmentations {SAMPLE_TYPE}" + ", text string" * spell)


def segmentation_job(spark: SparkSession, data_dir: str,
                     model_path: str | None = None) -> DataFrame:
    """Sampled segmentations of every document: piece ids, sizes, scores, and the text they spell."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    drawn = sampled_segmentations(read_corpus(spark, data_dir), path, spell=True)
    each = F.transform("segmentations", lambda s: F.struct(
        s["ids"].alias("ids"),
        (F.length(s["ids"]) / 4).cast("long").alias("n_pieces"), F.crc32(s["ids"]).alias("ids_crc32"),
        s["log_probability"].alias("log_probability"), s["log_inclusion"].alias("log_inclusion")))
    return drawn.select("doc_id", each.alias("segmentations"),
                        F.sha2("text", 256).alias("decoded_sha256"))
