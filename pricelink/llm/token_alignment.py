"""Which tokens of two tokenizers stand for the same bytes of a text.

Both tokenizers cut a text into byte ranges.  Merging the ends of the two kinds of tokens shows every
overlap: between two neighbouring ends lies one token of each kind.  The merge is divided into
independent pieces of equal work by binary searches along its diagonals, which find how far either
list has been read once so many ends are merged.  Where both kinds end together, a group of tokens is
complete; a group that a piece leaves open goes on in the next.

Texts are first taken apart where neither tokenizer can join anything: between a letter, a space and a
letter.  Each distinct part of a batch is encoded and merged once, and a text may be of any length.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelink.llm.tables import ready_for_python, saved, text_of
from pricelink.operators.joins import join_uneven
from pricelink.sources.tables import read_table

BATCH_BYTES = 6 << 20   # bytes of texts that are aligned at a time, one text at least
ENCODED = 20_000        # parts that are encoded at a time
WORK = 1 << 16          # token ends in a piece of a merge
B_BITS = 24             # a pair is the id of the first kind, then that of the second in so many bits
BYTE_TOKENS, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_STATS = ["n_a", "n_b", "n_groups", "n_links"]


def byte_alphabet() -> dict[str, int]:
    """The byte for which each character of a byte-level token stands: printable ones for themselves,
    the others follow from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Tokenizers:
    """The two tokenizers and the bytes of their tokens, from the contents of their files."""

    def __init__(self, byte_tokens: bytes, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_tokens.decode())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        alphabet = byte_alphabet()
        known = {i: t for t, i in self.a.get_vocab(with_added_tokens=False).items()}
        of_a = [bytes(map(alphabet.__getitem__, known.get(i, ""))) for i in range(max(known) + 1)]
        of_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.bytes_a, self.bytes_b = pa.array(of_a, pa.large_binary()), pa.array(of_b, pa.large_binary())
        # Ids as text with the sign that follows: inside a group, at the end of its side.
        self.names = pa.array([f"{i}{sign}" for n, signs in ((len(of_a), ",|"), (len(of_b), ",;")) for sign in signs for i in range(n)], pa.large_binary())

    def encode(self, parts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of the tokens of all ``parts``, which start with a space, and how many each part has, for both kinds."""
        found: list[list] = [[], []]
        for i in range(0, len(parts), ENCODED):
            some = parts[i:i + ENCODED]
            found[0] += [e.ids for e in self.a.encode_batch_fast(some, add_special_tokens=False)]
            found[1] += self.b.encode([p[1:] for p in some], num_threads=1)
        return [(np.fromiter((t for ids in side for t in ids), np.int64), np.fromiter(map(len, side), np.int64, len(side))) for side in found]


def _bounds(lengths: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(lengths)]


def _taken(values: pa.Array, at: np.ndarray) -> tuple[np.ndarray, pa.Buffer]:
    """The strings ``values[at]`` one after another: where each starts, the end, and the bytes."""
    strings = values.take(pa.array(at))
    _, offsets, data = strings.buffers()
    return np.frombuffer(offsets, np.int64)[:len(at) + 1], data or pa.py_buffer(b"")


def _strings(bounds: np.ndarray, data: pa.Buffer) -> pa.Array:
    """The strings of ``data`` between neighbouring ``bounds``."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), data])


def pieces(a: np.ndarray, b: np.ndarray, work: int = WORK) -> np.ndarray:
    """Where to cut the merge of the rising numbers ``a`` and ``b`` into pieces of about ``work`` numbers: how many of
    each come before every cut.  Equal numbers stay in one piece."""
    diagonal = np.r_[np.arange(0, len(a) + len(b), work), len(a) + len(b)]
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        first = a[middle] <= b[diagonal[open_] - middle - 1]
        low[open_[first]], high[open_[~first]] = middle[first] + 1, middle[~first]
    of_b = diagonal - low
    cut = np.flatnonzero((low > 0) & (of_b < len(b)))
    of_b[cut] += a[low[cut] - 1] == b[of_b[cut]]
    return np.stack([low, of_b], axis=1)


def overlaps(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which ranges overlap, given their ends ``a`` and ``b``: indices into both, and whether both end there."""
    found = []
    cuts = pieces(a, b, work)
    for (i, j), (i_end, j_end) in zip(cuts[:-1], cuts[1:]):
        ends = np.union1d(a[i:i_end], b[j:j_end])
        # A range that ends in a later piece is the first one there.
        at_a, at_b = i + np.searchsorted(a[i:i_end], ends), j + np.searchsorted(b[j:j_end], ends)
        found.append((at_a, at_b, a[at_a] == b[at_b]))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))


class Aligned:
    """Distinct parts of texts with their tokens aligned: ``stats`` for each part, ``pairs`` of overlapping tokens
    from ``links`` on, and its ``groups`` as text.  ``whole`` tells which parts their tokens spell out."""

    def __init__(self, parts: pa.Array, tokenizers: Tokenizers):
        (a, n_a), (b, n_b) = tokenizers.encode(parts.cast(pa.large_string()).to_pylist())
        lengths, spelled = [], []
        for ids, n, strings in ((a, n_a, tokenizers.bytes_a), (b, n_b, tokenizers.bytes_b)):
            at, text = _taken(strings, ids)
            lengths.append(np.diff(at))
            spelled.append(pc.equal(_strings(at[_bounds(n)], text), parts).to_numpy(zero_copy_only=False))
        self.whole = same = np.logical_and(*spelled)
        a, b = a[np.repeat(same, n_a)], b[np.repeat(same, n_b)]
        ends = [np.cumsum(length[np.repeat(same, n)]) for length, n in zip(lengths, (n_a, n_b))]
        n_a, n_b = n_a * same, n_b * same
        at_a, at_b, closed = overlaps(*ends)
        part = np.repeat(np.arange(len(parts)), n_a)[at_a]
        n_links, n_groups = (np.bincount(x, minlength=len(parts)) for x in (part, part[closed]))
        self.stats = np.stack([n_a, n_b, n_groups, n_links], axis=1)
        self.links, self.pairs = _bounds(n_links), a[at_a] << B_BITS | b[at_b]
        # In the text of a group its tokens of the first kind come before those of the second.
        last_a, last_b = at_a[closed], at_b[closed]
        group_a, group_b = (np.searchsorted(last, np.arange(len(ids))) for last, ids in ((last_a, a), (last_b, b)))
        closes = [np.isin(np.arange(len(ids)), last) for last, ids in ((last_a, a), (last_b, b))]
        named = np.empty(len(a) + len(b), np.int64)
        named[np.arange(len(a)) + np.r_[0, last_b + 1][group_a]] = a + closes[0] * len(tokenizers.bytes_a)
        named[np.arange(len(b)) + last_a[group_b] + 1] = b + closes[1] * len(tokenizers.bytes_b) + 2 * len(tokenizers.bytes_a)
        at, text = _taken(tokenizers.names, named)
        self.groups = _strings(at[_bounds(n_a + n_b)], text)


def packed(numbers: np.ndarray, counts: np.ndarray) -> bytes:
    """Rising ``numbers`` and their ``counts``: the lowest bytes of all steps first, as the others are mostly zero."""
    steps = np.stack([np.diff(numbers, prepend=0), counts]).astype("<i8")
    return len(numbers).to_bytes(8, "little") + pa.compress(steps.reshape(-1, 1).view(np.uint8).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = int.from_bytes(data[:8], "little")
    steps = np.frombuffer(pa.decompress(data[8:], 16 * n, "zstd", asbytes=True), np.uint8).reshape(8, -1).T.copy().view("<i8").reshape(2, n)
    return np.cumsum(steps[0]), steps[1]


def _aligned_texts(texts: pa.Array, tokenizers: Tokenizers, groups: bool) -> pa.RecordBatch:
    """The row of every text: ``_STATS``, ``groups_sha256``, ``groups`` if asked for, and its packed pairs."""
    spaced = [b" " + t if t else b"" for t in texts.to_pylist()]
    data = b"".join(spaced)
    signs, of_text = np.frombuffer(data, np.uint8), _bounds(np.fromiter(map(len, spaced), np.int64, len(spaced)))
    letter = _LETTER[signs]
    cuts = np.flatnonzero(letter[:-2] & (signs[1:-1] == 32) & letter[2:]) + 1 if len(signs) > 2 else np.zeros(0, np.int64)
    starts = np.union1d(cuts, of_text)
    parts = _strings(starts, pa.py_buffer(data)).dictionary_encode()
    aligned, at = Aligned(parts.dictionary, tokenizers), parts.indices.to_numpy().astype(np.int64)
    text = np.searchsorted(of_text, starts[:-1], side="right") - 1
    broken = np.zeros(len(texts), bool)
    broken[text[~aligned.whole[at]]] = True
    at, text = at[~broken[text]], text[~broken[text]]
    stats = np.stack([np.bincount(text, aligned.stats[at, k], len(texts)) for k in range(4)]).astype(np.int64)
    written, names = _taken(aligned.groups, at)
    written = written[_bounds(np.bincount(text, minlength=len(texts)))].tolist()
    as_text = [names[i:max(j - 1, i)].to_pybytes() for i, j in zip(written[:-1], written[1:])]
    n_links = aligned.stats[at, 3]
    links = aligned.pairs[np.repeat(aligned.links[at] - _bounds(n_links)[:-1], n_links) + np.arange(n_links.sum())]
    of_links, pairs = _bounds(stats[3]), []
    for i, j in zip(of_links[:-1].tolist(), of_links[1:].tolist()):
        pairs.append(packed(*np.unique(links[i:j], return_counts=True)) if j > i else None)
    digests = [hashlib.sha256(t).hexdigest() if t else "" for t in as_text]
    columns = [*map(pa.array, stats), pa.array(digests, pa.string()), pa.array([t.decode() for t in as_text] if groups else [None] * len(as_text), pa.string()),
               pa.array(pairs, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, [*_STATS, "groups_sha256", "groups", "pairs"])


def _portions(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Neighbouring texts of about ``BATCH_BYTES`` together: where each portion starts and ends."""
    portion = np.cumsum(sizes) // BATCH_BYTES
    bounds = np.r_[0, np.flatnonzero(np.diff(portion)) + 1, len(sizes)].tolist()
    yield from ((i, j) for i, j in zip(bounds[:-1], bounds[1:]) if j > i)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for i in range(0, len(b), 1000):
            some = b.slice(i, 1000)
            pairs, n = zip(*map(unpacked, some["pairs"].to_pylist()))
            rows = np.repeat(some["row"].to_numpy(), [len(p) for p in pairs])
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(np.concatenate(pairs)), pa.array(np.concatenate(n))], ["row", "pair", "n"])


def token_alignment(docs: DataFrame, byte_tokens: bytes, pieces: bytes, groups: bool = False) -> DataFrame:
    """One row for each of ``docs``: how the tokens of two tokenizers fall on its text, a space before it.

    ``byte_tokens`` holds the JSON file of a byte-level BPE tokenizer (A) whose words start with their space, ``pieces``
    the model file of a sentencepiece tokenizer (B) without pieces that go on after a space.  Neither looks for special tokens.
    ``n_a``, ``n_b``: tokens of either kind; ``n_groups``: the fewest groups of tokens that cover the same bytes; ``n_links``:
    pairs of tokens that overlap; ``n_best``: those whose two ids overlap as often over all ``docs`` as the id of B does with
    any; ``count_sum``: over all pairs, how often their ids overlap in all ``docs``; ``groups_sha256``: a digest of the groups as
    text, ids of A, a bar and ids of B; ``groups``: that text, if asked for.

    Missing and empty texts, and texts that the tokens do not spell out, have no tokens and an empty digest.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(byte_tokens, pieces)
        for b in batches:
            for i, j in _portions(pc.binary_length(b["text"]).to_numpy()):
                aligned = _aligned_texts(b["text"][i:j], tokenizers, groups)
                yield pa.RecordBatch.from_arrays([b["doc_id"][i:j], *aligned.columns], ["doc_id", *aligned.schema.names])

    texts = docs.select(F.col("doc_id").cast("long"), text_of(docs).cast("binary").alias("text"))
    schema = f"doc_id long, {', '.join(f'{c} long' for c in _STATS)}, groups_sha256 string, groups string, pairs binary"
    aligned = saved(ready_for_python(texts).mapInArrow(of_batches, schema).withColumn("row", F.monotonically_increasing_id()))
    links = aligned.where("pairs IS NOT NULL").select("row", "pairs").mapInArrow(_unpack, "row long, pair long, n long")
    # A token of B meets at most as many others as A has ids.
    of_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << B_BITS) - 1)))
    counts = links.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("best", F.col("count") == F.max("count").over(of_b))
    sums = join_uneven(links, saved(counts), ["pair"], "count").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    none = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return aligned.join(sums, "row", "left").select("doc_id", *_STATS, none("n_best"), none("count_sum"), "groups_sha256", *["groups"] * groups)


def alignment_of_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The ``documents`` table under the two tokenizers in the folder ``tokenizers`` (by default that which ``TOKENIZER_DIR``
    names), whose files the driver reads."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (BYTE_TOKENS, PIECES):
        with open(os.path.join(tokenizers, name), "rb") as file:
            files.append(file.read())
    return token_alignment(read_table(spark, folder, "documents"), *files)
