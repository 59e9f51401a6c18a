"""Byte-level BPE encoding and decoding by replaying merges over a vocabulary of pieces.

Texts are cut into pieces, and each different piece of a batch is encoded once.
All new pieces stand one after another as a chain of symbols. Short ones take
their merges together: every round merges the pair of lowest rank of each piece,
for all pieces at once. Long ones would need too many rounds; their chain has an
inverted index from adjacent pair to its positions. Pairs are merged in rank
order, each at all its positions, and only the pairs beside a merged position are
filed anew. Encoded pieces are remembered as long as the worker process lives, up
to a fixed number; long ones are not, so that memory is bounded.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmworks.llm.text import read_documents

#: Unicode white space, as a character class.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Letters and numbers that came with Unicode 17 or later, which the ranks' own library takes for other signs.
NEWER = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    r"\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    r"\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    r"\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    r"\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    r"\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    r"\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    r"\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    r"\U0003d000-\U0003fc3f"
)
LETTER, NUMBER = rf"[\p{{L}}--[{NEWER}]]", rf"[\p{{N}}--[{NEWER}]]"

#: Pieces that are encoded separately: contractions, words, numbers, other signs, white space.
PIECE_PATTERN = (rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{LETTER}+| ?{NUMBER}+| ?[^{SPACE}{LETTER}{NUMBER}]+"
                 rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

#: The same cuts at white space only; no piece crosses them.
CHUNK_PATTERN = rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Characters of the longest run between white space that is remembered.
LONGEST_KEPT = 64

#: Bytes of the longest piece whose merges are replayed in rounds.
LONGEST_IN_ROUNDS = 64

#: Bits of a token id in the key of a pair, and the mark between pieces, which is no id.
ID_BITS = 20
EDGE = (1 << ID_BITS) - 1

#: Rank of a pair that is no token.
NEVER = 1 << ID_BITS


class PieceEncoder:
    """Token ids of texts under given merge ranks (token bytes to id)."""

    def __init__(self, ranks: dict[bytes, int], remembered: int = 700_000):
        import re

        import numpy as np
        import regex

        self.remembered = remembered
        self.pieces_of = regex.compile(PIECE_PATTERN).findall
        self.chunks_of = re.compile(CHUNK_PATTERN).findall
        self.known: dict[str, bytes] = {}
        self.single = [ranks[bytes([i])] for i in range(256)]
        #: Rank, and so id, of every pair of tokens that together are a token.
        self.merged = {ranks[t[:i]] << ID_BITS | ranks[t[i:]]: rank for t, rank in ranks.items()
                       for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        #: The same as sorted arrays, with a last pair that no other exceeds.
        self.pairs = np.array([*sorted(self.merged), 1 << 2 * ID_BITS], np.int64)
        self.pair_ranks = np.array([*(self.merged[p] for p in self.pairs[:-1].tolist()), NEVER], np.int64)
        of_bytes = np.array(self.single, np.int64)
        #: Rank of every pair of bytes.
        self.byte_ranks = self.ranks_of(of_bytes[:, None], of_bytes[None, :]).ravel()

    def ranks_of(self, left, right):
        """Rank of each pair of ids; NEVER if the two are no token together."""
        import numpy as np

        pairs = left << ID_BITS | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], NEVER)

    def merge_in_rounds(self, pieces: list[bytes]) -> list[bytes]:
        """Merge the first pair of lowest rank of every piece, until none is left; ids as little-endian 32-bit integers."""
        import numpy as np

        out = [b""] * len(pieces)
        numbers = np.arange(len(pieces))
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        chain = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64)
        ranks = np.full(len(chain), NEVER)  # of each symbol with the next one of its piece
        ranks[:-1] = self.byte_ranks[chain[:-1] << 8 | chain[1:]]
        chain = np.array(self.single, np.int64)[chain]
        ranks[np.cumsum(lengths) - 1] = NEVER
        while len(numbers):
            ends = np.cumsum(lengths)
            first = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), ends - lengths)
            open_ = first >> 32 < NEVER
            if not open_.all():
                inside = np.repeat(open_, lengths)
                ids, highs = chain[~inside].astype("<i4").tobytes(), 4 * np.cumsum(lengths[~open_])
                low = 0
                for number, high in zip(numbers[~open_].tolist(), highs.tolist()):
                    out[number] = ids[low:high]
                    low = high
                first = (first & 0xFFFFFFFF) - np.cumsum(np.where(open_, 0, lengths))
                first, numbers, lengths, chain, ranks = first[open_], numbers[open_], lengths[open_], chain[inside], ranks[inside]
                if not len(numbers):
                    break
            else:
                first &= 0xFFFFFFFF
            chain[first] = ranks[first]  # a token's rank is its id
            stays = np.ones(len(chain), bool)
            stays[first + 1] = False
            chain, ranks = chain[stays], ranks[stays]
            first -= np.arange(len(first))  # one symbol went from every piece before
            lengths -= 1
            ends = np.cumsum(lengths)
            after, before = first[first < ends - 1], first[first > ends - lengths]
            ranks[first] = NEVER
            ranks[after] = self.ranks_of(chain[after], chain[after + 1])
            ranks[before - 1] = self.ranks_of(chain[before - 1], chain[before])
        return out

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Replay the merges over all `pieces` together, from an index of pairs; ids as little-endian 32-bit integers."""
        from heapq import heapify, heappop, heappush
        from itertools import pairwise

        import numpy as np

        merged_of = self.merged.get
        lengths = np.array([len(p) + 1 for p in pieces], np.int64)
        chain = np.full(1 + lengths.sum(), EDGE, np.int64)
        starts = np.cumsum(lengths) - lengths + 1
        inside = np.ones(len(chain), bool)
        inside[0] = inside[starts + lengths - 1] = False
        chain[inside] = np.array(self.single)[np.frombuffer(b"".join(pieces), np.uint8)]
        pairs = chain[:-1] << ID_BITS | chain[1:]
        order = np.argsort(pairs, kind="stable")
        kinds, firsts = np.unique(pairs[order], return_index=True)
        places = {pair: order[low:high].tolist()
                  for pair, low, high in zip(kinds.tolist(), firsts.tolist(), [*firsts[1:].tolist(), len(order)])
                  if pair in self.merged}
        queue = [(self.merged[pair], pair) for pair in places]
        heapify(queue)
        symbols = chain.tolist()
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        while queue:
            merged, pair = heappop(queue)
            left, right = pair >> ID_BITS, pair & EDGE
            positions = places.pop(pair)
            positions.sort()
            for n, i in enumerate(positions):
                j = after[i]
                if symbols[i] != left or symbols[j] != right:
                    continue  # a neighbour has been merged since
                h, k = before[i], after[j]
                symbols[i], symbols[j] = merged, -1
                after[i], before[k] = k, i
                sooner = False
                for at, new in ((h, symbols[h] << ID_BITS | merged), (i, merged << ID_BITS | symbols[k])):
                    rank = merged_of(new)
                    if rank is not None:
                        if new in places:
                            places[new].append(at)
                        else:
                            places[new] = [at]
                            heappush(queue, (rank, new))
                        sooner = sooner or rank < merged
                if sooner and n + 1 < len(positions):  # the new pair goes before the rest of this one
                    if pair in places:
                        places[pair] += positions[n + 1:]
                    else:
                        places[pair] = positions[n + 1:]
                        heappush(queue, (merged, pair))
                    break
        left_over = np.array(symbols, "<i4")
        left_over = left_over[left_over >= 0]
        edges = (4 * np.flatnonzero(left_over == EDGE)).tolist()
        ids = left_over.tobytes()
        return [ids[low + 4:high] for low, high in pairwise(edges)]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of every text as little-endian 32-bit integers."""
        texts = [self.chunks_of(t) for t in texts]
        every = set().union(*texts)
        if len(self.known) + len(every) > self.remembered:
            self.known = {}
        known = self.known
        parts = {chunk: [chunk] if chunk.isascii() and chunk.removeprefix(" ").isalpha() else self.pieces_of(chunk)
                 for chunk in every.difference(known)}
        pieces = {p: p.encode() for p in {p for own in parts.values() for p in own}.difference(known)}
        ids = {}
        for merged, chosen in ((self.merge_in_rounds, [p for p, raw in pieces.items() if len(raw) <= LONGEST_IN_ROUNDS]),
                               (self.merge, [p for p, raw in pieces.items() if len(raw) > LONGEST_IN_ROUNDS])):
            if chosen:
                ids.update(zip(chosen, merged([pieces[p] for p in chosen])))
        for chunk, own in parts.items():
            if chunk not in known:
                known[chunk] = b"".join([ids[p] if p in ids else known[p] for p in own])
        encoded = [b"".join([known[c] for c in chunks]) for chunks in texts]
        for chunk in parts:
            if len(chunk) > LONGEST_KEPT:
                del known[chunk]
        return encoded


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: base64 token and rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _encode_batches(shared, batch_texts: int):
    """Turns batches of (doc_id, text) into batches of (doc_id, token_ids)."""
    def encoded(batches):
        import numpy as np
        import pyarrow as pa

        kept = shared.value  # lives as long as the worker process
        if "encoder" not in kept:
            kept["encoder"] = PieceEncoder(kept["ranks"])
        for whole in batches:
            for start in range(0, len(whole), batch_texts):
                batch = whole.slice(start, batch_texts)
                ids = kept["encoder"].encode(t or "" for t in batch.column(1).to_pylist())
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), values)], ["doc_id", "token_ids"])

    return encoded


def _decode_batches(shared, batch_texts: int):
    """Adds the decoded bytes to batches of (doc_id, token_ids)."""
    def decoded(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        ranks = shared.value["ranks"]
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        tokens = pa.array(tokens, pa.binary())
        for whole in batches:
            for start in range(0, len(whole), batch_texts):
                batch = whole.slice(start, batch_texts)
                lists = pc.fill_null(batch.column(1), [])
                ends = pc.subtract(lists.offsets, lists.offsets[0])
                texts = pc.binary_join(pa.ListArray.from_arrays(ends, tokens.take(lists.flatten())), b"")
                yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "token_ids", "decoded"])

    return decoded


def encode(docs: DataFrame, ranks: dict[bytes, int], batch_texts: int = 500) -> DataFrame:
    """(doc_id, token_ids) for every row of `docs`, over the whole text.

    `docs` has doc_id and text; other columns are ignored. NULL and empty
    texts have no ids. Strings that look like special tokens are plain text.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})
    return docs.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(_encode_batches(shared, batch_texts), "doc_id long, token_ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int], batch_texts: int = 500) -> DataFrame:
    """Add `decoded`, the bytes that `token_ids` stand for, to (doc_id, token_ids).

    NULL and empty id lists decode to no bytes.
    """
    shared = encoded.sparkSession.sparkContext.broadcast({"ranks": ranks})
    return encoded.select("doc_id", "token_ids") \
        .mapInArrow(_decode_batches(shared, batch_texts), "doc_id long, token_ids array<int>, decoded binary")


def round_trip(docs: DataFrame, ranks: dict[bytes, int], batch_texts: int = 500) -> DataFrame:
    """`decode(encode(docs))` in one pass, so that only one Python process works on a task."""
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})
    there, back = _encode_batches(shared, batch_texts), _decode_batches(shared, batch_texts)
    return docs.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(lambda batches: back(there(batches)), "doc_id long, token_ids array<int>, decoded binary")


def token_digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Encode and decode every document: token count, digest of its ids, digest of the decoded bytes."""
    ranks = load_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return round_trip(docs, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Byte-level BPE token count and round-trip digests of every document."""
    return token_digests(read_documents(spark, base, "doc_id", "text"))
