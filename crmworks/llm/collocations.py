"""Phrase collocations, mined by sampling with a negative border.

A phrase can only be frequent if all its parts are. A sample of the texts
proposes parts: the words and shorter phrases that are probably frequent. One
pass over all texts then counts, exactly, every phrase whose parts were
proposed, which covers the proposals and their negative border (phrases that
were not proposed although their parts were). If a phrase from outside the
proposals turns out to be frequent, phrases built on it have not been counted
yet; they are counted in a further pass, and so on until nothing new is found.
The sample therefore decides how much is counted when, never the result.

Nearly every word of a text is frequent, so pairs of words are not proposed: the
first pass counts them all.

Tasks look parts up in a bitmap. Different parts may share a bit, which adds
phrases to count and loses none. These passes count hashes of phrases, which are
taken from the bytes of a whole chunk at once. A task sums its counts before they
travel as packed arrays, one for each range of hashes; the words of a phrase are
only written out for those that are frequent, and travel compressed, together with
phrases that start alike.

Scores need the counts of a phrase's first and of its last words. Phrases are
therefore dealt by their first word and then by their last one, which brings each
together with all its beginnings and then with all its ends.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmworks.llm.text import read_documents

#: Bytes of text that a task hashes at once; small enough for a processor's cache.
CHUNK_BYTES = 1 << 20

#: Bytes of text whose phrases a task writes out at once; each phrase is written once for them.
NAMED_BYTES = 8 << 20

#: Phrases travel in 2^NAMED_RANGE_BITS ranges of the hashes of their first two words.
NAMED_RANGE_BITS = 10

#: Bytes of phrases that a task collects before it adds up their counts.
COLLECTED_BYTES = 32 << 20

#: Words that are hashed at once.
HASHED_WORDS = 1 << 17

#: Hashes are counted in 2^RANGE_BITS ranges; within one, their next 32 bits tell them apart.
RANGE_BITS = 11

#: Hashes that a task sums up at once, or those of one range if they are more.
HASHES_AT_ONCE = 1 << 20

#: Hashes that a task collects before it adds up their counts.
COLLECTED_HASHES = 4 << 20

#: A piece ends at any of these; a word ends there and at a space or tab.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"

#: Stands between pieces; the byte occurs in no UTF-8 text.
BREAK = b"\xff"

#: Weight of a byte's place in a word's hash, relative to the place before.
PLACE = 0x9FB21C651E98DF25


def _cleaned() -> bytes:
    """Translation of single bytes: A-Z to lower case, piece ends to line feeds, tabs to spaces."""
    table = bytearray(range(256))
    for upper in range(ord("A"), ord("Z") + 1):
        table[upper] = upper + 32
    for end in PIECE_ENDS:
        table[end] = ord("\n")
    table[ord("\t")] = ord(" ")
    return bytes(table)


CLEANED = _cleaned()


def chunks_of(texts, size: int = CHUNK_BYTES) -> Iterator[bytes]:
    """The cleaned texts, joined into chunks of about `size` bytes that never cut a piece."""
    waiting, length = [], 0
    for text in texts:
        text = text.translate(CLEANED)
        start = 0
        while len(text) - start > size:
            cut = text.rfind(b"\n", start, start + size)
            cut = cut if cut > start else text.find(b"\n", start + size)
            if cut < 0:
                break
            yield text[start:cut]
            start = cut + 1
        waiting.append(text[start:])
        length += len(text) - start
        if length >= size:
            yield b"\n".join(waiting)
            waiting, length = [], 0
    if length:
        yield b"\n".join(waiting)


def joined_hash(first, second):
    """Hashes of phrases from the hashes of the part before the last word and of the last word."""
    import numpy as np

    mixed = (first * np.uint64(0x9E3779B97F4A7C15)) ^ (second + np.uint64(0x7F4A7C159E3779B9))
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(data, firsts, ends, lang: str):
    """Hashes of the words of `data` that start at `firsts` and stop before `ends`.

    Every byte counts by its place; a word's sum is a difference of running sums,
    moved back to the start of the text. Words are taken in blocks, as running
    sums need eight times the memory of the text.
    """
    import numpy as np
    import xxhash

    def powers(base, size):
        return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, base, np.uint64)]))

    codes = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)
    own = np.zeros(len(firsts), np.uint64)
    for at in range(0, len(firsts), HASHED_WORDS):
        block = slice(at, at + HASHED_WORDS)
        text = data[firsts[at]:ends[block][-1]]
        starts, stops = firsts[block] - firsts[at], ends[block] - firsts[at]
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(codes[text] * powers(PLACE, len(text) - 1), out=sums[1:])
        own[block] = (sums[stops] - sums[starts]) * powers(pow(PLACE, -1, 1 << 64), len(text) - 1)[starts]
    return joined_hash(own, np.uint64(xxhash.xxh32_intdigest(lang.encode())))


def has_bit(bitmap, hashes):
    """Whether the bit of each hash is set. `bitmap` holds a power of two of bytes."""
    import numpy as np

    bits = (len(bitmap) * 8).bit_length() - 1
    slots = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def phrase_places(chunk: bytes, lang: str, longest: int):
    """Bytes of a cleaned chunk, first bytes and ends of its words and breaks, and the phrases by length.

    Phrases are given as pairs, from one word on: the places at which phrases of
    that length start, and the hash of the phrase at every place.
    """
    import numpy as np

    data = np.frombuffer(b" " + chunk.replace(b"\n", b" " + BREAK + b" ") + b" ", np.uint8)
    inside = data != ord(" ")
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    firsts, ends = edges[::2], edges[1::2]
    of_words = word_hashes(data, firsts, ends, lang)
    lengths = [(np.flatnonzero(data[firsts] != BREAK[0]), of_words)]
    for length in range(2, longest + 1):
        starts, hashes = lengths[-1]
        starts = starts[:-1][np.diff(starts) == 1]
        longer = np.zeros(len(firsts), np.uint64)
        longer[starts] = joined_hash(hashes[starts], of_words[starts + length - 1])
        lengths.append((starts, longer))
    return data, firsts, ends, lengths


def border_counts(chunk: bytes, lang: str, longest: int, parts=None, counted=None):
    """Hashes of phrases with a number of places, as (words, hashes, n) for each length; hashes may repeat.

    Words and pairs of words count unless there is a `counted`. A longer phrase
    counts if both phrases that are one word shorter are in `parts` and were not
    both in `counted` (bitmaps; None as `parts` holds everything, as `counted`
    nothing).
    """
    import numpy as np

    lengths = phrase_places(chunk, lang, longest)[-1]
    for i, (starts, hashes) in enumerate(lengths):
        if i < 2 and counted is not None:
            continue
        if i >= 2 and parts is not None:
            shorter = lengths[i - 1][1]
            starts = starts[has_bit(parts, shorter[starts])]
            starts = starts[has_bit(parts, shorter[starts + 1])]
            if counted is not None:
                starts = starts[~(has_bit(counted, shorter[starts]) & has_bit(counted, shorter[starts + 1]))]
        yield i + 1, hashes[starts], np.ones(len(starts), np.uint8)


def named_counts(chunk: bytes, lang: str, longest: int, wanted):
    """Phrases whose hash is in the bitmap `wanted`, as (ranges, phrases, n) for each length; the first is all words.

    Ranges are those of the hash of a phrase's first two words, or of its only one.
    """
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    data, firsts, ends, lengths = phrase_places(chunk, lang, longest)
    yield np.zeros(1, np.int32), pa.array([b""]), np.array([len(lengths[0][0])])
    offsets = np.concatenate([[0], np.cumsum(ends - firsts)])
    own = pa.Array.from_buffers(pa.large_binary(), len(firsts), [None, pa.py_buffer(offsets), pa.py_buffer(data[data != ord(" ")])])
    own = own.dictionary_encode()
    words, ids = own.dictionary.cast(pa.binary()), own.indices.to_numpy()
    of_words = np.zeros(len(words), np.uint64)
    of_words[ids] = lengths[0][1]
    for i, (starts, hashes) in enumerate(lengths):
        starts = starts[has_bit(wanted, hashes[starts])]
        places = [ids[starts + j] for j in range(i + 1)]
        kinds = (max(1, len(words)),) * (i + 1)
        if kinds[0] ** (i + 1) < 1 << 63:  # one number tells a phrase's words
            keys, n = np.unique(np.ravel_multi_index(places, kinds), return_counts=True)
            places = np.unravel_index(keys, kinds)
        else:
            places, n = np.unique(np.stack(places), axis=1, return_counts=True)
        begun = joined_hash(of_words[places[0]], of_words[places[1]]) if i else of_words[places[0]]
        ranges = (begun >> np.uint64(64 - NAMED_RANGE_BITS)).astype(np.int32)
        yield ranges, pc.binary_join_element_wise(*[words.take(pa.array(p)) for p in places], b" "), n


def summed_phrases(tables, *keys: str):
    """Tables of phrases with a count `n`, as one table of the different `keys` with their sums."""
    import pyarrow as pa

    found = pa.concat_tables(tables).group_by([*keys], use_threads=False).aggregate([("n", "sum")])
    return found.select([*keys, "n_sum"]).rename_columns([*keys, "n"])


def packed_phrases(found, lang: str):
    """A table (range, phrase, n) as record batch (range, lang, size, phrases, n) with one row for each range.

    Phrases are joined by line feeds, which no word holds, and compressed; `size`
    is their length before.
    """
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    found = found.sort_by("range").combine_chunks()
    kinds, firsts = np.unique(found["range"].to_numpy(), return_index=True)
    ends = pa.array(np.append(firsts, len(found)), pa.int32())
    texts = pc.binary_join(pa.ListArray.from_arrays(ends, pa.concat_arrays(found["phrase"].chunks)), b"\n").to_pylist()
    counts = [own.tobytes() for own in np.split(found["n"].to_numpy().astype("<u4"), firsts[1:])]
    return pa.RecordBatch.from_arrays(
        [pa.array(kinds), pa.repeat(lang, len(kinds)), pa.array([len(text) for text in texts], pa.int32()),
         *(pa.array([pa.compress(own, "zstd", asbytes=True) for own in column], pa.binary()) for column in (texts, counts))],
        ["range", "lang", "size", "phrases", "n"])


def unpacked_phrases(rows):
    """Table (lang, phrase, n) of the phrases in some rows of `packed_phrases`, without their ranges."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    langs, sizes, texts, counts = zip(*rows)
    own = pc.split_pattern(pa.array([pa.decompress(text, size, "zstd", asbytes=True) if size else b""
                                     for text, size in zip(texts, sizes)], pa.large_binary()), b"\n")
    lengths = pc.list_value_length(own).to_numpy()
    n = b"".join(pa.decompress(count, 4 * int(length), "zstd", asbytes=True) for count, length in zip(counts, lengths))
    return pa.table({"lang": pa.array(langs).take(pa.array(np.repeat(np.arange(len(langs)), lengths))),
                     "phrase": own.flatten(), "n": pa.array(np.frombuffer(n, "<u4").astype(np.int64))})


def _over_chunks(docs: DataFrame, found, schema: str, size: int) -> DataFrame:
    """The record batches that `found` makes of a task's chunks of `docs` (text, lang), given with their languages."""
    def chunks(batches):
        texts, waiting = defaultdict(list), 0
        for whole in batches:
            for start in range(0, len(whole), 200):
                batch = whole.slice(start, 200)
                for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    texts[lang].append(text)
                    waiting += len(text)
                if waiting >= size:
                    yield from ((chunk, lang) for lang, own in texts.items() for chunk in chunks_of(own, size))
                    texts, waiting = defaultdict(list), 0
        yield from ((chunk, lang) for lang, own in texts.items() for chunk in chunks_of(own, size))

    rows = docs.select(F.coalesce(F.col("text").cast("binary"), F.lit(b"")), F.coalesce("lang", F.lit("und")))
    return rows.mapInArrow(lambda batches: found(chunks(batches)), schema)


def summed_counts(hashes, n, least: int):
    """Different `hashes`, sorted, with the sums of their counts, each count ending at `least`.

    Hashes give up their last bits to the counts, so that plain numbers are sorted.
    """
    import numpy as np

    low = np.uint64((1 << max(32 - RANGE_BITS, int(least).bit_length())) - 1)
    keys = (hashes & ~low) | np.minimum(n, least).astype(np.uint64)
    keys.sort()
    own = keys & ~low
    firsts = np.flatnonzero(np.append(True, own[1:] != own[:-1])[:len(own)])
    return own[firsts], np.add.reduceat(keys & low, firsts) if len(firsts) else keys


def packed_counts(hashes, n, least: int):
    """Sorted `hashes` with their counts, as (range, 32 bits of each hash, counts), one row for each range.

    Counts end at `least`: a sum reaches it with them if it does without.
    """
    import numpy as np
    import pyarrow as pa

    ranges = (hashes >> np.uint64(64 - RANGE_BITS)).astype(np.int32)
    kinds, firsts = np.unique(ranges, return_index=True)
    ends = np.append(firsts, len(hashes))
    bits = (hashes >> np.uint64(32 - RANGE_BITS)).astype("<u4")
    n = np.minimum(n, least).astype(np.min_scalar_type(least))

    def cut(values):
        offsets = pa.py_buffer((ends * values.itemsize).astype(np.int32))
        return pa.Array.from_buffers(pa.binary(), len(kinds), [None, offsets, pa.py_buffer(values)])

    return pa.array(kinds), cut(bits), cut(n)


def frequent_bitmaps(docs: DataFrame, count, least: int, longest: int, bits: int):
    """Bitmaps of the phrases that `count` finds at least `least` times: all, and those of fewer than `longest` words.

    The driver receives their parts, one for each range of hashes, so at most
    two bitmaps whatever the number of phrases.
    """
    import numpy as np

    def packed(chunks):
        import pyarrow as pa

        waiting, size = {True: [], False: []}, 0

        def sums():
            for short, own in waiting.items():
                if own:
                    waiting[short] = [summed_counts(*(np.concatenate(part) for part in zip(*own)), least)]
            return sum(len(own[0][0]) for own in waiting.values() if own)

        def results():
            for short, own in waiting.items():
                for hashes, n in own:
                    ranges, bits_of, counts = packed_counts(hashes, n, least)
                    yield pa.RecordBatch.from_arrays([ranges, pa.array([short] * len(ranges), pa.bool_()), bits_of, counts],
                                                     ["range", "short", "hashes", "n"])
                waiting[short] = []

        for chunk, lang in chunks:
            for words, hashes, n in count(chunk, lang):
                if len(hashes):
                    waiting[words < longest].append((hashes, n))
                    size += len(hashes)
            if size >= COLLECTED_HASHES:
                size = sums()
                if size >= COLLECTED_HASHES // 2:
                    yield from results()
                    size = 0
        sums()
        yield from results()

    def summed(batches):
        waiting, hashes, last = [], 0, None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[0] != last and hashes >= HASHES_AT_ONCE:
                    yield from bitmap_blocks(waiting)
                    waiting, hashes = [], 0
                waiting.append(row)
                hashes += len(row[2]) // 4
                last = row[0]
        if waiting:
            yield from bitmap_blocks(waiting)

    def bitmap_blocks(rows):
        """Blocks of both bitmaps from all rows of some ranges."""
        import pyarrow as pa

        for parts in (True, False):
            chosen = [row for row in rows if row[1] == parts]
            hashes = np.repeat(np.array([row[0] for row in chosen], np.uint64) << np.uint64(64 - RANGE_BITS), [len(row[2]) // 4 for row in chosen]) \
                | np.frombuffer(b"".join([row[2] for row in chosen]), "<u4").astype(np.uint64) << np.uint64(32 - RANGE_BITS)
            found, n = summed_counts(hashes, np.frombuffer(b"".join([row[3] for row in chosen]), np.min_scalar_type(least)), least)
            slots = np.unique(found[n >= least] >> np.uint64(64 - bits)).astype(np.int64)
            blocks, firsts = np.unique(slots // (8 * block), return_index=True)
            maps = []
            for own in np.split(slots, firsts[1:]) if len(slots) else []:
                flags = np.zeros(8 * block, bool)
                flags[own % (8 * block)] = True
                maps.append(np.packbits(flags, bitorder="little").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(blocks), pa.array([parts] * len(maps), pa.bool_()), pa.array(maps, pa.binary())],
                                             ["block", "parts", "bits"])

    block = 1 << max(0, bits - RANGE_BITS - 3)  # bytes of a bitmap that belong to one range
    found = _over_chunks(docs, packed, "range int, short boolean, hashes binary, n binary", CHUNK_BYTES) \
        .repartition("range").sortWithinPartitions("range").mapInArrow(summed, "block long, parts boolean, bits binary")
    whole, parts = np.zeros(1 << (bits - 3), np.uint8), np.zeros(1 << (bits - 3), np.uint8)
    for row in found.collect():
        for bitmap in (whole, parts) if row.parts else (whole,):
            bitmap[row.block * block:(row.block + 1) * block] |= np.frombuffer(row.bits, np.uint8)
    return whole, parts


def named_phrases(docs: DataFrame, longest: int, wanted, least: int = 1) -> DataFrame:
    """Phrases with at least `least` places whose hash is in the bitmap `wanted`, as (lang, words, phrase, n).

    A phrase of no words counts all words of its language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def named(chunks):
        import pyarrow as pa

        waiting, size = defaultdict(list), 0
        for chunk, lang in chunks:
            for ranges, phrases, n in named_counts(chunk, lang, longest, shared.value):
                waiting[lang].append(pa.table({"range": ranges, "phrase": phrases, "n": n}))
                size += waiting[lang][-1].nbytes
            if size >= COLLECTED_BYTES:
                waiting.update({lang: [summed_phrases(own, "range", "phrase")] for lang, own in waiting.items()})
                size = sum(own[0].nbytes for own in waiting.values())
                if size >= COLLECTED_BYTES // 2:
                    yield from (packed_phrases(own[0], lang) for lang, own in waiting.items())
                    waiting, size = defaultdict(list), 0
        yield from (packed_phrases(summed_phrases(own, "range", "phrase"), lang) for lang, own in waiting.items())

    def frequent(tables):
        """Record batches of the frequent phrases of a range."""
        import pyarrow as pa
        import pyarrow.compute as pc

        found = summed_phrases(tables, "lang", "phrase")
        words = pc.if_else(pc.equal(found["phrase"], b""), 0, pc.add(pc.count_substring(found["phrase"], b" "), 1))
        rows = pa.table({"lang": found["lang"], "words": words.cast(pa.int32()), "phrase": found["phrase"].cast(pa.string()), "n": found["n"]})
        return rows.filter(pc.or_(pc.greater_equal(found["n"], least), pc.equal(words, 0))).to_batches(max_chunksize=1 << 16)

    def summed(batches):
        rows, tables, waiting, size, last = [], [], 0, 0, None
        for batch in batches:
            for of_range, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if of_range != last and rows:
                    yield from frequent([*tables, unpacked_phrases(rows)])
                    rows, tables, waiting, size = [], [], 0, 0
                elif waiting >= max(COLLECTED_BYTES, size):  # as much has come as the sums hold
                    tables = [summed_phrases([*tables, unpacked_phrases(rows)], "lang", "phrase")]
                    rows, waiting, size = [], 0, tables[0].nbytes
                rows.append(row)
                waiting += row[1]
                last = of_range
        if rows:
            yield from frequent([*tables, unpacked_phrases(rows)])

    return _over_chunks(docs, named, "range int, lang string, size int, phrases binary, n binary", NAMED_BYTES) \
        .repartition("range").sortWithinPartitions("range").mapInArrow(summed, "lang string, words int, phrase string, n long")


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10, sample_share: float = 0.1,
                     sample_least: int = 2, bits: int = 27, seed: int = 11) -> DataFrame:
    """All phrases of up to `longest` words with at least `least` places, and the words per language.

    `docs` has text and lang; other columns are ignored. Returns (lang, words,
    phrase, n); the row of a language with 0 words holds the number of all its
    words. `sample_share` of the rows propose parts seen `sample_least` times.
    Passes count hashes, which are small to shuffle; two phrases with one hash can
    only be counted too high. A last pass therefore counts the phrases found by
    their words, so that the result is exact. It runs when the result is read.
    """
    def pass_over(rows, size, least, parts=None, counted=None):
        shared = docs.sparkSession.sparkContext.broadcast((parts, counted))
        return frequent_bitmaps(rows, lambda chunk, lang: border_counts(chunk, lang, size, *shared.value), least, longest, bits)

    parts = pass_over(docs.sample(sample_share, seed), longest - 1, sample_least)[1]
    counted, wanted = None, 0
    while True:
        new, new_parts = pass_over(docs, longest, least, parts, counted)
        wanted = wanted | new
        grown = parts | new_parts
        if (grown == parts).all():  # no frequent phrase from outside the proposals: nothing was missed
            break
        parts, counted = grown, parts
    return named_phrases(docs, longest, wanted, least)


def with_part_counts(found: DataFrame, sizes: range, side: str) -> DataFrame:
    """`found` with the places of each phrase's first (`side` is left) or last (right) words, for `sizes` from 1 on.

    They are columns like left1 and left2. The column `outer` rises to the places
    of the most frequent phrase that has one word more on the other side. Phrases
    with still more words around it cannot have more places.
    """
    parts = {f"part{k}": F.substring_index("phrase", " ", k if side == "left" else -k) for k in sizes}
    rows = found.withColumns(parts).repartition("lang", "part1")
    for k in reversed(sizes):  # the first sort serves all
        alike = Window.partitionBy("lang", *[f"part{j}" for j in range(1, k + 1)])

        def places(size):
            return F.max(F.when(F.col("words") == size, F.col("n"))).over(alike)

        rows = rows.withColumns({f"{side}{k}": places(k), "outer": F.greatest("outer", F.when(F.col("words") == k, places(k + 1)))})
    return rows.drop(*parts)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, inside_percent: int = 50, top: int = 2_000,
                 **options) -> DataFrame:
    """The strongest collocations of every language.

    `docs` has text and lang; other columns are ignored. Texts are lower-cased
    (A-Z) and cut into pieces at punctuation and line ends; phrases of 2 to
    `longest` words lie within a piece. A phrase with `a` places, cut in two parts
    with `l` and `r` places, scores floor(1,000,000 a a / (l r)); its weakest cut
    counts, the earliest among equals. A phrase goes if a longer one that holds
    it has at least `inside_percent` of its places. Returns the first `top` of each
    language by score, places and phrase: lang, rank, phrase, a, l, r, n (words of
    the language) and score. NULL and empty texts hold no words; a NULL language
    is `und`. An empty table gives no rows.
    """
    found = frequent_phrases(docs, longest, least, **options).withColumn("outer", F.lit(None).cast("long"))
    sizes = range(1, max(longest, 2))
    for side in ("left", "right"):
        found = with_part_counts(found, sizes, side)

    def cut(k):
        """Score of a phrase that is cut after its first `k` words."""
        a, l, r = F.col("n"), F.col(f"left{k}"), F.get(F.array(*[f"right{j}" for j in sizes]), F.col("words") - k - 1)
        wide = [c.cast("decimal(16,0)") for c in (a, l, r)]
        over = wide[0] * wide[0] * F.lit(1_000_000).cast("decimal(7,0)")
        score = F.call_function("div", over, wide[1] * wide[2])
        return F.when(F.col("words") > k, F.struct(score.alias("score"), F.lit(k).alias("k"), l.alias("l"), r.alias("r")))

    kept = found.where((F.col("words") == 0) | (F.col("words") > 1) & (
        F.col("outer").isNull() | (F.col("outer") * 100 < F.col("n") * inside_percent)))
    scored = kept.select("lang", "words", "phrase", F.col("n").alias("a"), F.array_min(F.array(*map(cut, sizes))).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.col("words") > 0, F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    best = scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top + 1)  # the first is all words
    return best.withColumn("total", F.first("a").over(order)).where("words > 0").select(
        "lang", (F.col("place") - 1).cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest collocations of every language of the corpus."""
    return collocations(read_documents(spark, base, "text", "lang"))
