"""Token ids of a corpus in files that give access to any single token.

A file holds the ids of many documents as directly addressable codes. An id is
cut into 8-bit chunks, lowest first. Level 0 has the first chunk of every id,
level 1 the second chunk of those ids that have one, and so on. A bitmap beside
each level marks the ids that continue, and a directory holds the number of
marks before every block of 512, so the place of an id's next chunk is found
without decoding what comes before it.

Layout, little-endian: `TOKS`, levels (4 bytes), documents and ids (8 bytes each);
document ids and the end of each document in ids (8 bytes each); then for each
level its size (8 bytes), chunks, bitmap and directory (8 bytes an entry). A line
feed ends the file.

Files are written and read through Spark, so they can lie in any storage that
Spark reaches.
"""

from __future__ import annotations

import os
import string
import struct
import unicodedata
import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmworks.llm.text import read_documents
from crmworks.session import cut_lineage, shared_dir

TOKENIZER_FILE = "word_bpe_49k.json"

#: Marks counted by one entry of a rank directory.
BLOCK = 512

#: Stands for a NULL document id in a file.
NO_ID = -(1 << 63)


def pack_tokens(doc_ids, ends, ids) -> bytes:
    """File content for documents whose ids stand one after another in `ids`, each up to its end."""
    import numpy as np

    rest = np.asarray(ids, np.uint32)
    levels = []
    while len(rest) or not levels:
        chunks = (rest & 255).astype(np.uint8)
        rest = rest >> 8
        more = rest > 0
        marks = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.int64) if len(more) else np.zeros(0, np.int64)
        directory = np.cumsum(marks) - marks
        levels.append(struct.pack("<q", len(chunks)) + chunks.tobytes() + np.packbits(more, bitorder="little").tobytes()
                      + directory.astype("<i8").tobytes())
        rest = rest[more]
    return b"".join([b"TOKS", struct.pack("<iqq", len(levels), len(doc_ids), len(ids)),
                     np.asarray(doc_ids, "<i8").tobytes(), np.asarray(ends, "<i8").tobytes(), *levels])


class TokenFile:
    """Reads single tokens, or all, from the content of a file."""

    def __init__(self, content: bytes):
        import numpy as np

        if content[:4] != b"TOKS":
            raise ValueError("not a token file")
        levels, docs, self.size = struct.unpack_from("<iqq", content, 4)
        self.doc_ids = np.frombuffer(content, "<i8", docs, 24)
        self.ends = np.frombuffer(content, "<i8", docs, 24 + 8 * docs)
        self.levels, at = [], 24 + 16 * docs
        for _ in range(levels):
            n, = struct.unpack_from("<q", content, at)
            at += 8
            parts = []
            for kind, count in (("u1", n), ("u1", -(-n // 8)), ("<i8", -(-n // BLOCK))):
                parts.append(np.frombuffer(content, kind, count, at))
                at += parts[-1].nbytes
            self.levels.append(parts)

    def __getitem__(self, i: int) -> int:
        """The id at position `i`, read from at most one block of each level."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        value = 0
        for level, (chunks, bits, directory) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * level
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            start = i // BLOCK * BLOCK
            inside = int.from_bytes(bits[start // 8:i // 8 + 1].tobytes(), "little") & ((1 << (i - start)) - 1)
            i = int(directory[i // BLOCK]) + inside.bit_count()
        return value

    def all(self):
        """All ids of the file in order."""
        import numpy as np

        values = np.zeros(0, np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            own = chunks.astype(np.uint32)
            own[np.unpackbits(bits, count=len(chunks), bitorder="little").view(bool)] += values << 8
            values = own
        return values


class WordTokenizer:
    """Ids of whole texts from a tokenizer that ignores case and never joins characters across white space.

    Each different run between spaces or line feeds goes through the tokenizer
    once, without the punctuation after it, and is remembered, up to a fixed
    number. The runs of many texts are numbered together, so that only different
    ones are looked up.
    """

    def __init__(self, definition: str, remembered: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _spaced(text: str) -> str:
        # The tokenizer lower-cases a final sigma like any other, and special tokens only count as written.
        if "<|" not in text:
            lowered = text.replace("\u03a3", "\u03c3").lower()
            # It composes letters before lower-casing them: J with a caron stays two characters, j with a caron becomes one.
            if text.isascii() or unicodedata.is_normalized("NFC", text) and unicodedata.is_normalized("NFC", lowered):
                text = lowered
        return text.replace("\n", " ")

    def encode(self, texts) -> list[bytes]:
        """Ids of every text as little-endian 32-bit integers."""
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        texts = pc.split_pattern(pa.array([self._spaced(t) for t in texts], pa.large_string()), " ")
        runs = texts.flatten().dictionary_encode()
        every = runs.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) + len(every) > self.remembered:
            self.known = {}
        known = self.known
        ended, alone = {}, set()
        for run in every:
            if run not in known:
                word = run.rstrip(string.punctuation)
                # Other letters may be taken apart into a letter and a mark, which joins the punctuation.
                if word != run and word and word[-1].isascii() and word[-1].isalnum() and "<|" not in run:
                    ended[run] = word, run[len(word):]
                    alone.update(ended[run])
                else:
                    alone.add(run)
        new = [run for run in alone if run not in known]
        for run, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            known[run] = struct.pack(f"<{len(found.ids)}I", *found.ids)
        for run, (word, marks) in ended.items():
            known[run] = known[word] + known[marks]
        found = [known[run] for run in every]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        places = runs.indices.to_numpy()
        n = sizes[places]
        ends = np.concatenate([[0], np.cumsum(n)])
        moved = (np.cumsum(sizes) - sizes)[places] - ends[:-1]  # from an id's place in the texts to that among the different runs
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(moved, n) + np.arange(ends[-1])].tobytes()
        cuts = (4 * ends[texts.offsets.to_numpy()]).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int = 1, file_tokens: int = 2_000_000,
                 batch_texts: int = 500) -> None:
    """Encode every whole text and write the ids in ascending order of doc_id to new files under `path`.

    `docs` has doc_id and text; other columns are ignored. `definition` is a
    tokenizer in the JSON form of the tokenizers library; `end_id` follows every
    document. A NULL text counts as empty. Rows without a doc_id come first;
    rows with the same doc_id follow one another in the order of their texts. A
    file is closed once it has `file_tokens` ids, so documents are never split.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def files(batches):
        import numpy as np
        import pyarrow as pa

        kept = shared.value  # lives as long as the worker process
        if "tokenizer" not in kept:
            kept["tokenizer"] = WordTokenizer(kept["definition"])
        end = struct.pack("<I", end_id)
        doc_ids, parts, size = [], [], 0

        def closed():
            ends = np.cumsum([len(p) // 4 for p in parts])
            content = pack_tokens([NO_ID if d is None else d for d in doc_ids], ends, np.frombuffer(b"".join(parts), "<u4"))
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

        for whole in batches:
            for start in range(0, len(whole), batch_texts):
                batch = whole.slice(start, batch_texts)
                ids = kept["tokenizer"].encode(t or "" for t in batch.column(1).to_pylist())
                for doc_id, own in zip(batch.column(0).to_pylist(), ids):
                    doc_ids.append(doc_id)
                    parts.append(own + end)
                    size += len(own) // 4 + 1
                    if size >= file_tokens:
                        yield closed()
                        doc_ids, parts, size = [], [], 0
        if parts:
            yield closed()

    # the text writer copies bytes as they are and works on every storage; one row makes one file
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(files, "content binary").select(F.col("content").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).text(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files under `path`: doc_id, start, n_tokens and ids_crc32.

    `start` counts the ids of all documents before it, over all files;
    `ids_crc32` is the CRC-32 of the document's ids as little-endian unsigned
    32-bit integers.
    """

    def documents(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                if not len(content.as_buffer()):
                    continue  # Spark writes one empty file for an empty table
                tokens = TokenFile(content.as_buffer())
                starts = np.concatenate([[0], tokens.ends[:-1]])
                raw = memoryview(tokens.all().astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts.tolist(), tokens.ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file] * len(sums)), pa.array(tokens.doc_ids, mask=tokens.doc_ids == NO_ID), pa.array(starts),
                     pa.array(tokens.ends - starts), pa.array(sums, pa.int64())],
                    ["file", "doc_id", "start", "n_tokens", "ids_crc32"])

    read = cut_lineage(spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(
        documents, "file string, doc_id long, start long, n_tokens long, ids_crc32 long"))
    earlier = Window.orderBy(F.col("first_id").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = read.groupBy("file").agg(F.min("doc_id").alias("least_id"), F.count("doc_id").alias("known"), F.count(F.lit(1)).alias("n"),
                                     F.sum("n_tokens").alias("size")) \
        .withColumn("first_id", F.when(F.col("known") == F.col("n"), F.col("least_id"))) \
        .select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return read.join(files, "file").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def stored_tokens(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token ids of all documents to addressable files and list what the files hold."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    path = shared_dir(spark, "tokens")
    write_tokens(read_documents(spark, base, "doc_id", "text"), path, definition)
    return read_tokens(spark, path)
