"""Language identification as inference of a multilingual mixture.

A model holds, for every language, the probabilities of hashed character
trigrams, learned from labelled documents. A text is a mixture of languages,
word by word: expectation-maximisation estimates the share of each language
from the words' trigram likelihoods. A language joins the set only if it raises
the log-likelihood by more than half the logarithm of the number of words, and
the language with the largest share is the document's.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmworks.llm.text import fold, read_documents

#: Number of hash buckets for trigrams; the model has so many numbers for each language.
BUCKETS = 1 << 15

UNDETERMINED = "und"


def word_trigrams(texts: Iterable[str | None]):
    """Trigram buckets of all words of `texts`, each word's first position, and words per text.

    Words are runs of letters, in lower case. Every letter gives one trigram,
    with its neighbours in the word or a mark for the word's edge.
    """
    import numpy as np

    lowered = [(t or "").lower() for t in texts]
    codes = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    kinds = _letters()
    letter = kinds[codes]
    marked = np.where(letter, codes, 0).astype(np.uint32)
    at = np.flatnonzero(letter)
    grams = marked[at - 1] * np.uint32(0x9E3779B1) ^ marked[at] * np.uint32(0x85EBCA77) ^ marked[at + 1] * np.uint32(0xC2B2AE3D)
    grams = (grams * np.uint32(0x27D4EB2F)) >> np.uint32(17)
    begins = ~letter[at - 1]
    ends = np.cumsum([len(t) + 1 for t in lowered])
    words_before = np.searchsorted(at[begins], np.concatenate([[0], ends]), side="left")
    return grams, np.flatnonzero(begins), np.diff(words_before)


def _letters(table=[]):
    """Whether each code point is a letter; built once in a process."""
    if not table:
        import numpy as np

        table.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    return table[0]


@dataclass
class LanguageModel:
    """Log-probability of every trigram bucket (rows) in every language (columns)."""

    languages: list[str]
    log_probs: object

    def word_likelihoods(self, texts):
        """Log-likelihood of each word in each language, and words per text."""
        import numpy as np

        grams, firsts, words = word_trigrams(texts)
        if not len(firsts):
            return np.zeros((0, len(self.languages)), np.float32), words
        return np.add.reduceat(self.log_probs[grams], firsts, axis=0), words

    def predict(self, texts) -> list[tuple[str, float, dict[str, float]]]:
        """Language, its share, and the shares of all languages found, for each text."""
        likelihoods, words = self.word_likelihoods(texts)
        out, start = [], 0
        for n in words:
            shares = language_shares(likelihoods[start:start + n]) if n else {}
            start += n
            found = {self.languages[i]: share for i, share in shares.items()}
            best = min(found, key=lambda name: (-found[name], name), default=UNDETERMINED)
            out.append((best, found.get(best, 0.0), found))
        return out

    def fits(self, texts, room: float = 2.0) -> list[bool]:
        """Whether the words of each text fit the languages found in it, one or several.

        The mean log-likelihood of a trigram may lie `room` below what the least
        regular language gives its own texts, and further below in short texts,
        where it varies more. Texts without a letter fit nothing.
        """
        import numpy as np

        grams, firsts, words = word_trigrams(texts)
        if not len(firsts):
            return [False] * len(texts)
        likelihoods = np.add.reduceat(self.log_probs[grams], firsts, axis=0)
        sizes = np.diff(np.append(firsts, len(grams)))
        least = (np.exp(self.log_probs) * self.log_probs).sum(axis=0).min() - room
        out, start = [], 0
        for n in words:
            own, size = likelihoods[start:start + n], sizes[start:start + n].sum()
            start += n
            if not n:
                out.append(False)
                continue
            shares = language_shares(own)
            top = own.max(axis=1)
            mixture = np.exp((own[:, list(shares)] - top[:, None]).astype(np.float64)) @ list(shares.values())
            found = np.log(np.maximum(mixture, 1e-300)).sum() + top.sum(dtype=np.float64)
            out.append(bool(found >= size * least - 6 * room * np.sqrt(size)))
        return out


def language_shares(likelihoods, rounds: int = 30) -> dict[int, float]:
    """Languages of one text and their shares, from word log-likelihoods (words x languages).

    Starts from the best single language and adds, one at a time, the language
    that raises the mixture's log-likelihood most, as long as the gain exceeds
    the penalty of half log(words).
    """
    import numpy as np

    n, count = likelihoods.shape
    top = likelihoods.max(axis=1)
    totals = likelihoods.sum(axis=0, dtype=np.float64)
    chosen = [int(totals.argmax())]
    score, shares = totals[chosen[0]], np.ones(1)
    penalty = 0.5 * np.log(n) + 1e-9
    if count == 1 or top.sum(dtype=np.float64) - score <= penalty:  # no mixture can gain more
        return {chosen[0]: 1.0}
    relative = np.exp((likelihoods - top[:, None]).astype(np.float64))

    def fit(columns):
        own = relative[:, columns]
        weights = np.full(len(columns), 1 / len(columns))
        for _ in range(rounds):
            joint = own * weights
            new = (joint / np.maximum(joint.sum(axis=1, keepdims=True), 1e-300)).mean(axis=0)
            done = np.abs(new - weights).max() < 1e-4
            weights = new
            if done:
                break
        return np.log(np.maximum(own @ weights, 1e-300)).sum() + top.sum(dtype=np.float64), weights

    while len(chosen) < count:
        rest = [i for i in range(count) if i not in chosen]
        # a new language's gain is at most what its own words would gain; try the most promising one
        mixture = np.maximum(relative[:, chosen] @ shares, 1e-300)
        added = max(rest, key=lambda i: np.log(np.maximum(1, relative[:, i] / mixture)).sum())
        new_score, new_shares = fit([*chosen, added])
        if new_score - score <= penalty:
            break
        chosen, score, shares = [*chosen, added], new_score, new_shares
    return {i: float(s) for i, s in zip(chosen, shares)}


def train(labelled: DataFrame, documents_per_language: int = 3_000) -> LanguageModel:
    """Learn trigram probabilities from (doc_id, text, lang) rows.

    About `documents_per_language` documents of each language are used, chosen
    by a hash of their id; all are, if there are fewer. Rows without a language
    or text are ignored.
    """
    import numpy as np

    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    share = F.lit(0.0)
    for name in languages:
        share = F.when(F.col("lang") == name, min(1.0, documents_per_language / counts[name])).otherwise(share)
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 20)) < share * (1 << 20))
    number = {name: i for i, name in enumerate(languages)}

    def count_trigrams(batches):
        import pyarrow as pa

        seen = np.zeros((len(number), BUCKETS), np.int64)
        for batch in batches:
            langs = np.array([number[x] for x in batch.column(1).to_pylist()])
            texts = batch.column(0).to_pylist()
            for i in set(langs.tolist()):
                grams = word_trigrams([t for t, x in zip(texts, langs) if x == i])[0]
                seen[i] += np.bincount(grams, minlength=BUCKETS)
        lang, bucket = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(lang.astype(np.int32)), pa.array(bucket.astype(np.int32)),
                                          pa.array(seen[lang, bucket])], ["lang", "bucket", "n"])

    totals = np.full((BUCKETS, len(languages)), 0.5)
    for r in (chosen.select("text", "lang").mapInArrow(count_trigrams, "lang int, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect()):
        totals[r["bucket"], r["lang"]] += r["n"]
    return LanguageModel(languages, np.log(totals / totals.sum(axis=0)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, batch_texts: int = 500) -> DataFrame:
    """Language of every row of `docs`, from the whole text alone.

    `docs` has doc_id and text; other columns are ignored. Returns doc_id,
    lang_pred, score (share of the text's words in that language, 0 to 1) and
    languages (shares of all languages found). NULL texts and texts without a
    letter are `und` with score 0, as is everything if the model knows no
    language. Ties go to the first name.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.log_probs))

    def of_batches(batches):
        import pyarrow as pa

        own = LanguageModel(*shared.value)
        for whole in batches:
            for start in range(0, len(whole), batch_texts):
                batch = whole.slice(start, batch_texts)
                found = own.predict(batch.column(1).to_pylist()) if own.languages else \
                    [(UNDETERMINED, 0.0, {})] * len(batch)
                names, scores, shares = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(names), pa.array(scores, pa.float64()),
                     pa.array([list(s.items()) for s in shares], pa.map_(pa.string(), pa.float64()))],
                    ["doc_id", "lang_pred", "score", "languages"])

    return docs.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(of_batches, "doc_id long, lang_pred string, score double, languages map<string,double>")


def with_known_language(docs: DataFrame, batch_texts: int = 500) -> DataFrame:
    """Documents written in the labelled languages, one or several, with the columns of `docs`.

    Learns from the labelled rows of `docs`. A document goes if it has no letter,
    or if its words fit no mixture of the learned languages.
    """
    model = train(docs.select("doc_id", "text", "lang"))
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.log_probs))
    text = docs.columns.index("text")

    def kept(batches):
        import pyarrow as pa

        own = LanguageModel(*shared.value)
        for whole in batches:
            for start in range(0, len(whole) if own.languages else 0, batch_texts):
                batch = whole.slice(start, batch_texts)
                yield batch.filter(pa.array(own.fits(batch.column(text).to_pylist()), pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_documents(spark, base, "doc_id", "text", "lang")
    model = train(docs.where(fold(F.col("doc_id")) != 0))
    return identify(docs, model).select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"),
                                        "lang_pred", "score", "languages")
