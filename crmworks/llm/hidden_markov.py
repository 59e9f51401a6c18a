"""Language-model scores from a hidden Markov model over word endings.

A text is a sequence of words and an end mark. Latent states follow one another
with trained probabilities and emit the class of the next word, given by a hash
of its last three bytes; the word then follows from its class by its count in
the corpus. States thus learn which endings go together, while every word of
the corpus keeps a probability of its own.

Baum-Welch training reads all training texts whole, round after round, until
their likelihood stops rising. Each task sums expected transitions and emissions
over its texts, and Spark sums them over all tasks. Scoring runs the scaled forward recursion over whole texts.
Frequent words (a bounded number) are looked up in memory; the others are joined
with the table of all word counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmworks.llm.text import fold, read_documents
from crmworks.session import cut_lineage

#: Classes of word endings; the end of a text is one more.
CLASSES = 1024


@dataclass
class StateModel:
    """Probabilities of the first state, of the next state, and of each class in a state."""

    first: object
    step: object
    emit: object

    @classmethod
    def start(cls, states: int) -> StateModel:
        """Nearly equal states, told apart by fixed random numbers."""
        import numpy as np

        rng = np.random.default_rng(11)
        step = np.eye(states) * 4 + 1
        emit = rng.uniform(0.5, 1.5, (states, CLASSES + 1))
        return cls(np.full(states, 1 / states), step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))

    def expected_counts(self, texts, run_words: int = 500):
        """Expected first states, transitions and emissions of class sequences, as one flat array, and their log10 likelihood.

        Sequences are cut into runs of at most `run_words`, so that all of them
        advance side by side. Nothing is lost at the cuts: the product of each
        run's steps gives the states in which its neighbours leave and meet it.
        """
        import numpy as np

        states = len(self.first)
        lengths = np.array([len(t) for t in texts])
        in_text = -(-lengths // run_words)
        runs = in_text.sum()
        nth = np.arange(runs) - np.repeat(np.cumsum(in_text) - in_text, in_text)
        size = np.minimum(run_words, np.repeat(lengths, in_text) - nth * run_words)
        # place of the t-th symbol of a run: symbols at the same t lie together, longest run first
        order = np.argsort(-size, kind="stable")
        rank = np.empty(runs, int)
        rank[order] = np.arange(runs)
        active = np.searchsorted(-size[order], -np.arange(size.max()), "left")
        offset = np.cumsum(active) - active
        at = offset[np.arange(lengths.sum()) - np.repeat(np.cumsum(size) - size, size)] + np.repeat(rank, size)
        symbols = np.empty(len(at), int)
        symbols[at] = np.concatenate(texts)
        seen = np.ascontiguousarray(self.emit.T)[symbols]
        times = list(zip(offset.tolist(), active.tolist()))

        enter, leave = self.join_runs(seen, times, np.flatnonzero(np.repeat(in_text > 1, in_text)), nth, size, rank)
        alpha, scale = np.empty_like(seen), np.empty((len(seen), 1))
        now = enter[order]
        for t, (o, n) in enumerate(times):
            now = (now[:n] @ self.step if t else now) * seen[o:o + n]
            scale[o:o + n] = now.sum(axis=1, keepdims=True)
            alpha[o:o + n] = now = now / scale[o:o + n]
        ends = alpha[offset[size - 1] + rank]
        beta = (leave / (ends * leave).sum(axis=1, keepdims=True))[order]
        steps = np.zeros((states, states))
        for t in range(len(times) - 1, -1, -1):
            o, n = times[t]
            ahead = seen[o:o + n] * beta[:n] / scale[o:o + n]
            alpha[o:o + n] *= beta[:n]  # from here on the probability of each state
            if t:
                steps += alpha[times[t - 1][0]:][:n].T @ ahead
                beta[:n] = ahead @ self.step.T
        later = np.flatnonzero(nth)
        steps += ends[later - 1].T @ ahead[rank[later]]
        emitted = [np.bincount(symbols, alpha[:, s], CLASSES + 1) for s in range(states)]
        first = alpha[rank[nth == 0]].sum(axis=0)
        return np.concatenate([first, (steps * self.step).ravel(), *emitted]), np.log10(scale).sum()

    def join_runs(self, seen, times, cut, nth, size, rank):
        """State probabilities on entering each run, and the weight of what follows by the state it is left in.

        `cut` lists the runs of sequences that have more than one.
        """
        import numpy as np

        states = len(self.first)
        enter, leave = np.tile(self.first, (len(nth), 1)), np.ones((len(nth), states))
        if not len(cut):
            return enter, leave
        cut_order = cut[np.argsort(rank[cut])]
        places, sizes = rank[cut_order], size[cut_order]
        through = np.tile(np.eye(states), (len(cut), 1, 1))  # from the state of the first symbol to that of the last
        for t, (o, _) in enumerate(times):
            n = np.searchsorted(-sizes, -t, "left")
            if t:
                through[:n] = (through[:n].reshape(-1, states) @ self.step).reshape(-1, states, states)
            through[:n] *= seen[o + places[:n], None]
            if t % 16 == 15:
                through[:n] /= through[:n].sum(axis=(1, 2), keepdims=True)
        through = dict(zip(cut_order.tolist(), through))
        for r in cut[nth[cut] > 0].tolist():
            now = enter[r - 1] @ through[r - 1]
            enter[r] = now / now.sum() @ self.step
        for r in cut[nth[cut] > 0][::-1].tolist():
            before = self.step @ (through[r] @ leave[r])
            leave[r - 1] = before / before.sum()
        return enter, leave

    @classmethod
    def from_counts(cls, counts, states: int) -> StateModel:
        """Most likely probabilities for expected counts, smoothed a little."""
        first, step, emit = counts[:states], counts[states:states * (states + 1)], counts[states * (states + 1):]
        parts = [first + 0.1, step.reshape(states, states) + 0.1, emit.reshape(states, -1) + 0.01]
        return cls(*[p / p.sum(axis=-1, keepdims=True) for p in parts])

    def log10_likelihoods(self, texts):
        """log10 of each class sequence's probability, by the scaled forward recursion over all of it."""
        import numpy as np

        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        flat = np.concatenate([texts[i] for i in order])
        begins = np.cumsum(lengths[order]) - lengths[order]
        active = np.searchsorted(-lengths[order], -np.arange(lengths.max()), "left")  # texts longer than t
        emit = np.ascontiguousarray(self.emit.T)
        total = np.zeros(len(texts))
        now = np.tile(self.first, (len(texts), 1))
        for t, n in enumerate(active.tolist()):
            now = (now[:n] @ self.step if t else now) * emit[flat[begins[:n] + t]]
            scale = now.sum(axis=1)
            now /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(texts))
        out[order] = total
        return out


class EndingClasses(dict):
    """Class of a word's last three bytes."""

    def __missing__(self, ending: bytes) -> int:
        from zlib import crc32

        self[ending] = value = crc32(ending) % CLASSES
        return value


def ending_class(word: Column) -> Column:
    """Class of a word's last three bytes, as a column."""
    return (F.crc32(F.substring(word.cast("binary"), -3, 3)) % CLASSES).cast("int")


def word_counts(docs: DataFrame, held_words: int = 500_000) -> DataFrame:
    """How often each word stands in the texts of `docs`: (word, n).

    Tasks add up their own words first and hand them on once they hold
    `held_words` different ones.
    """

    def count(batches):
        from collections import Counter

        import pyarrow as pa

        def rows(seen):
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

        seen = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update((text.as_py() or b"").lower().split())
                if len(seen) > held_words:
                    yield rows(seen)
                    seen = Counter()
        yield rows(seen)

    return docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long") \
        .groupBy(F.col("word").cast("string").alias("word")).agg(F.sum("n").alias("n"))


def class_sequences(docs: DataFrame) -> DataFrame:
    """The classes of every text's words and its end, two bytes each: (classes)."""

    def encode(batches):
        import numpy as np
        import pyarrow as pa

        classes = EndingClasses()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([
                np.array([*[classes[w[-3:]] for w in (text.as_py() or b"").lower().split()], CLASSES], "<u2").tobytes()
                for text in batch.column(0)], pa.binary())], ["classes"])

    return docs.select(F.col("text").cast("binary")).mapInArrow(encode, "classes binary")


def reestimate(sequences: DataFrame, model: StateModel, batch_words: int = 500_000) -> tuple[StateModel, float, float]:
    """One round of Baum-Welch over whole class sequences.

    Returns the new model, the log10 likelihood of the sequences under the old
    one, and their number of symbols. Without sequences the model stays.
    """
    import numpy as np

    states = len(model.first)
    shared = sequences.sparkSession.sparkContext.broadcast((model.first, model.step, model.emit))

    def expect(batches):
        import pyarrow as pa

        own, total, fit = StateModel(*shared.value), 0, 0.0
        for batch in batches:
            texts, words = [], 0
            for n, item in enumerate(batch.column(0), 1):
                texts.append(np.frombuffer(item.as_py(), "<u2"))
                words += len(texts[-1])
                if words >= batch_words or n == len(batch):
                    counts, more = own.expected_counts(texts)
                    total, fit = total + counts, fit + more
                    texts, words = [], 0
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(total), dtype=np.int32)), pa.array(np.append(fit, total))], ["place", "n"])

    sums = np.zeros(1 + states * (states + 1) + states * (CLASSES + 1))
    for r in sequences.mapInArrow(expect, "place int, n double").groupBy("place").agg(F.sum("n").alias("n")).collect():  # one row for each parameter
        sums[r["place"] + 1] = r["n"]
    fit, counts = sums[0], sums[1:]
    symbols = counts[states * (states + 1):].sum()
    return (StateModel.from_counts(counts, states) if symbols else model), fit, symbols


def train_states(docs: DataFrame, states: int = 4, first_part: int = 16, first_rounds: int = 12, least_gain: float = 0.0001) -> StateModel:
    """Baum-Welch over all texts, until a round raises the log10 likelihood of a token by less than `least_gain`.

    Some rounds over one in `first_part` of the texts tell the states apart before.
    """
    sequences = cut_lineage(class_sequences(docs))
    part = sequences.where(F.pmod(F.xxhash64("classes"), F.lit(first_part)) == 0)
    model = StateModel.start(states)
    for _ in range(first_rounds):
        model, _, _ = reestimate(part, model)
    before = -float("inf")
    while True:
        model, fit, symbols = reestimate(sequences, model)
        if fit - before <= least_gain * symbols:
            return model
        before = fit


def frequent_words(counts: DataFrame, most: int) -> dict[bytes, int]:
    """The words above the lowest count level that leaves at most `most` of them, with their counts."""
    level = F.floor(F.log2("n") * 16)
    levels = counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("level")).collect()
    held, least = 0, None
    for r in levels:
        held += r["words"]
        if held > most:
            break
        least = r["level"]
    if least is None:
        return {}
    table = counts.where(level >= least).select(F.col("word").cast("binary").alias("word"), "n").toArrow()
    return dict(zip(table.column("word").to_pylist(), table.column("n").to_pylist()))


def score_texts(docs: DataFrame, training: DataFrame, states: int = 4, memory_words: int = 200_000, batch_texts: int = 2_000) -> DataFrame:
    """Score every text of `docs` with a model trained on the texts of `training`.

    Both have doc_id and text; other columns are ignored. Returns doc_id,
    n_tokens (words and the end), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability by single token counts, each plus
    one half) and score (log10 probability by the hidden Markov model), one row
    per input row. A NULL text counts as empty: only its end is scored. Without
    training texts every token is unknown.
    """
    import math

    import numpy as np

    spark = docs.sparkSession
    training = training.select("doc_id", "text")
    ends = training.count()
    counts = cut_lineage(word_counts(training))
    by_class = counts.groupBy(ending_class(F.col("word")).alias("class")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()  # one row for each class
    tokens = sum(r["n"] for r in by_class) + ends
    distinct = sum(r["words"] for r in by_class) + (ends > 0)
    class_size = np.full(CLASSES + 1, 0.5)
    for r in by_class:
        class_size[r["class"]] = r["n"] + 0.5 * (r["words"] + 1)
    class_size[CLASSES] = 1.0  # the end is the only token of its class
    model = train_states(training, states)
    known = {word: math.log10(n + 0.5) for word, n in frequent_words(counts, memory_words).items()}
    shared = spark.sparkContext.broadcast((model.first, model.step, model.emit, np.log10(class_size), known))

    def score(batches):
        from collections import Counter

        import pyarrow as pa

        *parts, log_size, log_count = shared.value
        own, classes = StateModel(*parts), EndingClasses()
        for whole in batches:
            for start in range(0, len(whole), batch_texts):
                batch = whole.slice(start, batch_texts)
                symbols, sums, sizes, met, rare = [], [], [], [], []
                for n, text in enumerate(batch.column(2)):
                    words = (text.as_py() or b"").lower().split()
                    logs = [log_count.get(w) for w in words]
                    found = [x for x in logs if x is not None]
                    if len(found) < len(words):
                        rare += [(n, w, times) for w, times in Counter(w for w, x in zip(words, logs) if x is None).items()]
                    own_classes = np.array([classes[w[-3:]] for w in words] + [CLASSES])
                    symbols.append(own_classes)
                    sums.append(math.fsum(found))
                    sizes.append(len(words) + 1)
                    met.append(len(found))
                states_score = own.log10_likelihoods(symbols) - [log_size[s].sum() for s in symbols]
                row, word, times = zip(*rare) if rare else ([], [], [])
                none = len(rare)
                at = pa.array([*range(len(batch)), *row], pa.int32())
                # no word holds a space, so the texts' own rows meet no count, and no key is common
                keys = [b" %d" % (k if d is None else d) for d, k in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(at), batch.column(1).take(at), pa.array([*keys, *word], pa.binary()),
                    pa.array([0] * len(batch) + list(times), pa.int64()), pa.array([1] * len(batch) + [0] * none, pa.int64()),
                    pa.array(sizes + [0] * none, pa.int64()), pa.array(met + [0] * none, pa.int64()),
                    pa.array(sums + [0.0] * none), pa.array([*states_score.tolist(), *[0.0] * none])],
                    ["doc_id", "text_key", "word", "times", "copies", "n_tokens", "n_known", "log_counts", "log_states"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary")).mapInArrow(
        score, "doc_id long, text_key long, word binary, times long, copies long, n_tokens long, n_known long, log_counts double, log_states double")
    counted = (rows.withColumn("word", F.col("word").cast("string")).join(counts, "word", "left")
               .groupBy("doc_id", "text_key").agg(
                   F.sum("copies").alias("copies"), F.sum("n_tokens").alias("n_tokens"),
                   F.sum(F.col("n_known") + F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_known"),
                   F.sum(F.col("log_counts") + F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("log_counts"),
                   F.sum("log_states").alias("log_states")))
    each = [(F.col(c) / F.col("copies")).alias(c) for c in ("n_tokens", "n_known", "log_counts", "log_states")]
    total = math.log10(tokens + 0.5 * (distinct + 1))
    return (counted.select("doc_id", *each, F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("doc_id", F.col("n_tokens").cast("long").alias("n_tokens"),
                    (F.col("n_known") + int(ends > 0)).cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("log_counts") + math.log10(ends + 0.5) - F.col("n_tokens") * total).alias("base_score"),
                    (F.col("log_counts") + F.col("log_states")).alias("score")))


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Language-model score of every document, trained on four fifths of them."""
    docs = read_documents(spark, base, "doc_id", "text")
    scored = score_texts(docs, docs.where(fold(F.col("doc_id")) != 1))
    return scored.select("doc_id", (fold(F.col("doc_id")) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
