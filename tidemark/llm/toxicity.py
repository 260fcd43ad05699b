"""Toxicity scores that see through disguised spelling.

Writers hide abusive words by leetspeak (``1d10t``), spacing (``i d i o t``)
and repetition (``idiooot``).  Such a word is read as the output of a noisy
channel: every character opens a few possible letters, and a Viterbi search
picks the likeliest reading under a character trigram model.  The model is
counted over the words of all documents.  Words in pieces are put together
along the spelling of the marker words, from every piece on; the character
model decides whether the whole word is likelier than its pieces.

Scores come from marker words learned from labelled texts: word beginnings,
or whole words, that occur almost only in toxic texts.  They are looked up in
the text as written and as restored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Set

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import give_back, words_of
from tidemark.sources.stages import write_once

# Letters that a character may stand for, besides itself.
READINGS = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c",
}
_EDGES = ".,;:?!\"'()[]{}<>«»„“”…*_-"
_STOPS = ".,;:?"
_SEPARATORS = ".-_*·"
_SEPARATED = re.compile(r"[^\W_](?:[.\-_*·]+[^\W_])+")
_REPEATED = re.compile(r"(.)\1")
_LONG_RUN = re.compile(r"(.)\1{3,}")
_SHORTEST, _LONGEST_PREFIX = 4, 8
_SWAP_COST, _REPEAT_COST = 1.0, 0.5
# Words that a task remembers, and texts that it has in memory at a time.
_CACHE, _TEXTS = 30_000, 200
BASE_SCORE = 0.02
_NOTHING: Set[str] = frozenset()
# Runs of so many words that occur in two toxic texts belong to a shared passage.
_PASSAGE = 8
# Standard deviations of a one-sided bound with 99% confidence.
_SURE = 2.33


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in small parts."""
    for batch in batches:
        for start in range(0, batch.num_rows, _TEXTS):
            yield batch.slice(start, _TEXTS)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trigrams: Counter[str] = Counter()
    for batch in _slices(batches):
        words: Counter[str] = Counter()
        for text in batch["text"].to_pylist():
            words.update((text or "").lower().split())
        for word, n in words.items():
            word = word.strip(_EDGES)
            if word.isalpha() and word.islower():
                padded = f"^^{word}$"
                for i in range(len(padded) - 2):
                    trigrams[padded[i : i + 3]] += n
        if len(trigrams) > _CACHE:
            yield pa.RecordBatch.from_pydict({"gram": list(trigrams), "n": pa.array(trigrams.values(), pa.int64())})
            trigrams.clear()
    yield pa.RecordBatch.from_pydict({"gram": pa.array(trigrams, pa.string()), "n": pa.array(trigrams.values(), pa.int64())})
    give_back()


def character_model(docs: DataFrame) -> dict[str, float]:
    """Costs (negative log probabilities) of character trigrams, counted over all words of ``docs``.

    ``^`` marks the start of a word and ``$`` its end.  The key ``""`` has the
    cost of trigrams that no word has.  Only words in scripts with letter case
    count, since only their letters are swapped for symbols; so the alphabets
    bound the model's size, not the number of documents.
    """
    counts = docs.select("text").mapInArrow(_count_trigrams, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    rows = counts.collect()
    context: Counter[str] = Counter()
    for r in rows:
        context[r.gram[:2]] += r.n
    model = {r.gram: -math.log(r.n / (context[r.gram[:2]] + 1)) for r in rows}
    return model | {"": 12.0}


def restore(token: str, model: dict[str, float]) -> str:
    """The likeliest plain word behind a disguised one, by Viterbi search over its possible letters."""
    token = "".join(c for c in token if c not in _SEPARATORS)
    rare = model[""]
    # Last two letters -> cost and letters so far.
    best = {"^^": (0.0, "")}
    for run in re.finditer(r"(.)\1*", token):
        char, n = run[1], len(run[0])
        letters = [(char, 0.0)] if char.isalpha() else [(x, _SWAP_COST) for x in READINGS.get(char, "")]
        options = [(x * k, cost + _REPEAT_COST * (k != n)) for x, cost in letters or [("", _SWAP_COST)] for k in {1, 2, n} if k <= min(n, 3)]
        step: dict[str, tuple[float, str]] = {}
        for last, (cost, word) in best.items():
            for piece, extra in options:
                total, tail = cost + extra, last
                for x in piece:
                    total += model.get(tail + x, rare)
                    tail = tail[1] + x
                if tail not in step or total < step[tail][0]:
                    step[tail] = (total, word + piece)
        best = step
    return min((cost + model.get(last + "$", rare), word) for last, (cost, word) in best.items())[1]


def _cost(word: str, model: dict[str, float]) -> float:
    """What ``word`` costs as it is written."""
    padded = f"^^{word}$"
    return sum(model.get(padded[i : i + 3], model[""]) for i in range(len(padded) - 2))


def _disguised(word: str) -> bool:
    """Whether ``word`` has another reading: by symbols, separators or repeated letters."""
    if word.isalpha():
        return bool(_REPEATED.search(word))
    return all(c.isalpha() or c in READINGS or c in _SEPARATORS for c in word)


class _Reader:
    """The plain words of a text, with restored spellings; remembers words it has seen.

    With ``markers``, words in pieces are put together if they are markers.
    """

    def __init__(self, model: dict[str, float], markers: Iterable[str] = ()):
        self.model, self.known, self.opening, self.pairs = model, {}, {}, {}
        self.closed: set[str] = set()
        self.whole = {m[:-1] for m in markers if m.endswith("$") and len(m) > _SHORTEST}
        self.begun = {w[:n] for w in self.whole for n in range(len(w) + 1)}
        self.starts = {m.removesuffix("$") for m in markers}
        self.towards = {w[:n] for w in self.starts for n in range(len(w) + 1)}

    def forms(self, word: str) -> tuple[str, ...]:
        plain = word.rstrip(_STOPS)
        # Most words have one reading only and are not worth remembering.
        if plain.isalpha() and not _REPEATED.search(plain):
            return (plain,)
        found = self.known.get(word)
        if found is None:
            # Symbols at the edges may be letters in disguise, so both readings count.
            bare = word.strip(_EDGES)
            hidden = {_LONG_RUN.sub(r"\1\1\1", x) for x in {plain, bare} if _disguised(x) and self._may_mark(x)}
            # A symbol can stand for several letters, so a marker may hide behind a less likely reading.
            marked = {w for x in hidden for w in self._opens(x) & self.whole if self._likelier(w, [x])}
            found = tuple({bare, *(restore(x, self.model) for x in hidden), *marked} - {""})
            if len(self.known) >= _CACHE:
                self.known.clear()
            self.known[word] = found
        return found

    def _may_mark(self, word: str) -> bool:
        """Whether any reading of ``word`` begins with a marker; without markers all count."""
        if not self.starts:
            return True
        now = {""}
        for char in word:
            if char not in _SEPARATORS:
                letters = char if char.isalpha() else READINGS.get(char, "")
                now = {b + x for b in now for x in letters if b + x in self.towards} | {b for b in now if b and b[-1] in letters}
                if not now:
                    return False
                if not now.isdisjoint(self.starts):
                    return True
        return False

    def _follow(self, begun: Iterable[str], piece: str) -> set[str]:
        """The beginnings of markers that ``piece`` makes of those before it."""
        now = set(begun)
        for char in piece:
            letters = char if char.isalpha() else READINGS.get(char, "")
            then = {b + x for b in now for x in letters if b + x in self.begun} | {b for b in now if b and b[-1] in letters}
            now = then if char.isalnum() else then | now
            if not now:
                break
        return now - {""}

    def _opens(self, piece: str) -> set[str]:
        two = piece[:2]
        if two not in self.begun and two.isalpha() and two[0] != two[-1]:
            return set()
        found = self.opening.get(piece)
        if found is None:
            if len(self.opening) >= _CACHE:
                self.opening.clear()
            found = self.opening[piece] = self._follow([""], piece) or _NOTHING
        return found

    def _likelier(self, word: str, pieces: list[str]) -> bool:
        return _cost(word, self.model) < sum(_cost(p.strip(_EDGES), self.model) for p in pieces)

    def joined(self, tokens: list[str]) -> set[str]:
        """Markers written in several pieces."""
        found, last = set(), len(tokens) - 1
        maybe = set(tokens) - self.closed
        openings = {t for t in maybe if ((two := t[:2]) in self.begun or two[0] == two[-1] or not two.isalpha()) and self._opens(t)}
        if len(self.closed) >= _CACHE:
            self.closed.clear()
        self.closed |= maybe - openings
        for i in [i for i, t in enumerate(tokens) if t in openings and i < last] if openings else ():
            pair = tokens[i], tokens[i + 1]
            begun = self.pairs.get(pair)
            if begun is None:
                if len(self.pairs) >= _CACHE:
                    self.pairs.clear()
                # Most pairs lead nowhere, and all of these share one empty set.
                begun = self.pairs[pair] = self._follow(self._opens(pair[0]), pair[1]) or _NOTHING
            end = i + 2
            while begun:
                found |= {w for w in begun & self.whole if w not in found and self._likelier(w, tokens[i:end])}
                if end > last:
                    break
                begun = self._follow(begun, tokens[end])
                end += 1
        return found

    def in_pieces(self, text: str) -> set[str]:
        """Markers that the lower-case ``text`` has in several pieces."""
        if not self.whole:
            return set()
        for separator in _SEPARATORS:
            text = text.replace(separator, " ")
        return self.joined(text.split())

    def words(self, text: str) -> set[str]:
        text = text.lower()
        return {form for w in set(text.split()) for form in self.forms(w)} | self.in_pieces(text)


def _beginnings(word: str) -> list[str]:
    """The whole word and its longer beginnings."""
    return [word + "$", *(word[:n] for n in range(_SHORTEST, min(len(word), _LONGEST_PREFIX) + 1))]


def _family(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the least hash of a text's word triples, which most near copies share."""
    for batch in batches:
        least = []
        for words in words_of(batch["text"], lower=True):
            grams, first = words.grams(3)
            least += [int(grams[a:b].min() >> 1) if b > a else 0 for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays([batch["text"], batch["toxic"], pa.array(least, pa.int64())], ["text", "toxic", "family"])


def _passage_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch["text"], lower=True):
            grams, first = words.grams(_PASSAGE)
            family = np.repeat(batch["family"].to_numpy()[words.rows], np.diff(first))
            yield pa.RecordBatch.from_arrays([pa.array(family), pa.array(grams.view(np.int64))], ["family", "run"])


def _without_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, runs in zip(batch["text"], batch["runs"].to_pylist()):
            if not runs:
                texts.append(text.as_py())
                continue
            for words in words_of(pa.array([text.as_py()]), lower=True):
                gone = np.zeros(len(words.start), dtype=bool)
                at = np.flatnonzero(np.isin(words.grams(_PASSAGE)[0].view(np.int64), runs))
                for k in range(_PASSAGE):
                    gone[at + k] = True
                data = words.data.tobytes()
                texts.append(" ".join(data[a:b].decode() for a, b in zip(words.start[~gone], words.end[~gone])))
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), batch["toxic"]], ["text", "toxic"])


def _passages_once(texts: DataFrame) -> DataFrame:
    """``text, toxic`` where a passage shared by toxic texts stays in one of them only."""
    runs = texts.where("toxic = 1").select("text", "family").mapInArrow(_passage_runs, "family long, run long").distinct()
    runs = write_once(runs, "runs")
    kept = runs.groupBy("run").agg(F.min("family").alias("keeper"), F.count("*").alias("n")).where("n > 1")
    extra = runs.join(kept, "run").where("family <> keeper").groupBy("family").agg(F.collect_list("run").alias("runs"))
    extra = extra.withColumn("toxic", F.lit(1))
    return texts.join(extra, ["family", "toxic"], "left").select("text", "toxic", "runs").mapInArrow(_without_runs, "text string, toxic int")


def _least_share(toxic: Column, docs: Column) -> Column:
    """Lower bound of the true toxic share (Wilson score)."""
    z = _SURE**2
    share = toxic / docs
    return (share + z / (2 * docs) - _SURE * F.sqrt((share * (1 - share) + z / (4 * docs)) / docs)) / (1 + z / docs)


def _count_beginnings(model: dict[str, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(model)
        for batch in _slices(batches):
            docs: Counter[str] = Counter()
            toxic: Counter[str] = Counter()
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                found = {b for w in reader.words(text or "") for b in _beginnings(w)}
                docs.update(found)
                if label == 1:
                    toxic.update(found)
            rows = {"start": pa.array(docs, pa.string()), "docs": pa.array(docs.values(), pa.int64())}
            yield pa.RecordBatch.from_pydict(rows | {"toxic": pa.array([toxic[x] for x in docs], pa.int64())})
        del reader, docs, toxic
        give_back()

    return run


def learn_markers(
    docs: DataFrame,
    labels: DataFrame,
    model: dict[str, float],
    sample_docs: int = 40_000,
    least_docs: int = 5,
    least_share: float = 0.6,
) -> dict[str, float]:
    """Word beginnings that mark toxic texts, with the share of toxic texts among those that have them.

    Fits on at most ``sample_docs`` labelled documents, chosen by hash; of
    texts that share their least word-triple hash (near copies mostly) one
    counts, and a passage that several toxic texts share counts in one of them.
    A marker occurs in at least ``least_docs`` toxic texts, however many there
    are; of the texts that have it, a share of ``least_share`` is toxic, and
    surely more than half.  So the sample bounds the number of markers.  Rows of ``labels`` (``doc_id, toxic``) without either value are
    left out; a document with several labels counts as toxic if any says so.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    # At most ``sample_docs`` short rows, so the sample may go to every task.
    texts = docs.where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))
    single = texts.mapInArrow(_family, "text string, toxic int, family long").dropDuplicates(["family", "toxic"])
    single = _passages_once(write_once(single, "labelled"))
    counts = (
        single.select("text", "toxic")
        .mapInArrow(_count_beginnings(model), "start string, docs long, toxic long")
        .groupBy("start")
        .agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") >= least_docs)
        .withColumn("share", F.col("toxic") / (F.col("docs") + 2))
    )
    counts = write_once(counts, "markers")
    markers = counts.where((F.col("share") >= least_share) & (_least_share(F.col("toxic"), F.col("docs")) > 0.5))
    return {r.start: r.share for r in markers.collect()}


def _scored(model: dict[str, float], markers: dict[str, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(model, markers)
        heads, begun = {m[:_SHORTEST] for m in markers}, {m[:2] for m in markers}

        def share_of(word: str) -> float:
            if word[:_SHORTEST] not in heads and word + "$" not in markers:
                return 0.0
            return max(markers.get(b, 0.0) for b in _beginnings(word))

        # Written words without a marker in any reading; most words of a text are among them.
        harmless: set[str] = set()
        for batch in _slices(batches):
            scores = []
            for text in batch["text"].to_pylist():
                text = (text or "").lower()
                if len(harmless) >= _CACHE:
                    harmless.clear()
                shares, new = {}, set(text.split()) - harmless
                for written in new:
                    # The first two letters of a word stay in all its readings, unless one is repeated.
                    two = written[:2]
                    if two not in begun and two[0] != two[-1] and written.rstrip(_STOPS).isalpha():
                        harmless.add(written)
                        continue
                    marking = {word: share for word in reader.forms(written) if (share := share_of(word))}
                    if marking:
                        shares |= marking
                    else:
                        harmless.add(written)
                shares |= {word: share_of(word) for word in reader.in_pieces(text)}
                clean = 1 - BASE_SCORE
                for _, share in sorted(shares.items()):
                    clean *= 1 - share
                scores.append(1 - clean)
            columns = [batch.column(i) for i in range(batch.num_columns)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])
        del reader, harmless
        give_back()

    return run


def score_toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` plus ``score`` (0 to 1), from markers learned on ``labelled`` texts and their ``labels``.

    Every whole text is scored; an empty or NULL text gets the base score.
    Without usable labels all texts do.  A ``score`` column of the input is
    replaced; other columns pass through unchanged.
    """
    model = character_model(docs)
    markers = learn_markers(labelled, labels, model)
    docs = docs.drop("score")
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_scored(model, markers), f"{fields}, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for all documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, docs, labels)
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"),
    )
