"""Scoring documents with a class-based bigram model.

Words are put into classes by exchange: words move to the class where the corpus becomes most
likely. A word's probability is then that of its class after the class before it, times that of the
word within its class. The most frequent words are exchanged first, one after another, and give the
classes a start. Then all words of the vocabulary move in sweeps: a stored table lists the neighbours of
each word, from which tasks count the classes beside it.

Words have numbers, by which tasks find the classes of neighbours in an array of one byte a word. What stands
beside the most frequent words is listed with their rarer neighbours. Vocabularies too large to be sent are joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm.common import slices, table, with_python_columns
from velostar.llm.scratch import Scratch
from velostar.llm.words import mix, prefix_sums, range_hashes, word_bounds, word_hashes

#: Classes of words, and the frequent words that give them a start.
CLASSES, FIRST_WORDS = 48, 1500
#: The end of a text has a class of its own, and so have words that are not placed yet or were never seen.
END_CLASS, OTHER = CLASSES, CLASSES + 1
#: Sweeps over the vocabulary end once one adds less than this to the log likelihood per token, or after so many.
LEAST_GAIN, SWEEPS = 1e-3, 6
#: Counts sent to every task: those of the most frequent words. Rarer words are looked up by a join.
SENT_WORDS = 500_000
#: Vocabularies up to this size are sent to every task: 8 bytes a word to number it, then 2 in each sweep; larger ones are joined.
SENT_CLASSES = 32_000_000
#: When they are joined, a word with so many neighbours in one slice of texts is counted by several tasks.
SPREAD_FROM = 100
#: Neighbours listed in one row of numbered words, about, and words that are compared with all classes at once.
ROW_NEIGHBOURS, COMPARED = 1 << 18, 2000
#: Tables of counts are added up in so many pieces, and neighbours counted so many at a time, to bound a worker's memory.
STRIPS, COUNTED, BATCH_BYTES, BATCH_ROWS = 64, 1 << 19, 4 << 20, 8
#: The words of about so many bytes of text are looked up at once.
TOKEN_BYTES = 1 << 20
#: Weight of a class's overall frequency in its transition probabilities.
PRIOR = 5.0

END = np.uint64(0x656E64)


def tokens(text: str | None) -> np.ndarray:
    """Hashes of the text's lower-cased words and of the end that follows them."""
    return np.append(word_hashes(text), END)


def all_tokens(texts: pa.Array) -> np.ndarray:
    """The tokens of all `texts`, one text after another."""
    return tokens_by_text(texts)[0]


def tokens_by_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all `texts`, one text after another, and where each text starts among them."""
    texts, found, lengths = [t or b"" for t in texts.cast(pa.binary()).to_pylist()], [np.zeros(0, np.uint64)], [np.zeros(1, int)]
    for i in range(0, len(texts), 16):  # few enough to stay in the processor's cache
        data = np.frombuffer(b"\n".join(texts[i : i + 16]).lower(), np.uint8)
        starts, ends = word_bounds(data)
        words = range_hashes(prefix_sums(data), starts, ends)
        stops = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts[i : i + 16]]))
        found.append(np.insert(words, stops, END))
        lengths.append(np.diff(stops, prepend=0) + 1)
    return np.concatenate(found), np.cumsum(np.concatenate(lengths))[:-1]


def count_words(texts: DataFrame) -> DataFrame:
    """`word` (hash) and count `n` of every token of the one text column."""

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                if part.num_rows:
                    words, n = np.unique(all_tokens(part.column(0)), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n, pa.int64())], names=["word", "n"])

    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_neighbours(texts: DataFrame) -> DataFrame:
    """Which tokens stand beside each `word` (`others`), and how often (`times`): above zero for those
    after it, below zero for those before it. A text starts after an end.

    A word has one row for each slice of texts that it occurs in. These rows lie together; only rows of
    many neighbours, as frequent words have, are spread over the tasks.
    """

    def run(batches):
        spread = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch):
                if not part.num_rows:
                    continue
                spread += 1
                found = [tokens(t.as_py()) for t in part.column(0)]
                a, b = np.concatenate([np.append(END, w[:-1]) for w in found]), np.concatenate(found)
                _, first, n = np.unique(mix(a) * np.uint64(3) + b, return_index=True, return_counts=True)
                a, b = a[first].view(np.int64), b[first].view(np.int64)
                word, others, times = np.append(a, b), np.append(b, a), np.append(n, -n)
                order = np.argsort(word, kind="stable")
                word = word[order]
                starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
                offsets = np.append(starts, len(word))
                lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(v[order], t)) for v, t in ((others, pa.int64()), (times, pa.int32()))]
                part_of = np.where(np.diff(offsets) >= SPREAD_FROM, spread, 0)
                yield pa.RecordBatch.from_arrays([pa.array(word[starts]), *lists, pa.array(part_of, pa.int64())], names=["word", "others", "times", "spread"])

    counted = texts.mapInArrow(run, "word long, others array<long>, times array<int>, spread long")
    return counted.repartition("word", "spread").sortWithinPartitions("word").drop("spread")


def _entries(beside: DataFrame) -> DataFrame:
    """The lists of `count_neighbours` with a row for each neighbour."""
    return beside.select("word", F.explode(F.arrays_zip("others", "times")).alias("of")).select("word", "of.*")


def _half() -> Column:
    """Which half of the words a `word` is in."""
    return F.pmod(F.xxhash64("word"), F.lit(2))


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(counts: np.ndarray, classes: np.ndarray, free: int, movable: np.ndarray, sweeps: int = 10) -> np.ndarray:
    """Move each `movable` unit to the best of the first `free` classes, until none moves or for `sweeps` rounds."""
    classes, total = classes.copy(), int(classes.max()) + 1
    member = np.zeros((len(classes), total))
    member[np.arange(len(classes)), classes] = 1
    between = member.T @ counts @ member
    before, after = counts.sum(1), counts.sum(0)
    diagonal = np.arange(free)
    for _ in range(sweeps):
        moved = 0
        for unit in movable:
            own = classes[unit]
            follows, leads, itself = counts[unit].copy(), counts[:, unit].copy(), counts[unit, unit]
            follows[unit] = leads[unit] = 0
            to, of = (np.bincount(classes, weights=c, minlength=total) for c in (follows, leads))
            between[own] -= to
            between[:, own] -= of
            between[own, own] -= itself
            rows, columns = between[:free], between[:, :free].T
            gain = (_xlogx(rows + to) - _xlogx(rows)).sum(1) + (_xlogx(columns + of) - _xlogx(columns)).sum(1)
            inner = between[diagonal, diagonal]
            gain += _xlogx(inner + to[:free] + of[:free] + itself) + _xlogx(inner) - _xlogx(inner + to[:free]) - _xlogx(inner + of[:free])
            for size, more in ((rows.sum(1), before[unit]), (columns.sum(1), after[unit])):
                gain -= _xlogx(size + more) - _xlogx(size)
            best = int(np.argmax(gain))
            if gain[best] <= gain[own] + 1e-9:
                best = own
            classes[unit] = best
            between[best] += to
            between[:, best] += of
            between[best, best] += itself
            moved += best != own
        if not moved:
            break
    return classes


def _matrix(counts: DataFrame, size: int) -> np.ndarray:
    """The rows (row, column, n) of `counts`, at most size x size, as a matrix."""
    rows, matrix = counts.toArrow(), np.zeros((size, size))
    matrix[rows.column(0).to_numpy(), rows.column(1).to_numpy()] = rows.column(2).to_numpy()
    return matrix


def _start(follow: np.ndarray) -> np.ndarray:
    """Classes of the most frequent words and, behind them, the end, by exchange among these alone.

    `follow` says how often each of them, and behind them all other words, follows each other one.
    """
    other = len(follow) - 1
    start = np.append(np.arange(other - 1) % CLASSES, [END_CLASS, OTHER])
    return exchange(follow, start, CLASSES, np.arange(other - 1))[:other]


def first_classes(pairs: DataFrame, words: np.ndarray) -> DataFrame:
    """`word` and `class` of the most frequent `words`, of which the end is last."""
    spark, words = pairs.sparkSession, words.tolist()
    units = F.broadcast(spark.createDataFrame(list(zip(words, range(len(words)))), "word long, unit int"))
    other = len(words)
    placed = pairs.join(units.select(F.col("word").alias("a"), F.col("unit").alias("i")), "a", "left")
    placed = placed.join(units.select(F.col("word").alias("b"), F.col("unit").alias("j")), "b", "left")
    keys = [F.coalesce(c, F.lit(other)).alias(c) for c in ("i", "j")]
    follow = _matrix(placed.groupBy(*keys).agg(F.sum("n")), other + 1)
    return spark.createDataFrame(list(zip(words, _start(follow).tolist())), "word long, class int")


def _gathered(counts: DataFrame) -> DataFrame:
    """One row per word from the rows (word, occurrences, class, slot, n)."""
    word = ["word", "occurrences", "class"]
    summed = counts.groupBy(*word, "slot").agg(F.sum("n").alias("n"))
    return summed.groupBy(*word).agg(F.collect_list(F.struct("slot", "n")).alias("near"))


def neighbour_classes(scratch: Scratch, beside: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of `classes` (one per word) with `near`: how often (`n`) each class follows the word
    (`slot` is the class) or stands before it (the class behind all others)."""
    known = classes.select(F.col("word").alias("others"), "class")
    slot = F.col("class") + F.when(F.col("times") < 0, OTHER + 1).otherwise(0)
    counts = _entries(beside).join(known, "others").groupBy("word", slot.alias("slot")).agg(F.sum(F.abs("times")).alias("n"))
    return scratch.write(_gathered(counts.join(classes, "word")))


def best_classes(own: np.ndarray, word: np.ndarray, slot: np.ndarray, n: np.ndarray, between: np.ndarray) -> np.ndarray:
    """The class of each word that makes the corpus most likely while all other words stay.

    `own` are the present classes; `word` (ascending), `slot` and `n` list the words' neighbouring classes. Neighbours
    that are not placed yet say nothing; a word with no others is best nowhere and gets `OTHER`.
    """
    placed = slot % (OTHER + 1) != OTHER
    word, slot, n = word[placed], slot[placed], n[placed]
    between = between.copy()
    between[OTHER] = between[:, OTHER] = 0
    sides = np.vstack((between.T, between))[:, :CLASSES]  # a row per slot, a column per class to move to
    sizes = np.stack((between.sum(1), between.sum(0)))[:, :CLASSES]

    def gains(now: np.ndarray, more: np.ndarray) -> np.ndarray:
        return _xlogx(now + more[:, None]) - _xlogx(now)

    total = np.zeros((len(own), CLASSES))
    if len(word):
        # Most counts are small, so the same class and count come up for many words: each gain is computed once.
        kinds, kind = np.unique(slot + n * len(sides), return_inverse=True)
        per_kind = gains(sides[(kinds % len(sides)).astype(int)], kinds // len(sides))
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        total[word[first]] = np.add.reduceat(per_kind[kind], first)
        # In its own class, a word is not counted as its neighbour's neighbour.
        at = np.flatnonzero(own[word] < CLASSES)
        home = own[word[at]]
        others = np.maximum(sides[slot[at], home] - n[at], 0)
        change = _xlogx(others + n[at]) - _xlogx(others) - per_kind[kind[at], home]
        placed_words = np.flatnonzero(own < CLASSES)
        total[placed_words, own[placed_words]] += np.bincount(word[at], weights=change, minlength=len(own))[placed_words]
    at = np.flatnonzero(own < CLASSES)
    for side in (0, 1):
        here = slot // (OTHER + 1) == side
        count = np.bincount(word[here], weights=n[here], minlength=len(own))
        # Most words are equally rare.
        kinds, kind = np.unique(count, return_inverse=True)
        change = gains(np.repeat(sizes[side : side + 1], len(kinds), 0), kinds)[kind]
        home = np.maximum(sizes[side, own[at]] - count[at], 0)  # without the word itself
        change[at, own[at]] = _xlogx(home + count[at]) - _xlogx(home)
        total -= change
    # An empty class would draw all words that move at the same time.
    total[:, (sizes.sum(0) == 0) & (sizes.sum() > 0)] = -np.inf
    best = total.argmax(1)
    stays = (own < CLASSES) & (total[np.arange(len(own)), np.minimum(own, CLASSES - 1)] >= total.max(1) - 1e-9)
    best[np.bincount(word, minlength=len(own)) == 0] = OTHER
    return np.where(stays | (own == END_CLASS), own, best)


def _moved(near: DataFrame, between: np.ndarray) -> DataFrame:
    """`word`, `occurrences` and `class` after each word of `near` that has its turn moved to its best class."""

    def prepare():
        def columns(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
            found = [np.zeros(0, np.int64)]
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                own, turn, lists = (part.column(part.schema.get_field_index(c)) for c in ("class", "turn", "near"))
                own, entries = own.to_numpy().astype(np.int64), lists.flatten()
                word = np.repeat(np.arange(len(own)), lists.value_lengths().to_numpy())
                slot, n = entries.field("slot").to_numpy(), entries.field("n").to_numpy().astype(float)
                turn = turn.to_numpy(zero_copy_only=False)
                asked = turn[word]
                moved = np.where(turn, best_classes(own, word[asked], slot[asked], n[asked], between), own)
                spread = part.column(part.schema.get_field_index("word")).to_numpy() % CLASSES
                found.append(np.where(moved == OTHER, spread, moved))
            return {"class": np.concatenate(found)}

        return columns

    return with_python_columns(near, "class int", prepare).select("word", "occurrences", "class")


def _sweeps(count, move):
    """What `count` and `move` come to: the classes kept, and how often each class follows each other one.

    `count` gives the present classes and these counts; `move(sweep, between)` moves the words whose turn it is. Words
    without a class are all placed by the first sweep. Later, half of the words move at a time, so that words
    which attract each other do not swap places for ever.
    """
    kept, best = None, -np.inf
    for sweep in range(SWEEPS + 1):
        classes, between = count()
        likely = _xlogx(between).sum() - _xlogx(between.sum(0)).sum() - _xlogx(between.sum(1)).sum()
        if sweep < 2 or likely > best:
            kept = classes, between
        if sweep == SWEEPS or sweep > 2 and likely - best <= LEAST_GAIN * between.sum():
            return kept
        best = max(best, likely) if sweep > 1 else likely
        move(sweep, between, kept[0])


def exchange_vocabulary(scratch: Scratch, beside: DataFrame, vocabulary: DataFrame, start: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """`word`, `n` and `class` of the whole vocabulary, and how often each class follows each other one.

    Words missing in `start` are placed by their neighbours in `start`.
    """
    placed = vocabulary.join(F.broadcast(start), "word", "left")
    classes = scratch.write(placed.select("word", F.col("n").alias("occurrences"), F.coalesce("class", F.lit(OTHER)).alias("class")))
    near = None

    def count():
        nonlocal near
        near = neighbour_classes(scratch, beside, classes)
        follows = near.select("class", F.explode("near").alias("of")).filter(F.col("of.slot") <= OTHER)
        return classes, _matrix(follows.groupBy("class", "of.slot").agg(F.sum("of.n")), OTHER + 1)

    def move(sweep: int, between: np.ndarray, kept: DataFrame):
        nonlocal classes
        turn = (F.col("class") == OTHER) if sweep == 0 else _half() == sweep % 2
        classes = scratch.write(_moved(near.withColumn("turn", turn), between))
        scratch.keep_only(beside, classes, kept)

    kept, between = _sweeps(count, move)
    scratch.keep_only(kept)
    return kept.withColumnRenamed("occurrences", "n"), between


@dataclass
class Numbers:
    """Numbers of all words of a vocabulary: first the `frequent` ones, in their order, then the `rare` ones, which ascend."""

    frequent: np.ndarray
    rare: np.ndarray

    def of(self, words: np.ndarray) -> np.ndarray:
        """The numbers of `words`, which all are in the vocabulary."""
        order = np.argsort(self.frequent)
        at = np.minimum(np.searchsorted(self.frequent[order], words), len(order) - 1)
        found = order[at]
        others = np.flatnonzero(self.frequent[found] != words)
        found[others] = len(order) + np.searchsorted(self.rare, words[others])
        return found


_LISTED = "part int, words binary, lengths binary, others binary"


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["part", "words", "lengths", "others"])


def _strips(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """`counts` in pieces that several tasks can add up, as rows of the tables above; their `part` is below zero."""
    for i, strip in enumerate(np.array_split(counts.ravel(), STRIPS)):
        yield _rows([(-1 - i, b"", b"", strip.astype(np.int64).tobytes())])


def _listed(part: int, entries: np.ndarray) -> tuple:
    """A row of the sorted `entries` (word << 32 | neighbour): the words, how many neighbours each has, and these."""
    words = (entries >> 32).astype(np.int32)
    first = np.flatnonzero(np.append(True, words[1:] != words[:-1])) if len(words) else np.zeros(0, int)
    lengths = np.diff(first, append=len(words)).astype(np.int32)
    return part, words[first].tobytes(), lengths.tobytes(), entries.astype(np.int32).tobytes()


def _rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, list[pa.Buffer]]]:
    """The `part` of each row, and its words, lengths and neighbours where they lie, as copies would double a worker's memory."""
    for batch in batches:
        columns = [batch.column(batch.schema.get_field_index(c)) for c in ("words", "lengths", "others")]
        for i, part in enumerate(batch.column(batch.schema.get_field_index("part")).to_pylist()):
            yield part, [column[i].as_buffer() for column in columns]


def _unpacked(row: list[pa.Buffer]) -> list[np.ndarray]:
    return [np.frombuffer(column, np.int32) for column in row]


def _merged(rows: DataFrame) -> DataFrame:
    """One row for each `part`: strips are added up, lists of neighbours put together."""

    def run(batches):
        for part, found in groupby(_rows_of(batches), key=lambda row: row[0]):
            if part < 0:
                total = 0
                for _, (_, _, strip) in found:
                    total = total + np.frombuffer(strip, np.int64)
                yield _rows([(part, b"", b"", total.tobytes())])
                continue
            lists = [np.repeat(w, n).astype(np.int64) << 32 | o for w, n, o in (_unpacked(row) for _, row in found)]
            entries = np.concatenate(lists)
            del lists
            entries.sort()
            yield _rows([_listed(part, entries)])

    return rows.repartition("part").sortWithinPartitions("part").mapInArrow(run, _LISTED)


def _total(rows: DataFrame) -> np.ndarray:
    """The counts of which `rows` has the strips, added up."""
    strips = rows.filter("part < 0").select("part", "others").toArrow().sort_by([("part", "descending")])
    return np.frombuffer(b"".join(strips.column("others").to_pylist()), np.int64)


def list_neighbours(texts: DataFrame, numbers: Numbers, parts: int) -> DataFrame:
    """All neighbours of the rare words, in `parts` rows of ascending words, and how often frequent words follow each other.

    A neighbour is twice its number, and one more if it stands before the word; it is listed as often as it stands there.
    """
    frequent, size = len(numbers.frequent), len(numbers.frequent) + 1
    bounds = frequent + np.arange(1, parts) * len(numbers.rare) // parts

    def run(batches):
        follow = np.zeros(size * size, dtype=np.int64)
        end = numbers.of(np.array([END]))
        for batch in batches:
            for part in slices(batch):
                if not part.num_rows:
                    continue
                found = []
                for texts_of in slices(part, TOKEN_BYTES):
                    b = numbers.of(all_tokens(texts_of.column(0)))
                    a = np.append(end, b[:-1])
                    np.add.at(follow, np.minimum(a, frequent) * size + np.minimum(b, frequent), 1)
                    found += (a << 32 | 2 * b)[a >= frequent], (b << 32 | 2 * a + 1)[b >= frequent]
                entries = np.concatenate(found)
                entries.sort()
                pieces = np.split(entries, np.searchsorted(entries, bounds << 32))
                if len(entries):
                    yield _rows([_listed(i, piece) for i, piece in enumerate(pieces) if len(piece)])
        yield from _strips(follow)

    return _merged(texts.mapInArrow(run, _LISTED))


def _near_counts(beside: DataFrame, classes: np.ndarray, frequent: int) -> tuple[np.ndarray, np.ndarray]:
    """From the listed neighbours, how often the classes of rare words stand beside each of the `frequent` words (slots
    as in `neighbour_classes`), and how often each class follows each other one where a rare word takes part."""
    size = OTHER + 1

    def run(batches):
        near, between = np.zeros(frequent * 2 * size, dtype=np.int64), np.zeros(size * size, dtype=np.int64)
        for _, row in _rows_of(batches):
            words, lengths, others = _unpacked(row)
            owns = np.repeat(classes[words], lengths)
            for start in range(0, len(others), COUNTED):
                own, listed = (x[start : start + COUNTED] for x in (owns, others))
                own, other, before = own.astype(np.int32), listed >> 1, (listed & 1).astype(bool)
                known = other < frequent
                near += np.bincount(other[known] * (2 * size) + own[known] + np.where(before[known], 0, size), minlength=len(near))
                of = classes[other].astype(np.int32)
                # A pair of rare words is listed with both.
                pairs = np.where(before, of * size + own, own * size + of)[~before | known]
                between += np.bincount(pairs, minlength=len(between))
        yield from _strips(np.append(near, between))

    counts = _total(_merged(beside.filter("part >= 0").mapInArrow(run, _LISTED)))
    counts = counts if len(counts) else np.zeros(frequent * 2 * size + size * size, dtype=np.int64)
    return counts[: frequent * 2 * size].reshape(frequent, 2 * size), counts[frequent * 2 * size :].reshape(size, size)


def _move(own: np.ndarray, counts: np.ndarray, between: np.ndarray) -> np.ndarray:
    """The best classes of words of which `counts` has a row of neighbouring classes each."""
    word, slot = np.nonzero(counts)
    return best_classes(own.astype(np.int64), word, slot, counts[word, slot].astype(float), between).astype(np.int8)


def _rare_moved(beside: DataFrame, classes: np.ndarray, turn: np.ndarray, between: np.ndarray) -> np.ndarray:
    """The classes of all rare words after each that has its `turn` moved to its best one."""
    slots = 2 * (OTHER + 1)

    def run(batches):
        for part, row in _rows_of(batches):
            words, lengths, others = _unpacked(row)
            moved, stops = classes[words], np.cumsum(lengths)
            for i in range(0, len(words), COMPARED):
                asked = turn[words[i : i + COMPARED]]
                listed = others[stops[i] - lengths[i] : stops[min(i + COMPARED, len(words)) - 1]]
                of = np.repeat(np.where(asked, np.cumsum(asked) - 1, -1), lengths[i : i + COMPARED])
                listed, of = listed[of >= 0], of[of >= 0]
                slot = classes[listed >> 1] + (listed & 1) * (OTHER + 1)
                counts = np.bincount(of * slots + slot, minlength=asked.sum() * slots).reshape(-1, slots)
                moved[i : i + COMPARED][asked] = _move(moved[i : i + COMPARED][asked], counts, between)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([moved.tobytes()])], names=["part", "classes"])

    found = beside.filter("part >= 0").mapInArrow(run, "part int, classes binary").toArrow().sort_by("part")
    return np.frombuffer(b"".join(found.column("classes").to_pylist()), np.int8)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, Spark reads `BATCH_ROWS` stored rows at once and hands them to Python tasks in batches of about
    `BATCH_BYTES`: the lists of neighbours are long, and a task would otherwise hold a whole file of them."""
    sizes = {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES, "spark.sql.parquet.columnarReaderBatchSize": BATCH_ROWS}
    before = {name: spark.conf.get(name) for name in sizes}
    for name, size in sizes.items():
        spark.conf.set(name, str(size))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def exchange_numbered(scratch: Scratch, texts: DataFrame, vocabulary: DataFrame, frequent: np.ndarray, tokens: int) -> tuple[DataFrame, np.ndarray]:
    """The same as `exchange_vocabulary`, for vocabularies that can be sent to every task."""
    sent = vocabulary.select("word", (_half() == 1).alias("half")).toArrow()
    words, half = sent.column("word").to_numpy().view(np.uint64), sent.column("half").to_numpy()
    order = np.argsort(words)
    words, half = words[order], half[order]
    frequent = frequent.view(np.uint64)
    is_rare = ~np.isin(words, frequent)
    numbers = Numbers(frequent, words[is_rare])
    known = np.minimum(np.searchsorted(words, frequent), max(len(words) - 1, 0))
    half = np.append(half[known] if len(words) else np.zeros(len(frequent), bool), half[is_rare])
    parts = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), tokens // ROW_NEIGHBOURS)
    beside = scratch.write(list_neighbours(texts, numbers, parts))
    count_of, size = len(frequent), OTHER + 1
    follow = _total(beside).reshape(count_of + 1, count_of + 1).astype(float)
    classes = np.append(_start(follow), np.full(len(numbers.rare), OTHER)).astype(np.int8)
    follow, near = follow[:-1, :-1], None

    def count():
        nonlocal near
        member = np.eye(size)[classes[:count_of]]
        near, between = _near_counts(beside, classes, count_of)
        near = near + np.hstack((follow @ member, follow.T @ member))
        return classes, between + member.T @ follow @ member

    def move(sweep: int, between: np.ndarray, kept: np.ndarray):
        nonlocal classes
        turn = classes == OTHER if sweep == 0 else half == (sweep % 2 == 1)
        first, asked = classes[:count_of].copy(), turn[:count_of]
        first[asked] = _move(first[asked], near[asked], between)
        moved = np.append(first, _rare_moved(beside, classes, turn, between))
        spread = np.append(numbers.frequent, numbers.rare).view(np.int64) % CLASSES
        classes = np.where(moved == OTHER, spread, moved).astype(np.int8)

    kept, between = _sweeps(count, move)

    def prepare():
        return lambda batch: {"class": kept[numbers.of(batch.column(batch.schema.get_field_index("word")).to_numpy().view(np.uint64))]}

    placed = scratch.write(with_python_columns(vocabulary, "class int", prepare))
    scratch.keep_only(placed)
    return placed, between


@dataclass
class ClassModel:
    """`sent` are the most frequent words and the end, in order, with their counts and classes."""

    transition: np.ndarray
    class_sizes: np.ndarray
    sent: np.ndarray
    sent_counts: np.ndarray
    sent_classes: np.ndarray
    tokens: int
    types: int

    def within(self, classes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log10 probabilities of words within their classes."""
        return np.log10(counts + 0.5) - self.class_sizes[classes]

    def score(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Tokens and known tokens of each text, both scores without the words to be looked up, and these words (`__rest`)."""
        words, starts = tokens_by_text(texts)
        at = np.minimum(np.searchsorted(self.sent, words), len(self.sent) - 1)
        found = self.sent[at] == words
        counts = np.where(found, self.sent_counts[at], 0)
        classes = np.where(found, self.sent_classes[at], OTHER)
        if self.types > len(self.sent):
            classes[~found] = -1
        # Each text follows the end of the one before it.
        sure, before = classes >= 0, np.append(END_CLASS, classes[:-1])
        frequency = np.where(sure, np.log10(counts + 0.5), 0)
        score = np.where(sure, frequency - self.class_sizes[classes], 0)
        score += np.where(sure & (before >= 0), self.transition[before, classes], 0)
        lengths = np.diff(starts, append=len(words))
        rest = np.flatnonzero(~sure)  # a text's last token is the end, which is always sent
        offsets = np.append(np.searchsorted(rest, starts), len(rest))
        of = (rest - np.repeat(starts, np.diff(offsets)), words[rest].view(np.int64), before[rest], classes[rest + 1])
        kinds = {"at": pa.int32(), "word": pa.int64(), "before": pa.int32(), "after": pa.int32()}
        of = pa.StructArray.from_arrays([pa.array(v).cast(t) for v, t in zip(of, kinds.values())], names=list(kinds))
        return {
            "n_tokens": lengths,
            "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(frequency, starts) - lengths * np.log10(self.tokens + 0.5 * (self.types + 1)),
            "score": np.add.reduceat(score, starts),
            "__rest": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), of),
        }

    def score_rest(self, found: pa.ListArray) -> dict[str, np.ndarray]:
        """Known tokens and what is missing in both scores, from the words looked up for each text, in order."""
        starts, entries = np.append(0, np.cumsum(found.value_lengths().to_numpy())[:-1]), found.flatten()
        before, after, classes, counts = (entries.field(k).to_numpy() for k in ("before", "after", "class", "n"))
        before = np.where(before >= 0, before, np.append(END_CLASS, classes[:-1]))
        score = self.transition[before, classes] + self.within(classes, counts)
        score += np.where(after >= 0, self.transition[classes, after], 0)
        columns = {"__seen": (counts > 0).astype(np.int64), "__base": np.log10(counts + 0.5), "__score": score}
        return {name: np.add.reduceat(values, starts) for name, values in columns.items()}


def fit_class_model(texts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model of the training `texts` (one column), and `word`, `n` and `class` of their vocabulary."""
    scratch = Scratch(texts.sparkSession)
    vocabulary = scratch.write(count_words(texts))
    total, types = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = vocabulary.orderBy(F.desc("n"), "word").limit(FIRST_WORDS).toArrow().column("word").to_numpy()
    frequent = np.append(frequent[frequent != int(END)], int(END))
    if types <= SENT_CLASSES:
        with small_batches(texts.sparkSession):
            vocabulary, between = exchange_numbered(scratch, texts, vocabulary, frequent, int(total))
    else:
        beside = scratch.write(count_neighbours(texts))
        start = first_classes(_entries(beside).filter("times > 0").toDF("a", "b", "n"), frequent)
        vocabulary, between = exchange_vocabulary(scratch, beside, vocabulary, start)
    class_types = np.zeros(OTHER)
    for row in vocabulary.groupBy("class").count().collect():
        class_types[row["class"]] = row["count"]
    between = between[:OTHER, :OTHER]
    sizes = between.sum(0) + 0.5 * (class_types + 1)
    overall = (between.sum(0) + 0.5) / (between.sum() + 0.5 * OTHER)
    follows = np.vstack(((between + PRIOR * overall) / (between.sum(1, keepdims=True) + PRIOR), overall))
    # An unseen word can be of any class; nothing is known about what follows it.
    transition = np.log10(np.column_stack((follows, follows @ (0.5 / sizes))))
    sent = vocabulary.orderBy(F.desc("n"), "word").limit(SENT_WORDS).toArrow()
    words, first = np.unique(np.append(sent.column("word").to_numpy().view(np.uint64), END), return_index=True)
    counts = np.append(sent.column("n").to_numpy(), vocabulary.filter(F.col("word") == int(END)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    placed = np.append(sent.column("class").to_numpy(), END_CLASS)
    # The share of an unseen word in its class is in the transitions already.
    return ClassModel(transition, np.log10(np.append(sizes, 0.5)), words, counts[first], placed[first], int(total), int(types)), vocabulary


def score_documents(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's id with its log10 probabilities: `score` by the class model, `base_score` by
    smoothed word frequencies, and `n_tokens`, `n_known` (those seen in training), `train_tokens`.

    `training` says which rows to learn from. A NULL or empty text is an end alone. Repeated rows count
    as often as they occur and score alike; without training rows all words are unseen.
    """
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    model, vocabulary = fit_class_model(plain.filter("training").select("text"))

    def columns_of(column: str, score):
        def columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            found = [score(part.column(part.schema.get_field_index(column))) for part in slices(batch, TOKEN_BYTES)]
            return {name: pa.concat_arrays([pa.array(f[name]) for f in found]) for name in found[0]}

        return lambda: columns

    kinds = "n_tokens long, n_known long, base_score double, score double, __rest array<struct<at: int, word: long, before: int, after: int>>"
    scored = with_python_columns(plain, kinds, columns_of("text", model.score))
    scored = Scratch(docs.sparkSession).write(scored.drop("text").withColumn("__row", F.monotonically_increasing_id()))
    asked = scored.select("__row", F.explode("__rest").alias("of")).select("__row", "of.*").join(vocabulary, "word", "left")
    found = F.struct("at", "before", "after", F.coalesce("class", F.lit(OTHER)).alias("class"), F.coalesce("n", F.lit(0)).alias("n"))
    rest = asked.groupBy("__row").agg(F.sort_array(F.collect_list(found)).alias("__found"))
    rest = with_python_columns(rest, "__seen long, __base double, __score double", columns_of("__found", model.score_rest))
    more = lambda column, name: (F.col(column) + F.coalesce(name, F.lit(0))).alias(column)
    return scored.join(rest.drop("__found"), "__row", "left").select(
        F.col("id").alias(id_col),
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        more("n_known", "__seen"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        more("base_score", "__base"),
        more("score", "__score"),
    )


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents by a model of four fifths of them, chosen by a checksum of the id."""
    part = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5
    return score_documents(table(spark, source_dir, "documents"), part != 1)
