"""Groups of words that are spelled nearly alike, from the words of all texts.

Words one edit apart stay at most one edit apart when their letters are hashed
to a few symbols.  So the words are *reduced* to that small alphabet, every
string one edit away from a reduced word is generated, and those that are
reduced words themselves name the candidates, which are then compared letter by
letter.  With few symbols a neighbourhood is small enough to be complete.  Most
generated strings belong to no word; a bit map of fixed size, which holds the
reduced words, drops them before anything is shuffled.

Tables with a row per word are always joined by sorting both sides.  Their stored
files are compressed many times over, so that Spark would take a large vocabulary
for a small table and gather it in the driver's memory.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.frames import map_batches, map_rows, pieces, stored
from shopmarts.llm.words import mixed

#: Letters of words after lower-casing A-Z.
LETTERS = "[a-zÀ-ÿ]"
#: Different words counted at once in a task before they are handed on.
COUNTED = 500_000
SYMBOLS = 8
MAP_BITS = 1 << 26
#: Letters whose neighbourhoods are generated at once.
LETTERS_AT_ONCE = 1 << 17
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def count_words(docs: DataFrame, least_letters: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in the column ``text`` of all rows.

    A word is a longest run of letters from A to Z and U+00C0 to U+00FF; only
    A-Z are lower-cased.  Words with fewer than ``least_letters`` are left out.
    """
    runs = re.compile(f"{LETTERS}{{{least_letters},}}")

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()),
                                           pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for part in pieces(batch):
                for text in pc.ascii_lower(part.column(0)).drop_null().to_pylist():
                    counts.update(runs.findall(text))
                if len(counts) > COUNTED:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    return map_batches(docs.select("text"), run, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n"))


class Reduced:
    """Words as strings over a few symbols, each hashed to 64 bits.

    The hash adds up a value for each place, so that of an edited string
    follows from the sums before and after the edit.
    """

    def __init__(self, words: list[str], symbols: int):
        self.symbols = symbols
        sizes = np.array([len(w) for w in words], np.int64)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.ends = np.cumsum(sizes)
        self.word = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(letters)) - np.repeat(self.ends - sizes, sizes)
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(sizes, default=0), BASE)]))
        self.power, self.end_power = powers[place], powers[sizes]
        self.value = (letters % symbols + 1).astype(np.uint64) * self.power
        sums = np.concatenate([[np.uint64(0)], np.cumsum(self.value)])
        self.total = sums[self.ends] - sums[self.ends - sizes]
        self.before = sums[:-1] - np.repeat(sums[self.ends - sizes], sizes)

    def keys(self) -> np.ndarray:
        return mixed(self.total)

    def neighbourhood(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Word numbers and keys of all strings up to one edit away, some of them repeated."""
        symbols = np.arange(1, self.symbols + 1, dtype=np.uint64)
        yield (np.repeat(np.arange(len(self.total)), self.symbols),
               mixed((self.total[:, None] + symbols * self.end_power[:, None]).ravel()))
        for a in range(0, len(self.word), LETTERS_AT_ONCE):
            s = slice(a, a + LETTERS_AT_ONCE)
            word, before, power = self.word[s], self.before[s], self.power[s]
            rest = self.total[word] - before
            after = rest - self.value[s]
            yield word, mixed(before + after * INVERSE)
            for symbol in symbols:
                yield word, mixed(before + symbol * power + after)
                yield word, mixed(before + symbol * power + rest * BASE)


def bit_map(keys: DataFrame, bits: int) -> np.ndarray:
    """One bit for each key modulo ``bits``; its size does not grow with the keys."""
    slot = F.pmod("key", F.lit(bits)) + 1
    rows = (keys.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toArrow())
    found = np.zeros((-(-bits // 32768), 4096), np.uint8)
    for bucket, part in zip(rows["bucket"].to_pylist(), rows["bits"].to_pylist()):
        found[bucket - 1] = np.frombuffer(part, np.uint8)
    return found.ravel()


def near_words(words: DataFrame, symbols: int = SYMBOLS, bits: int = MAP_BITS) -> DataFrame:
    """Rows ``word``, ``n``, ``other``, ``other_n`` for all ordered pairs exactly one edit apart.

    ``words`` holds each ``word`` once, with its count ``n``.
    """
    keyed = stored(map_rows(words, ["word"], {"key": "long"},
                            lambda w: [Reduced(w, symbols).keys().view(np.int64)]), "spelling-words")
    known = words.sparkSession.sparkContext.broadcast(bit_map(keyed, bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for word, keys in Reduced(batch.column(0).to_pylist(), symbols).neighbourhood():
                slot = keys.view(np.int64) % bits
                hit = (known.value[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
                found.append(np.stack([word[hit], keys[hit].view(np.int64)]))
            word, key = np.unique(np.concatenate(found, axis=1), axis=1)
            near = batch.take(pa.array(word))
            yield pa.RecordBatch.from_arrays([near.column(0), near.column(1), pa.array(key)],
                                             ["word", "n", "key"])

    asked = map_batches(keyed.select("word", "n"), run, "word string, n long, key long")
    others = keyed.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "key")
    return (asked.join(others.hint("merge"), "key").where(F.levenshtein("word", "other", 1) == 1)
            .select("word", "n", "other", "other_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms; each round doubles the steps taken."""
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = stored(roots, "spelling-roots")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next")).hint("merge")
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def group_spellings(words: DataFrame, ratio: int = 2) -> DataFrame:
    """The usual spelling of each word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``words`` has unique ``word`` values with their count ``n``.  Two words are
    near if one inserted, deleted or replaced letter turns one into the other.
    ``form`` is the most frequent near word (the first in code-point order, if
    several are), provided it is at least ``ratio`` times (2 or more) as
    frequent as the word, else null.  ``root`` follows the forms to the last
    one.  ``n_near`` counts the near words.  Without words the result is empty.
    """
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    forms = stored(words.join(near.hint("merge"), "word", "left").select(
        "word", F.when(usual, F.col("best.other")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "spelling-forms")
    return forms.join(last_forms(forms).hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """:func:`group_spellings` of the words in the column ``text`` that occur ``least_count`` times.

    Null and empty texts have no words; repeated rows count each time.
    """
    words = count_words(docs, least_letters).where(F.col("n") >= least_count)
    return group_spellings(stored(words, "spelling-counts"))
