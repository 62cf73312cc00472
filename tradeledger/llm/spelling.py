"""Spelling variants: words that differ by one character, and the common form behind each.

The vocabulary is sorted and scanned once. For every word the scan fills a
matrix of edit distances to all words before it, of which only the three cells
next to the diagonal can stay within one edit. Adjacent words share a prefix, so
the rows of that prefix are kept and only the rest is computed. Once no earlier
word is within one edit of a prefix, the words that share it have nothing
to compute there.

To scan in parallel, the vocabulary is cut into lists that hold every pair: one
edit leaves the first or the last half of a word as it was. So words go to a
list for their first half and, read backwards, to one for their last half.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.storage import written

WORD = "[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 6
LEAST_COUNT = 5
TIMES_COMMONER = 5
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ROWS_TOGETHER = 20_000


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Words of at least six characters with their number of occurrences ``n``, of five or more.

    A word is a longest run of letters (Latin, with accents); only A-Z is
    lower-cased. NULL and empty texts have no words.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(docs[text], F.lit(WORD), F.lit(0))).alias("run"))
    # Lower-casing the distinct runs is cheaper than lower-casing the texts.
    counts = runs.filter(F.length("run") >= LEAST_LENGTH).groupBy("run").count()
    words = counts.groupBy(F.translate("run", _UPPER, _UPPER.lower()).alias("word")).agg(F.sum("count").alias("n"))
    return words.filter(F.col("n") >= LEAST_COUNT)


def scan_sorted_words(words: list[str], shared: int) -> Iterator[tuple[int, int]]:
    """Positions of all pairs at one edit in a sorted list of distinct words that share ``shared`` characters.

    ``rows[d]`` belongs to the first d characters of the current word. It lists
    the earlier words within one edit of them, each with its distance from one
    character less, as many and one more of its own. Cells beyond a
    word's end compare with padding and are never read as a result.
    """
    same = (1, 0, 1)
    padded = [w + "\0\0" for w in words]
    rows: list[list] = [[] for _ in range(shared + 1)]
    before = ""
    for at, word in enumerate(words):
        depth = shared
        for a, b in zip(word[shared:], before[shared:]):
            if a != b:
                break
            depth += 1
        del rows[depth + 1 :]
        for d in range(depth, len(word)):
            row, c = [], word[d]
            for i, less, equal, more in rows[d]:
                other = padded[i]
                x = min(less + (other[d - 1] != c), equal + 1)
                y = min(equal + (other[d] != c), more + 1, x + 1)
                z = min(more + (other[d + 1 : d + 2] != c), y + 1)
                if x < 2 or y < 2 or z < 2:
                    row.append((i, x, y, z))
            rows.append(row)
        for i, *cells in rows[len(word)]:
            beyond = len(words[i]) - len(word)
            if -1 <= beyond <= 1 and cells[beyond + 1] == 1:
                yield i, at
        for row in rows[shared:]:
            row.append((at, *same))
        before = word


def near_words(counts: DataFrame) -> DataFrame:
    """Every word with each word at exactly one edit: word, n, near and near_n.

    ``counts`` has distinct words of at least six characters and their n.
    """
    length, backwards = F.length("word"), F.reverse("word")
    lists = [
        F.struct(n.alias("length"), F.lit(side).alias("side"), F.substring(w, F.lit(1), F.floor(n / 2).cast("int")).alias("half"), w.alias("read"))
        # A list is for pairs whose shorter word has that length.
        for n in (length, length - 1)
        for side, w in ((0, F.col("word")), (1, backwards))
    ]
    key = ["length", "side", "half"]
    dealt = counts.select("n", F.explode(F.array(*lists)).alias("of")).select("of.*", "n").filter(F.col("length") >= LEAST_LENGTH)
    ordered = dealt.repartition(*key).sortWithinPartitions(*key, "read")

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        rows = (row for batch in batches for row in zip(*(batch[c].tolist() for c in (*key, "read", "n")), strict=True))
        for (shorter, side, half), group in groupby(rows, key=lambda row: row[:3]):
            _, _, _, words, numbers = zip(*group, strict=True)
            if len(words) == 1:
                continue
            texts = [w[::-1] for w in words] if side else words
            for i, j in scan_sorted_words(words, len(half)):
                if shorter in (len(words[i]), len(words[j])):
                    found += (texts[i], numbers[i], texts[j], numbers[j]), (texts[j], numbers[j], texts[i], numbers[i])
            if len(found) >= _ROWS_TOGETHER:
                yield pd.DataFrame(found, columns=["word", "n", "near", "near_n"])
                found = []
        yield pd.DataFrame(found, columns=["word", "n", "near", "near_n"])

    pairs = ordered.mapInPandas(scanned, "word string, n long, near string, near_n long")
    return pairs.distinct()  # both halves of a pair may be equal


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Words of a corpus with the form that each is probably a misspelling of.

    Returns word, n, n_near (words at one edit), form, form_n and root. The form
    is the near word of largest n (of equal ones the first in code-point order) if
    it occurs at least five times as often; else NULL. The root is where the
    forms of forms end, the word itself if it has none. No words give no rows;
    other columns of ``docs`` do not matter.
    """
    counts = written(word_counts(docs, text), "word-counts")
    best = near_words(counts).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    common = -F.col("best.less") >= TIMES_COMMONER * F.col("n")
    formed = written(
        best.select("word", "n_near", F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")),
        "word-forms",
    )
    joined = counts.join(formed, "word", "left").join(_roots(formed.filter("form is not null")), "word", "left")
    return joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms. Every round doubles the steps taken."""
    known = forms.select("word", F.col("form").alias("root"))
    moved = True
    while moved:
        further = known.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = written(known.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "word-roots")
        moved = not step.filter("further is not null").isEmpty()
        known = step.select("word", "root")
    return known
