"""Grouping words that are spelt almost alike.

Words that differ in one code point share everything but a short window. Each
group of words with a common rest is sorted, and its windows are compared along
the sorted list: the rows of the edit matrix for a prefix, kept to the three
cells that one edit can reach, serve every word that begins with it, and a range
whose prefix needs more than one edit is left at once.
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

from ridelens.llm.common import checkpoint, slices

NO_LETTER = re.compile("[^A-Za-z\xc0-\xff]")
#: Code points in which the words of a group may differ, so that a group is
#: bounded by the alphabet and not by the vocabulary.
WINDOW = 3
#: Distinct words counted before a task passes them on, rows read at least before
#: groups are compared, and words that walk down the lists together.
COUNTED, COMPARED, TOGETHER = 500_000, 50_000, 20_000


def count_words(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n) for the words of `text`: runs of Latin letters up to U+00FF, with
    A-Z lower-cased, of at least `least_length` code points and `least_count`
    occurrences. NULL and empty texts have none."""
    word = re.compile("[A-Za-z\xc0-\xff]{%d,}" % least_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

        for batch in batches:
            for text in batch["text"]:
                for part in slices(text.as_py() or "", NO_LETTER):
                    # As bytes, only A-Z have a lower case.
                    counts.update(word.findall(part.encode().lower().decode()))
                if len(counts) > COUNTED:
                    yield counted()
                    counts.clear()
        yield counted()

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least_count)


def _windows(words: DataFrame) -> DataFrame:
    """Every word once per group that it may find near words in, sorted. `rest` is
    what the words of a group share, with the size of the shorter ones; a word
    stands among these and, as `longer`, among the words with one code point
    more than others. `last` tells that the shorter words end with the window."""
    rows = words.withColumn("longer", F.explode(F.array(F.lit(False), F.lit(True))))
    rows = rows.withColumn("size", F.length("word") - F.col("longer").cast("int")).where("size > 0")
    rows = rows.withColumn("start", F.explode(F.expr(f"sequence(0, size - 1, {WINDOW})")))
    behind = f"substr(word, start + {WINDOW + 1} + int(longer))"
    rows = rows.selectExpr(f"concat_ws(' ', size, start, left(word, start), {behind}) AS rest", "longer", "word", "n", "size", "start")
    rows = rows.repartition("rest").sortWithinPartitions("rest", "longer", "word")
    window = F.expr(f"substr(word, start + 1, {WINDOW} + int(longer))")
    return rows.select("rest", "longer", "word", "n", F.rpad(window, WINDOW + 1, "\0").alias("window"), F.expr(f"start + {WINDOW} >= size").alias("last"))


def near_rows(group: np.ndarray, longer: np.ndarray, window: np.ndarray, short: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows (a, b) of one group whose windows are one edit apart, a being one of
    the rows `short`, which are not `longer`. Rows are sorted by group, `longer`
    and window; `window` has a column per code point, filled up with zeros.

    All words `short` walk down the sorted lists together. A step goes from a
    prefix to those one code point longer and turns its matrix row, the cells
    left of, on and right of the diagonal, into theirs. Prefixes with no cell
    below 2 are left.
    """
    size = (window != 0).sum(1)
    padded = np.pad(window, ((0, 0), (1, 2)))  # column k is code point k - 1
    new = np.append(True, (group[1:] != group[:-1]) | (longer[1:] != longer[:-1]))
    starts = np.flatnonzero(new)  # rows at which the prefixes of this depth begin
    # A word starts at the lists of shorter and of longer words of its group.
    own = np.cumsum(new)[short] - 1
    other = np.minimum(own + 1, len(starts) - 1)
    both = (other > own) & (group[starts[other]] == group[short])
    word, prefix = np.concatenate([short, short[both]]), np.concatenate([own, other[both]])
    left, on, right = (np.full(len(word), cell, np.int8) for cell in (2, 0, 1))
    found = []
    for depth in range(window.shape[1] + 1):
        row = starts[prefix]
        over = size[row] == depth
        hit = over & (np.where(size[word] == depth, on, left) == 1)
        found.append((word[hit], row[hit]))
        if over.all():
            break
        new[1:] |= window[1:, depth] != window[:-1, depth]
        deeper = np.flatnonzero(new)
        first = np.searchsorted(deeper, starts)
        many = np.where(over, 0, np.diff(first, append=len(deeper))[prefix])
        at = np.repeat(np.arange(len(word)), many)
        child = np.arange(len(at)) + np.repeat(first[prefix] - np.cumsum(many) + many, many)
        word, letter, starts = word[at], window[deeper[child], depth], deeper
        # An edit that drops, adds or replaces a code point costs 1.
        next_left = np.minimum(on[at] + 1, left[at] + (padded[word, depth] != letter))
        next_on = np.minimum(np.minimum(right[at], next_left) + 1, on[at] + (padded[word, depth + 1] != letter))
        next_right = np.minimum(next_on + 1, right[at] + (padded[word, depth + 2] != letter))
        near = np.minimum(np.minimum(next_left, next_on), next_right) < 2
        word, prefix, left, on, right = (x[near] for x in (word, child, next_left, next_on, next_right))
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    return a, b


def _compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """What the words of whole groups find in them: how many near words, and the
    most frequent, the first in order if several are. The shorter and the longer
    ones are told apart."""
    changes = np.append(True, pc.not_equal(table["rest"][1:], table["rest"][:-1]).to_numpy(zero_copy_only=False))
    group = np.cumsum(changes)
    alone = np.bincount(group)[group] == 1
    table, group = table.filter(~alone), group[~alone]
    longer, last, n = (table[c].to_numpy() for c in ("longer", "last", "n"))
    window = np.frombuffer("".join(table["window"].to_pylist()).encode("utf-32-le"), np.uint32).reshape(-1, WINDOW + 1)
    short = np.flatnonzero(~longer)
    for i in range(0, len(short), TOGETHER):
        # The words' groups, which may hold more shorter words than these.
        words = short[i : i + TOGETHER]
        low, high = np.searchsorted(group, [group[words[0]], group[words[-1]] + 1])
        cut = slice(low, high)
        a, b = near_rows(group[cut], longer[cut], window[cut], words - low)
        a, b = a + low, b + low
        # Words that differ only behind the window meet again in the next one.
        here = last[a] | ~longer[b] | (window[a, :WINDOW] != window[b, :WINDOW]).any(1)
        a, b = a[here], b[here]
        back = longer[b]  # shorter words find each other anyway
        a, b = np.concatenate([a, b[back]]), np.concatenate([b, a[back]])
        order = np.lexsort((b, -n[b], longer[b], a))
        a, b = a[order], b[order]
        firsts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (longer[b[1:]] != longer[b[:-1]]))[: len(a)])
        near = pa.array(np.diff(firsts, append=len(a)))
        word, form = (table["word"].take(x[firsts]).combine_chunks() for x in (a, b))
        yield pa.RecordBatch.from_arrays([word, near, pa.array(n[b[firsts]]), form], ["word", "n_near", "form_n", "form"])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted groups, holding little more than one at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= COMPARED:
            table = pa.Table.from_batches(held)
            cut = pc.index(table["rest"], table["rest"][-1]).as_py()
            if cut:
                yield from _compare(table[:cut])
            held = table[cut:].combine_chunks().to_batches()
    if sum(map(len, held)):
        yield from _compare(pa.Table.from_batches(held))


def near_words(words: DataFrame) -> DataFrame:
    """`words` (word, n; every word once) with n_near, the number of words that one
    inserted, dropped or replaced code point makes of it, and the most frequent
    of them as `form` with its `form_n`, if that is at least twice `n`. Of equally
    frequent ones the first in code point order counts."""
    found = _windows(words).mapInArrow(_scan, "word string, n_near long, form_n long, form string")
    rows = words.selectExpr("word", "n", "0L AS n_near", "NULL AS best").unionByName(
        found.selectExpr("word", "NULL AS n", "n_near", "struct(-form_n AS less, form) AS best")
    )
    rows = rows.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    often = F.when(-F.col("best.less") >= 2 * F.col("n"), F.col("best"))
    return rows.select("word", "n", "n_near", often["form"].alias("form"), (-often["less"]).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, root) with the form of each word as its root: the
    end of each chain of forms. Every round doubles the stretch that is known, and
    as counts double with each form, no chain needs more than six."""
    while True:
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = forms.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further")
        moved = checkpoint(moved)
        forms = moved.drop("further")
        if moved.where("further IS NOT NULL").isEmpty():
            return forms


def group_variants(words: DataFrame) -> DataFrame:
    """Every word of `words` (word, n) with its near words and `form`, as
    `near_words` gives them, and `root`: from word to form to the last one. Words
    without a form are their own root. An empty table gives an empty one."""
    near = checkpoint(near_words(checkpoint(words)))
    roots = _roots(near.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    both = near.join(roots, "word", "left")
    return both.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
