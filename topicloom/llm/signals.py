"""Counts that describe how much a text looks like prose, as built-in expressions."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm.expressions import (
    let,
    split_words,
    text_hash,
    text_or_empty,
    word_ngram,
)

REPEAT_WINDOW = 8
# The most common function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by this are from have
    der die das und den von zu mit sich des auf ist nicht ein eine
    le la les de et un une du en que qui dans pour au sur
    el los las y del se por con no una para
""".split()


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and these counts for each row's whole ``text``, without a shuffle.

    - ``n_words``, ``n_distinct_words`` and ``word_chars``, the code points in words.
    - ``n_symbols``: characters among ``#*$%&|<>``.
    - ``n_lines``: lines with a word. ``n_dup_lines`` of them equal an earlier one, and
      ``n_closed_lines`` end like a sentence.
    - ``n_repeat_words``: words in runs of eight that occur twice or more, the first time included.
    - ``n_stop_words``, ``n_capital_runs`` and ``n_letterless_words``.
    - ``n_marks``: characters in words that are no letters. ``n_exclamations`` of them are ! or ?,
      and ``n_mark_runs`` counts the places where two or more stand together.

    Words are separated by ASCII white space. All counts are 0 for null and empty texts.
    """
    text = F.col("text")
    parsed = docs.select("doc_id", text_or_empty()).select(
        "doc_id",
        "text",
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        F.regexp_extract_all(text, F.lit(r"[^\p{L}\s\p{M}]+"), 0).alias("marks"),
    )
    marks = F.concat_ws("", "marks")
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(marks, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_lines": F.size("lines"),
        "n_closed_lines": F.size(F.filter("lines", _has_terminal_punctuation)),
        "n_stop_words": F.size(F.filter("words", lambda word: word.isin(STOP_WORDS))),
        "n_capital_runs": F.regexp_count(text, F.lit(r"\p{Lu}\p{Lu}+")),
        "n_letterless_words": F.regexp_count(
            F.concat(F.lit(" "), text), F.lit(r"\s[^\p{L}\s]++(?!\S)")
        ),
        "n_marks": F.length(marks),
        "n_exclamations": F.regexp_count(marks, F.lit("[!?]")),
        "n_mark_runs": F.size(F.filter("marks", lambda run: F.length(run) > 1)),
    }
    return parsed.select(
        "doc_id",
        text_hash(),
        *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _has_terminal_punctuation(line: Column) -> Column:
    return F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(1)).isin(*".!?\"'”»。！？")


def _count_repeated_words(words: Column) -> Column:
    """Windows are compared as text, but only in a document where two of them hash alike."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    windows = F.transform(starts, lambda start: word_ngram(words, start, REPEAT_WINDOW))
    n_windows = F.size(words) - REPEAT_WINDOW + 1
    n_hashes = F.size(F.array_distinct(F.slice(_window_hashes(words), 1, n_windows)))
    return (
        F.when(n_windows < 2, 0)
        .when(n_hashes == n_windows, 0)
        .otherwise(_count_covered_words(_find_repeated_windows(windows)))
    )


def _window_hashes(words: Column) -> Column:
    """The hash of the window at each word, from those of runs of one, two and four words."""

    def doubled(length: int, runs: Column) -> Column:
        following = F.slice(runs, length + 1, F.size(runs))
        return F.zip_with(
            runs, following, lambda a, b: F.shiftleft(a, 4 * length).bitwiseXOR(b)
        )

    hashes = F.transform(words, lambda word: F.xxhash64(word.cast("binary")))
    for length in (1, 2, 4):
        hashes = let(hashes, partial(doubled, length))
    return hashes


def _find_repeated_windows(windows: Column) -> Column:
    """In rising order, the positions of the windows that have an equal."""

    def with_equal_neighbour(ordered: Column) -> Column:
        def has_equal(entry: Column, at: Column) -> Column:
            return entry.window.isin(
                F.get(ordered, at - 1).window, F.get(ordered, at + 1).window
            )

        return F.filter(ordered, has_equal).start

    entries = F.transform(
        windows, lambda x, at: F.struct(x.alias("window"), at.alias("start"))
    )
    return F.sort_array(let(F.sort_array(entries), with_equal_neighbour))


def _count_covered_words(starts: Column) -> Column:
    def state(total: Column, last: Column) -> Column:
        return F.struct(total.alias("total"), last.alias("last"))

    def extend(seen: Column, start: Column) -> Column:
        return state(
            seen.total + F.least(start - seen.last, F.lit(REPEAT_WINDOW)), start
        )

    return F.aggregate(starts, state(F.lit(0), F.lit(-REPEAT_WINDOW)), extend).total
