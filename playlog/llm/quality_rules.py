"""Quality rules for texts: a table of thresholds compiled into one projection.

All measures are column expressions over the text, so the rules run inside the
scan's stage without a shuffle and without user-defined functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.llm.arrow_text import col

#: Frequent function words of the languages of the corpus.
STOP_WORDS = (
    "the of and to in a is that for it as was with be by on not are this from or have an at which "
    "der die das und ist nicht ein eine von mit zu den auf für im dem des auch als an es "
    "le la les de et des un une est que pour dans en du qui pas sur au avec ce "
    "el los las del y que en un una es por con para no se su al lo como más"
).split()
#: ASCII white space, which alone separates words.
_BLANKS = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class Rule:
    """A text passes if ``part / whole`` lies between ``least`` and ``most``; a bound of None is open."""

    name: str
    part: str
    whole: str | None = None
    least: float | None = None
    most: float | None = None


#: Parts and wholes are fields of :func:`measures`.
RULES = (
    Rule("length", "n_words", least=50),
    Rule("repeated_words", "n_repeat_words", "n_words", most=0.5),
    Rule("word_length", "word_chars", "n_words", least=2, most=15),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("stop_words", "n_stop_words", "n_words", least=0.01),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.6),
)
#: Rules whose failure is reported as ``base_failed``.
BASE_RULES = ("length", "repeated_words")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, wherever the planner moves the expression."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _has_word(line: Column) -> Column:
    return F.btrim(line, F.lit(_BLANKS)) != ""


def _repeat_words(words: Column) -> Column:
    """Words in windows of three that occur at least twice."""
    last = F.greatest(F.size(words) - 2, F.lit(0))
    # Hashes of the windows with their places, equal ones side by side.
    windows = F.sort_array(F.transform(F.slice(words, F.lit(1), last), lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))))

    def places(ordered: Column) -> Column:
        return F.sort_array(F.transform(F.filter(ordered, lambda w, i: F.coalesce(
            w.h == F.get(ordered, i + 1).h, F.lit(False)) | F.coalesce(w.h == F.get(ordered, i - 1).h, F.lit(False))), lambda w: w.i))

    return F.aggregate(
        _let(windows, places), F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda s, i: F.struct((s.n + F.least(F.lit(3), i - s.last)).alias("n"), i.alias("last")), lambda s: s.n)


def measures(text: Column) -> Column:
    """A struct of counts of the text's words, characters, symbols, lines and repeats.

    A word repeats if it lies in a window of three words that occurs at least
    twice in the text.  A line is repeated if it has a word and equals an
    earlier line.
    """
    def counted(whole: Column, words: Column, lines: Column) -> Column:
        return F.struct(*(value.cast("long").alias(name) for name, value in {
            "n_words": F.size(words),
            "word_chars": F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.length(w)),
            "n_symbols": F.length(whole) - F.length(F.translate(whole, "#*$%&|<>", "")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeat_words(words),
            "n_stop_words": F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))),
        }.items()))

    def split(whole: Column) -> Column:
        words = F.filter(F.split(F.btrim(whole, F.lit(_BLANKS)), r"[\x20\x09-\x0D]+"), lambda w: w != "")
        lines = F.filter(F.split(whole, "\n"), _has_word)
        return _let(words, lambda w: _let(lines, lambda n: counted(whole, w, n)))

    return _let(F.coalesce(text, F.lit("")), split)


def _fails(rule: Rule, of: Column) -> Column:
    value = F.try_divide(of[rule.part], of[rule.whole]) if rule.whole else of[rule.part]
    below = value < rule.least if rule.least is not None else F.lit(False)
    above = value > rule.most if rule.most is not None else F.lit(False)
    return F.coalesce(below | above, F.lit(False))


def judge(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the fields of :func:`measures`, ``failed_rules`` and ``kept`` (no rule failed).

    A null text counts as empty, and an empty text fails the length rule.  A
    ratio over nothing fails no rule.  Equal rows get equal verdicts.  Columns
    named like new ones are replaced.
    """
    def verdict(m: Column) -> Column:
        failed = F.filter(F.array(*(F.when(_fails(r, m), F.lit(r.name)) for r in rules)), lambda name: name.isNotNull())
        return _let(failed, lambda f: F.struct(m.alias("m"), f.alias("failed_rules"), (F.size(f) == 0).alias("kept")))

    new = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")
    judged = docs.withColumn("_judged", _let(measures(col(text)), verdict))
    return judged.select(*(col(c) for c in docs.columns if c not in (*new, "failed_rules", "kept")),
                         *(F.col(f"_judged.m.{n}").alias(n) for n in new), "_judged.failed_rules", "_judged.kept")


def document_quality(documents: DataFrame) -> DataFrame:
    """Per document: its measures, whether a basic rule failed and whether it is kept."""
    judged = judge(documents.select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         F.arrays_overlap("failed_rules", F.array(*map(F.lit, BASE_RULES))).alias("base_failed"), "kept",
                         "n_stop_words", "failed_rules")
