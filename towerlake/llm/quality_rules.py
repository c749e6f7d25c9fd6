"""Heuristic quality rules (after Rae et al., 2021), compiled from a table into one projection.

Only built-in expressions are used: there is no Python on the executors and no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlake.functions.labels import label_list
from towerlake.llm.tables import let, with_struct_fields
from towerlake.llm.words import split_on_whitespace

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = """
    a and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el las lo los no para por se su una y
""".split()

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


@dataclass(frozen=True)
class Threshold:
    """A document passes if ``least <= count / per <= most``; without ``per``, by the count alone.

    A ``base`` rule marks text that is unusable whatever the other rules say.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    base: bool = False

    def __post_init__(self) -> None:
        if self.count not in COUNT_COLUMNS or self.per not in (None, *COUNT_COLUMNS):
            raise ValueError(
                f"Rule {self.name} must use counts out of {', '.join(COUNT_COLUMNS)}"
            )

    def is_broken(self, counts: Column) -> Column:
        """Compare in whole numbers, so that a ratio exactly on its bound passes."""

        def excess(bound: float | None) -> Column:
            if bound is None:
                return F.lit(0)
            top, bottom = Fraction(str(bound)).as_integer_ratio()
            return (
                counts[self.count] * bottom
                - (counts[self.per] if self.per else 1) * top
            )

        return (excess(self.least) < 0) | (excess(self.most) > 0)


THRESHOLDS = (
    Threshold("too_short", "n_words", least=50, base=True),
    Threshold("repeated_phrases", "n_repeat_words", "n_words", most=0.5, base=True),
    Threshold("too_long", "n_words", most=100_000),
    Threshold("word_length", "word_chars", "n_words", least=2.5, most=12),
    Threshold("symbols", "n_symbols", "n_words", most=0.1),
    Threshold("few_stop_words", "n_stop_words", "n_words", least=0.05),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", most=0.3),
    Threshold("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    Threshold("ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in three-word windows that occur twice or more, by sorting the windows."""

    def covered(ordered: Column) -> Column:
        def has_twin(entry: Column, index: Column) -> Column:
            before, after = (F.get(ordered, index + step)["phrase"] for step in (-1, 1))
            return (entry["phrase"] == before) | (entry["phrase"] == after)

        starts = F.filter(ordered, has_twin)["start"]
        positions = F.transform(
            starts, lambda start: F.array(start, start + 1, start + 2)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    def window(word: Column, start: Column) -> Column:
        phrase = F.concat_ws(
            " ", word, F.get(words, start + 1), F.get(words, start + 2)
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    openers = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return let(F.sort_array(F.transform(openers, window)), covered)


def _compute_text_counts(text: Column, stop_words: Iterable[str]) -> Column:
    def count_if(values: Column, condition: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(values, condition))

    def measure(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": count_if(words, lambda word: word.isin(spellings)),
            "n_lines": F.size(lines),
            "n_bullet_lines": count_if(
                lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s")
            ),
            "n_ellipsis_lines": count_if(lines, _ends_with_ellipsis),
        }
        return F.struct(
            *(counts[name].cast("bigint").alias(name) for name in COUNT_COLUMNS)
        )

    spellings = sorted(
        {form for word in stop_words for form in (word, word.title(), word.upper())}
    )
    worded = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(
        split_on_whitespace(text),
        lambda words: let(worded, lambda lines: measure(words, lines)),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    return F.right(line, F.lit(8)).rlike(r"(\.\.\.|…)\s*$")


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNTS`` of each whole ``text``, ``base_failed``, ``kept`` and ``broken_rules``.

    Every row is judged on its own, repeated ones too, and columns of these names are replaced.
    A null text counts as empty: all its counts are 0, and it breaks no rule about a ratio.
    """

    def verdict(counts: Column) -> Column:
        def broken(rules: Iterable[Threshold]) -> Column:
            return label_list({rule.name: rule.is_broken(counts) for rule in rules})

        return F.struct(
            *(counts[name].alias(name) for name in COUNT_COLUMNS),
            (F.size(broken(rule for rule in thresholds if rule.base)) > 0).alias(
                "base_failed"
            ),
            (F.size(broken(thresholds)) == 0).alias("kept"),
            broken(thresholds).alias("broken_rules"),
        )

    judged = let(
        _compute_text_counts(F.coalesce("text", F.lit("")), stop_words), verdict
    )
    return with_struct_fields(docs, judged)
