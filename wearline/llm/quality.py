"""Line-level quality filtering: remove lines that fail a rule, and reject documents that lose too much text.

All logic is expressed as per-row Spark SQL, so there is no shuffle and no Python on the executors. No lambda captures
an outer array, which keeps the cost at O(n log n) in the text length regardless of how the optimizer collapses
projections.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wearline.functions.sql import ident, literal

WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOL = "[#*$%&|<>]"
SENTENCE_END = r"[.!?…](?=[\"'”’)\]]*+(?:\s|\z))|[。！？।؟]"
MENU_SEPARATOR = "[|»›•·]"
# A line consisting of a link label is navigation; a short line containing a notice is legal or site boilerplate.
LINK_LABELS = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next",
    "previous",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)
NOTICES = (
    "all rights reserved",
    "cookie policy",
    "copyright ©",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "uses cookies",
)
WINDOW_WORDS = 3


@dataclass(frozen=True)
class LineRules:
    """Thresholds and phrase lists for the quality rules.

    Attributes:
        max_symbol_share: maximum fraction of a line's characters that are symbols or repeated punctuation. A line
            fails the punctuation rule if it exceeds this or has no sentence terminator.
        menu_item_chars: a line is navigation if it splits into three or more items of at most this mean length.
        notice_chars: maximum length of a boilerplate line; longer lines are assumed to merely mention the phrase.
        max_lost_share: a document is rejected if more than this fraction of its lines' characters is removed.
        min_words: minimum word count of a document, checked before line filtering.
        max_repeated_percent: maximum percentage of words in duplicate trigrams, also checked before line filtering.
        link_labels: a line that equals one of these, ignoring case and surrounding punctuation, is navigation.
        notices: a short line that contains one of these, ignoring case, is boilerplate. Both lists hold literal text
            in any script and default to English. An empty list disables its rule.
    """

    max_symbol_share: float = 0.1
    menu_item_chars: int = 30
    notice_chars: int = 160
    max_lost_share: float = 0.5
    min_words: int = 50
    max_repeated_percent: int = 50
    link_labels: Sequence[str] = LINK_LABELS
    notices: Sequence[str] = NOTICES

    def broken_by(self, line: str) -> str:
        """Build a SQL expression for the name of the first rule a line violates, or null if it passes."""
        separator_count = f"regexp_count({line}, {literal(MENU_SEPARATOR)})"
        is_menu = f"{separator_count} >= greatest(2, length({line}) / {self.menu_item_chars} - 1)"
        # Unicode character classes are slower, so enable them only for non-ASCII labels.
        flags = "i" if all(map(str.isascii, self.link_labels)) else "iU"
        is_link = f"{line} RLIKE " + literal(
            rf"(?{flags})\A\W*+(?:{_build_phrase_pattern(self.link_labels)})\W*+\z"
        )
        notice_pattern = literal(_build_phrase_pattern(self.notices).lower())
        is_notice = f"length({line}) <= {self.notice_chars} AND lower({line}) RLIKE {notice_pattern}"
        symbol_count = f"length({line}) - length(regexp_replace({line}, {literal(SYMBOL + '|[!?]{2,}+')}, ''))"
        is_prose = f"{line} RLIKE {literal(SENTENCE_END)} AND {symbol_count} <= {self.max_symbol_share}D * length({line})"
        return (
            f"CASE WHEN {is_menu} OR {is_link} THEN 'navigation' WHEN {is_notice} THEN 'boilerplate' "
            f"WHEN NOT ({is_prose}) THEN 'punctuation' END"
        )


def clean_lines(
    docs: DataFrame, rules: LineRules = LineRules(), text: str = "text"
) -> DataFrame:
    """Add the cleaned text, a pass/fail flag and the underlying quality metrics to each row.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``base_failed`` are computed on
    the original text. Lines are then deduplicated and filtered to produce ``clean_text``. ``n_navigation_lines``,
    ``n_boilerplate_lines`` and ``n_punctuation_lines`` count the distinct lines each rule removed, ``lost_share`` is
    the fraction of characters removed, and ``kept`` indicates whether the document passes.

    If no line is removed, the text is returned unchanged; otherwise blank lines are dropped too. Null and empty texts
    have zero counts and fail the minimum word count. There is no length limit, and duplicate rows are evaluated
    independently. Input columns are passed through unless an output column of the same name replaces them.
    """

    def sum_lengths(array_col: str) -> str:
        return f"BIGINT(length(concat_ws('', {array_col})))"

    def count_violations(rule: str) -> str:
        return f"BIGINT(size(filter(faults, fault -> fault = '{rule}')))"

    df = docs.selectExpr(
        "struct(*) AS row", f"coalesce(STRING({ident(text)}), '') AS text"
    )
    df = _evaluate_once(
        df,
        {
            "words": f"array_remove(split(text, {literal(WHITE_SPACE)}), '')",
            "lines": f"filter(split(text, '\\n'), line -> line RLIKE {literal(WORD_CHARACTER)})",
        },
    )
    df = _evaluate_once(
        df,
        {"windows": _sorted_windows("words"), "first_lines": "array_distinct(lines)"},
    )
    df = _evaluate_once(
        df, {"faults": f"transform(first_lines, line -> {rules.broken_by('line')})"}
    )
    df = _evaluate_once(
        df,
        {
            "good_lines": "array_compact(zip_with(first_lines, faults, (line, fault) -> IF(fault IS NULL, line, NULL)))",
            "repeated": _count_words_in_repeated_windows("windows"),
        },
    )
    removed_fraction = f"coalesce(1 - try_divide({sum_lengths('good_lines')}, {sum_lengths('lines')}), 0D)"
    base_failed = f"(size(words) < {rules.min_words} OR 100L * repeated > {rules.max_repeated_percent}L * size(words))"
    output_exprs = {
        "n_words": "BIGINT(size(words))",
        "word_chars": sum_lengths("words"),
        "n_symbols": f"BIGINT(regexp_count(text, {literal(SYMBOL)}))",
        "n_dup_lines": "BIGINT(size(lines) - size(first_lines))",
        "n_repeat_words": "BIGINT(repeated)",
        "base_failed": base_failed,
        "kept": f"NOT {base_failed} AND {removed_fraction} <= {rules.max_lost_share}D",
        **{
            f"n_{rule}_lines": count_violations(rule)
            for rule in ("navigation", "boilerplate", "punctuation")
        },
        "lost_share": removed_fraction,
        "clean_text": f"IF(size(good_lines) = size(lines), STRING(row.{ident(text)}), array_join(good_lines, '\\n'))",
    }
    passthrough_cols = [
        f"row.{ident(name)}"
        for name in docs.columns
        if name.lower() not in output_exprs
    ]
    return df.selectExpr(
        *passthrough_cols, *(f"{expr} AS {name}" for name, expr in output_exprs.items())
    )


def _build_phrase_pattern(phrases: Sequence[str]) -> str:
    """Build a regex that matches any of the phrases literally. An empty list matches nothing."""
    return (
        "|".join(
            re.sub(r"[\\^$.|?*+()\[\]{}]", r"\\\g<0>", phrase)
            for phrase in phrases
            if phrase
        )
        or "(?!)"
    )


def _evaluate_once(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add columns through a single-row generator, which stops predicate pushdown from re-evaluating them."""
    fields = ", ".join(f"{expr} AS {name}" for name, expr in exprs.items())
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def _sorted_windows(words: str) -> str:
    """Build a SQL expression for all word n-grams and their positions, sorted so that duplicates are adjacent."""
    count = f"greatest(size({words}) - {WINDOW_WORDS - 1}, 0)"
    shifted = ", ".join(
        f"slice({words}, {offset + 1}, {count})" for offset in range(WINDOW_WORDS)
    )
    return f"sort_array(arrays_zip({shifted}, slice(sequence(0, size({words})), 1, {count})))"


def _count_words_in_repeated_windows(windows: str) -> str:
    is_duplicate = " AND ".join(
        f"a.`{field}` = b.`{field}`" for field in range(WINDOW_WORDS)
    )
    positions = ", ".join(
        f"{side}.`{WINDOW_WORDS}` + {offset}"
        for side in "ab"
        for offset in range(WINDOW_WORDS)
    )
    pairs = f"zip_with({windows}, slice({windows}, 2, size({windows})), (a, b) -> IF({is_duplicate}, array({positions}), NULL))"
    return f"size(array_distinct(flatten(array_compact({pairs}))))"
