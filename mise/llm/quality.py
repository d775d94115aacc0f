"""Line-first cleaning: judge each line, drop failures, then judge what is left.

Web text mixes prose with menus, notices and shouting. Each line is tested
on its own; lines that fail are removed, and a document that loses too large
a share of its words' characters is rejected as a whole. A few document-wide
counts (length, repeated passages) can reject it as well.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from mise.llm.common import values, words_of

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Phrases of page furniture; a short line holding one is boilerplate.
BOILERPLATE = re.compile(
    r"accept (all )?cookies|we use cookies|cookie (policy|settings)|privacy policy|"
    r"terms of (use|service)|all rights reserved|enable javascript|skip to (main )?content|"
    r"subscribe to (our|the) newsletter|sign up for (our|the)|log ?in to continue|"
    r"click here to|share (this|on) (facebook|twitter|article|page)|lorem ipsum",
    re.IGNORECASE)
SEPARATORS = frozenset("| » « › ‹ • · > / ::".split())
SENTENCE_MARKS = re.compile(r"[.!?…:;。！？؟।]")
NOISY_WORD = re.compile(r"(?:!{2,}|[#*$%&<>=~^_+]{2,})(?=\s|$)")


class LineRules(NamedTuple):
    """Limits of the line tests and of the verdict on a document."""

    unpunctuated_words: int = 12      # a line this long needs some sentence mark
    separator_share: float = 0.2      # menu separators per word
    noisy_share: float = 0.3          # words ending in runs of symbols or "!!"
    repeated_share: float = 0.5       # words equal to the word before
    boilerplate_words: int = 30       # longer lines may mention such phrases
    max_lost: float = 0.3             # share of word characters lines may take away


def line_fails(line: str, rules: LineRules = LineRules()) -> bool:
    """Whether one line is navigation, boilerplate, noise or unpunctuated text.

    Lines without a word never fail.
    """
    words = line.split()
    n = len(words)
    if not n:
        return False
    if n >= rules.unpunctuated_words and not SENTENCE_MARKS.search(line):
        return True
    separators = sum(map(SEPARATORS.__contains__, words))
    if separators >= 3 and separators >= rules.separator_share * n:
        return True
    if n >= 3 and len(NOISY_WORD.findall(line)) > rules.noisy_share * n:
        return True
    if n >= 6 and sum(map(str.__eq__, words, words[1:])) > rules.repeated_share * n:
        return True
    return n <= rules.boilerplate_words and BOILERPLATE.search(line) is not None


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words found twice or more in the text.

    Windows are compared by rolled 64-bit hashes first; those with equal
    hashes are then compared word by word.
    """
    starts = len(words) - window + 1
    if starts < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolled = np.zeros(starts, np.uint64)
    for i in range(window):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + starts]
    order = np.argsort(rolled, kind="stable")
    same = rolled[order[1:]] == rolled[order[:-1]]
    if not same.any():
        return 0
    suspects = np.unique(np.concatenate([order[1:][same], order[:-1][same]])).tolist()
    seen: dict[tuple[bytes, ...], int] = {}
    windows = [tuple(words[i:i + window]) for i in suspects]
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    steps = np.zeros(len(words) + 1, np.int64)
    for i, w in zip(suspects, windows, strict=True):
        if seen[w] > 1:
            steps[i] += 1
            steps[i + window] -= 1
    return int(np.count_nonzero(np.cumsum(steps)))


def word_chars(text: str) -> int:
    return len(text) - sum(map(text.count, WHITE_SPACE))


def judge(text: str | None, rules: LineRules = LineRules()) -> dict:
    """Counts, verdict and cleaned text of one document (null: an empty one)."""
    text = text or ""
    words = words_of(text)
    chars = word_chars(text)
    kept_lines, seen, duplicates, lost = [], set(), 0, 0
    for line in text.split("\n"):
        if line.strip(WHITE_SPACE):
            duplicates += line in seen
            seen.add(line)
            if line_fails(line, rules):
                lost += word_chars(line)
                continue
        kept_lines.append(line)
    repeated = repeated_words(words)
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    return {
        "n_words": len(words),
        "word_chars": chars,
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": duplicates,
        "n_repeat_words": repeated,
        "base_failed": failed,
        "kept": not failed and lost <= rules.max_lost * chars,
        "lost_share": lost / chars if chars else 0.0,
        "clean_text": "\n".join(kept_lines) if lost else text,
    }


COUNTS = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint",
          "n_dup_lines": "bigint", "n_repeat_words": "bigint", "base_failed": "boolean",
          "kept": "boolean", "lost_share": "double"}
_ARROW = {"bigint": pa.int64(), "boolean": pa.bool_(), "double": pa.float64(),
          "string": pa.string()}


def quality_report(text: Column, with_text: bool = False,
                   rules: LineRules = LineRules()) -> Column:
    """A struct per text: counts, ``kept``, and with ``with_text`` the cleaned text.

    Null and empty texts have no words, so they fail. Each row is judged
    alone: repeated rows get equal reports, and an empty table stays empty.
    """
    fields = COUNTS | ({"clean_text": "string"} if with_text else {})
    kind = pa.struct([(name, _ARROW[t]) for name, t in fields.items()])

    def report(texts: pa.Array) -> pa.Array:
        rows = [judge(t, rules) for t in values(texts)]
        return pa.array([{k: r[k] for k in fields} for r in rows], kind)

    return F.arrow_udf(report, ", ".join(f"{k} {t}" for k, t in fields.items()))(text)
