"""Straightforward per-row Python versions of the text rules, used only to check the Spark ones.

They follow the written rules character by character (explicit scans instead of regular
expressions where the rule is about positions), so they share no code with the library.
"""

from __future__ import annotations

import html
import re
import unicodedata
from fractions import Fraction

#: The 28 marks that give way to a space.
MARKS = "\"$%&'()*+,-.:;<=>@[\\]^_`{|}~"


def is_space(c: str) -> bool:
    return c.isspace()


def word_char(c: str) -> bool:
    return unicodedata.category(c)[0] in "LN" or c in "_'"


def replace_words(text: str, forms: dict[str, str]) -> str:
    ordered = sorted(forms, key=lambda f: (-len(f), f))
    out, i, n = [], 0, len(text)
    while i < n:
        done = False
        if i == 0 or not word_char(text[i - 1]):
            for f in ordered:
                j = i + len(f)
                if text.startswith(f, i) and (j >= n or not word_char(text[j])):
                    out.append(forms[f])
                    i = j
                    done = True
                    break
        if not done:
            out.append(text[i])
            i += 1
    return "".join(out)


def replace_emoji(text: str, names: dict[str, str]) -> str:
    ordered = sorted(names, key=lambda f: (-len(f), f))
    out, i = [], 0
    while i < len(text):
        for f in ordered:
            if text.startswith(f, i):
                out.append(f" {names[f]} ")
                i += len(f)
                break
        else:
            out.append(text[i])
            i += 1
    return "".join(out)


def strip_urls(text: str) -> str:
    out, i, n = [], 0, len(text)
    while i < n:
        if text.startswith("http", i) or text.startswith("www", i):
            j = i + (4 if text.startswith("http", i) else 3)
            k = j
            while k < n and not is_space(text[k]):
                k += 1
            if k > j:
                i = k
                continue
        out.append(text[i])
        i += 1
    return "".join(out)


def strip_tags(text: str) -> str:
    out, i, n = [], 0, len(text)
    while i < n:
        if text[i] == "<":
            j = i + 1
            while j < n and text[j] not in ">\n":
                j += 1
            if j < n and text[j] == ">":
                i = j + 1
                continue
        out.append(text[i])
        i += 1
    return "".join(out)


def expand_shortcodes(text: str, spaces: bool = True) -> str:
    out, i = "", 0
    while i < len(text):
        j = i + 1
        while j < len(text) and (text[j] == "_" or "a" <= text[j] <= "z"):
            j += 1
        if text[i] == ":" and j > i + 1 and j < len(text) and text[j] == ":":
            name = text[i + 1 : j]
            out += " ".join(name.split("_")) if spaces else name
            i = j + 1
        else:
            out += text[i]
            i += 1
    return out


def strip_punctuation(text: str) -> str:
    return "".join(" " if c in MARKS else c for c in text)


def pieces(text: str) -> list[str]:
    """The stretches of the text between whitespace."""
    found, current = [], ""
    for c in text + " ":
        if not is_space(c):
            current += c
        elif current:
            found.append(current)
            current = ""
    return found


def normalize_whitespace(text: str) -> str:
    return " ".join(pieces(text))


def remove_stopwords(text: str, dropped: set[str]) -> str:
    kept = []
    for word in pieces(text):
        if word not in dropped:
            kept.append(word)
    return " ".join(kept)


def clean(text: str, d) -> str:
    expanded = replace_words(html.unescape(text).lower(), d.replacements)
    named = expand_shortcodes(replace_emoji(strip_tags(strip_urls(expanded)), d.emoji))
    return remove_stopwords(strip_punctuation(named), set(d.dropped_stopwords))


def sentiment(cleaned: str, d) -> float:
    toks = cleaned.split(" ")
    negs = set(d.negations)
    values = []
    for i, t in enumerate(toks):
        if t not in d.polarity:
            continue
        v = Fraction(d.polarity[t]).limit_denominator(10**6)
        prev = toks[i - 1] if i >= 1 else None
        negated = prev in negs
        if prev in d.modifiers:
            v *= Fraction(d.modifiers[prev]).limit_denominator(10**6)
            if i >= 2 and toks[i - 2] in negs:
                negated = True
        if negated:
            v *= Fraction(-1, 2)
        values.append(v)
    if not values:
        return 0.5
    p = sum(values) / len(values)
    p = max(Fraction(-1), min(Fraction(1), p))
    return float((p + 1) / 2)


def nouns(cleaned: str, d) -> list[str]:
    toks = [t for t in re.split(r"[\s!?#]+", cleaned) if t]
    nn, tagged = set(d.noun_words), set(d.tagged_words)
    return [t for t in toks if t in nn or (t not in tagged and any(unicodedata.category(c)[0] in "LN" for c in t))]


def canonical(keyword: str) -> str:
    plain = (c.lower() for c in unicodedata.normalize("NFKD", keyword) if c.isascii())
    return "".join(c for c in plain if c.isalnum() or c == "_")


def percent(positive: int, total: int) -> float | None:
    return None if total == 0 else round(100 * positive / total, 2)
