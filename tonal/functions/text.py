"""Text transforms for comment bodies, expressed as Spark SQL.

Each step is a template ``step(x) -> SQL`` over one input expression ``x``; the caller binds ``x``
to a column (DataFrame code) or a function parameter (named SQL functions), so an input is never
evaluated twice. Everything runs inside the JVM except the two steps in ``helpers``.

The cleaning steps run in this order, and the order changes results: decode HTML references,
lower-case, expand contractions and slang, delete URLs, delete tags, name emoji, expand
``:shortcodes:``, replace ASCII punctuation other than ``! ? / #`` with spaces, collapse
whitespace, drop stop words that are not negations.

Regex notes (Java dialect): ``\\s`` misses Unicode spaces, so whitespace is spelled out below;
``.`` stops at more line terminators than Python's, so tags use ``[^>\\n]``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.dictionaries import Dictionaries
from .helpers import HTML_UNESCAPE, NFKD, register_helpers
from .once import computed_once_sql
from .literals import (
    regex_alternation,
    sql_in_list,
    sql_long_map,
    sql_pattern,
    sql_string,
    sql_string_map,
)

# Unicode White_Space characters plus the information separators U+001C to U+001F; this is the
# set Python's str.split() and \s use. Zero-width space U+200B is not in it.
WHITESPACE = (
    r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WS = f"[{WHITESPACE}]"

# The 28 ASCII punctuation marks replaced by spaces; ! ? / # are kept for their sentiment value.
REMOVED_PUNCTUATION = "\"$%&'()*+,-.:;<=>@[\\]^_`{|}~"

# Characters that make up a word for contraction matching: a form must not touch one of these.
WORD_CHAR = r"[\p{L}\p{N}_\x{27}]"

Step = Callable[[str], str]


def unescape_html(x: str) -> str:
    return f"{HTML_UNESCAPE}({x})"


def lowercase(x: str) -> str:
    """Lower case that does not follow the JVM's locale: Turkish ones treat both forms of I apart."""
    return f"lower(replace(replace({x}, '\u0130', 'i\u0307'), 'I', 'i'))"


def strip_urls(x: str) -> str:
    return f"regexp_replace({x}, {sql_pattern('(?:http|www)[^' + WHITESPACE + ']+')}, '')"


def strip_tags(x: str) -> str:
    return f"regexp_replace({x}, {sql_pattern(r'<[^>\n]*>')}, '')"


def expand_shortcodes(x: str) -> str:
    """``:thumbs_up:`` becomes ``thumbs up``; colons not part of a shortcode stay."""
    pieces = f"regexp_extract_all({x}, {sql_pattern(':[a-z_]+:|[^:]+|:')}, 0)"
    return (
        f"CASE WHEN instr({x}, ':') = 0 THEN {x} ELSE array_join(transform({pieces}, "
        f"p -> CASE WHEN p RLIKE {sql_pattern('^:[a-z_]+:$')} THEN translate(p, '_:', ' ') ELSE p END), '') END"
    )


def shortcode_colons(x: str) -> str:
    """Shortcode expansion inside cleaning: drop the colons; the punctuation step spaces the underscores."""
    return f"regexp_replace({x}, {sql_pattern(':([a-z_]+):')}, '$1')"


def strip_punctuation(x: str) -> str:
    return f"translate({x}, {sql_string(REMOVED_PUNCTUATION)}, {sql_string(' ' * len(REMOVED_PUNCTUATION))})"


def normalize_whitespace(x: str) -> str:
    return f"trim(regexp_replace({x}, {sql_pattern(WS + '+')}, ' '))"


def whitespace_tokens(x: str) -> str:
    """The pieces between runs of whitespace, without empty pieces."""
    return f"filter(split({x}, {sql_pattern(WS + '+')}), t -> t <> '')"


def space_tokens(x: str) -> str:
    """Cleaned text split on single spaces, as the lexicon and the long-word fallback read it."""
    return f"split({x}, ' ')"


def _member(var: str, words: Sequence[str]) -> str:
    return f"{var} IN ({sql_in_list(words)})" if words else "false"


class TextSteps:
    """The dictionary-driven steps, compiled from one set of dictionaries."""

    def __init__(self, spark: SparkSession, dictionaries: Dictionaries):
        register_helpers(spark)
        self.spark = spark
        self.d = dictionaries

    # -- dictionary replacement -------------------------------------------------------------
    def expand_contractions(self, x: str) -> str:
        """Whole-word replacement: a form may not touch a letter, digit, underscore or apostrophe.

        One left-to-right scan cuts the text into pieces: a form match (group 1), a run of word
        characters, or a single other character. Only form matches are looked up, so replacements
        are never scanned again and the longest form wins at each position.
        """
        forms = self.d.replacements
        if not forms:
            return x
        alts = regex_alternation(forms)
        form = f"(?<!{WORD_CHAR})({alts})(?!{WORD_CHAR})"
        pattern = sql_pattern(f"{form}|{WORD_CHAR}+|(?s:.)")
        table = sql_string_map(forms)
        return (
            f"CASE WHEN {x} RLIKE {sql_pattern(form)} THEN array_join(zip_with("
            f"regexp_extract_all({x}, {pattern}, 0), regexp_extract_all({x}, {pattern}, 1), "
            f"(p, f) -> CASE WHEN f = '' THEN p ELSE try_element_at({table}, f) END), '') ELSE {x} END"
        )

    def emoji_to_words(self, x: str) -> str:
        """Each listed emoji sequence becomes its name padded with one space on each side.

        Pieces are a listed sequence, a run without any character that starts one, or a single
        character; only listed sequences are in the lookup map.
        """
        forms = self.d.emoji
        if not forms:
            return x
        alts = regex_alternation(forms)
        starts = "".join(sorted({f"\\x{{{ord(f[0]):X}}}" for f in forms}))
        pattern = sql_pattern(f"{alts}|[^{starts}]+|(?s:.)")
        table = sql_string_map({k: f" {v} " for k, v in forms.items()})
        return (
            f"CASE WHEN {x} RLIKE {sql_pattern(alts)} THEN array_join(transform("
            f"regexp_extract_all({x}, {pattern}, 0), p -> coalesce(try_element_at({table}, p), p)), '') "
            f"ELSE {x} END"
        )

    # -- stop words ---------------------------------------------------------------------------
    def remove_stopwords(self, x: str) -> str:
        drop = self.d.dropped_stopwords
        keep = f"t -> NOT ({_member('t', drop)})"
        return f"array_join(filter({whitespace_tokens(x)}, {keep}), ' ')"

    # -- weak label ---------------------------------------------------------------------------
    def score_tokens(self, toks: str) -> str:
        """Lexicon sentiment of a token array, in [0, 1]; 0.5 when no token is in the lexicon.

        Each non-modifier lexicon word contributes polarity x m x n, where m is the intensity of
        a modifier just before it (else 1) and n is -0.5 when the token before the word, or before
        that modifier, is a negation (else 1). The mean is clamped to [-1, 1] and mapped to
        (p + 1) / 2. Values are summed as integers in units of 1e-13 (polarity and intensity
        scaled by 1e6, the negation factor by 10), so the sum does not depend on order and a
        neutral text lands exactly on 0.5.
        """
        pol = {w: round(v * 1_000_000) for w, v in self.d.polarity.items()}
        mods = {w: round(v * 1_000_000) for w, v in self.d.modifiers.items()}
        negs = self.d.negations
        if not pol:
            return "0.5D"
        pol_of = f"CASE WHEN {_member('t', list(pol))} THEN try_element_at({sql_long_map(pol)}, t) END"
        prev1 = f"(CASE WHEN i >= 1 THEN {toks}[i - 1] END)"
        prev2 = f"(CASE WHEN i >= 2 THEN {toks}[i - 2] END)"
        if mods:
            mod_of = (
                f"(CASE WHEN {_member(prev1, list(mods))} THEN try_element_at({sql_long_map(mods)}, {prev1}) END)"
            )
        else:
            mod_of = "CAST(NULL AS BIGINT)"
        if negs:
            neg1 = f"coalesce({_member(prev1, negs)}, false)"
            neg2 = f"({mod_of} IS NOT NULL AND coalesce({_member(prev2, negs)}, false))"
            neg_factor = f"(CASE WHEN {neg1} OR {neg2} THEN -5L ELSE 10L END)"
        else:
            neg_factor = "10L"
        values = f"transform({toks}, (t, i) -> ({pol_of}) * coalesce({mod_of}, 1000000L) * {neg_factor})"
        return (
            f"aggregate({values}, named_struct('s', 0L, 'n', 0L), "
            f"(acc, v) -> CASE WHEN v IS NULL THEN acc ELSE named_struct('s', acc.s + v, 'n', acc.n + 1L) END, "
            f"acc -> CASE WHEN acc.n = 0 THEN 0.5D "
            f"ELSE (greatest(-1.0D, least(1.0D, CAST(acc.s AS DOUBLE) / (CAST(acc.n AS DOUBLE) * 1e13D))) + 1.0D) / 2.0D END)"
        )

    # -- nouns ----------------------------------------------------------------------------------
    def extract_nouns(self, x: str) -> str:
        """Tokens are runs of characters other than whitespace and ! ? #; nouns are those tagged
        NN*, or not tagged at all and holding a letter or digit."""
        toks = f"regexp_extract_all({x}, {sql_pattern('[^' + WHITESPACE + '!?#]+')}, 0)"
        tagged_noun = _member("t", self.d.noun_words)
        untagged = f"NOT ({_member('t', self.d.tagged_words)})"
        wordlike = f"t RLIKE {sql_pattern(r'[\p{L}\p{N}]')}"
        return f"filter({toks}, t -> {tagged_noun} OR ({untagged} AND {wordlike}))"

    # -- composition ---------------------------------------------------------------------------
    def cleaning_steps(self) -> list[Step]:
        return [
            unescape_html,
            lowercase,
            self.expand_contractions,
            strip_urls,
            strip_tags,
            self.emoji_to_words,
            shortcode_colons,
            strip_punctuation,
            normalize_whitespace,
            self.remove_stopwords,
        ]


def extract_long_words(x: str) -> str:
    """The tagger-free keyword fallback: tokens longer than two code points."""
    return f"filter({space_tokens(x)}, t -> char_length(t) > 2)"


def join_nouns(x: str) -> str:
    return f"array_join({x}, ', ')"


def canonical_keyword(x: str) -> str:
    """NFKD, drop non-ASCII, lower-case, keep only a-z, 0-9 and underscore."""
    decomposed = f"CASE WHEN {x} RLIKE {sql_pattern(r'[^\x{00}-\x{7F}]')} THEN {NFKD}({x}) ELSE {x} END"
    ascii_only = f"regexp_replace({decomposed}, {sql_pattern(r'[^\x{00}-\x{7F}]')}, '')"
    return f"regexp_replace(lower({ascii_only}), {sql_pattern('[^a-z0-9_]')}, '')"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def apply_steps(df: DataFrame, column: str, steps: Sequence[Step], out: str) -> DataFrame:
    """Apply ``steps`` in order to ``column``, each reading the previous result as a column.

    The result is computed once per row even when a later filter tests it (see ``once``).
    """
    current = column
    temps = []
    for i, step in enumerate(steps):
        name = f"__{out}_step{i}"
        expr = step(quoted(current))
        if i == len(steps) - 1:
            expr = computed_once_sql(expr)
        df = df.withColumn(name, F.expr(expr))
        temps.append(name)
        current = name
    df = df.withColumn(out, F.col(quoted(current)))
    return df.drop(*temps)


def apply_step(df: DataFrame, column: str, step: Step, out: str) -> DataFrame:
    return df.withColumn(out, F.expr(step(quoted(column))))
