"""The language dictionaries that drive cleaning, weak labelling and noun extraction.

They come from four small tables: ``word_lists`` (stop words and negations), ``text_replacements``
(contractions, slang and emoji names), ``polarity_words`` (the sentiment lexicon with its
intensity modifiers) and ``word_tags`` (part-of-speech tags). Their contents are compiled into
Spark expressions (hash sets and literal maps), so they are read once on the driver. That is only
sound for tables of bounded size; ``MAX_DICTIONARY_ROWS`` is checked before anything is collected.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from .tables import read_table

MAX_DICTIONARY_ROWS = 20_000


def collect_bounded(df: DataFrame, limit: int = MAX_DICTIONARY_ROWS) -> list:
    """Collect a dictionary table, refusing one larger than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"dictionary table has more than {limit} rows; it cannot be compiled into expressions")
    return rows


@dataclass(frozen=True)
class Dictionaries:
    stopwords: tuple[str, ...] = ()
    negations: tuple[str, ...] = ()
    replacements: dict[str, str] = field(default_factory=dict)
    emoji: dict[str, str] = field(default_factory=dict)
    polarity: dict[str, float] = field(default_factory=dict)
    modifiers: dict[str, float] = field(default_factory=dict)
    noun_words: tuple[str, ...] = ()
    tagged_words: tuple[str, ...] = ()

    @property
    def dropped_stopwords(self) -> tuple[str, ...]:
        """Stop words that are not also negations: the ones cleaning removes."""
        keep = set(self.negations)
        return tuple(w for w in self.stopwords if w not in keep)

    @classmethod
    def from_frames(
        cls,
        word_lists: DataFrame | None = None,
        text_replacements: DataFrame | None = None,
        polarity_words: DataFrame | None = None,
        word_tags: DataFrame | None = None,
    ) -> "Dictionaries":
        stop: set[str] = set()
        neg: set[str] = set()
        if word_lists is not None:
            for r in collect_bounded(word_lists.select("word", "list")):
                if r.word is None:
                    continue
                if r.list == "stopword":
                    stop.add(r.word)
                elif r.list == "negation":
                    neg.add(r.word)
        repl: dict[str, str] = {}
        emoji: dict[str, str] = {}
        if text_replacements is not None:
            rows = collect_bounded(text_replacements.select("form", "replacement", "kind"))
            for r in sorted(rows, key=lambda r: (r.form or "", r.kind or "", r.replacement or "")):
                if not r.form or r.replacement is None:
                    continue
                if r.kind == "emoji":
                    emoji.setdefault(r.form, r.replacement)
                elif r.kind in ("contraction", "slang"):
                    repl.setdefault(r.form, r.replacement)
        pol: dict[str, float] = {}
        mods: dict[str, float] = {}
        if polarity_words is not None:
            rows = collect_bounded(polarity_words.select("word", "polarity", "intensity", "is_modifier"))
            for r in sorted(rows, key=lambda r: (r.word or "", bool(r.is_modifier), r.polarity or 0.0, r.intensity or 0.0)):
                if r.word is None:
                    continue
                if r.is_modifier:
                    if r.intensity is not None:
                        mods.setdefault(r.word, float(r.intensity))
                elif r.polarity is not None:
                    pol.setdefault(r.word, float(r.polarity))
        nouns: set[str] = set()
        tagged: set[str] = set()
        if word_tags is not None:
            for r in collect_bounded(word_tags.select("word", "tag")):
                if r.word is None:
                    continue
                tagged.add(r.word)
                if r.tag is not None and r.tag.startswith("NN"):
                    nouns.add(r.word)
        return cls(
            stopwords=tuple(sorted(stop)),
            negations=tuple(sorted(neg)),
            replacements=repl,
            emoji=emoji,
            polarity=pol,
            modifiers=mods,
            noun_words=tuple(sorted(nouns)),
            tagged_words=tuple(sorted(tagged)),
        )


def load_dictionaries(
    spark: SparkSession, base: str, lexicon: bool = True, tags: bool = True
) -> Dictionaries:
    """Dictionaries from the tables of a data folder."""
    return Dictionaries.from_frames(
        word_lists=read_table(spark, base, "word_lists"),
        text_replacements=read_table(spark, base, "text_replacements"),
        polarity_words=read_table(spark, base, "polarity_words") if lexicon else None,
        word_tags=read_table(spark, base, "word_tags") if tags else None,
    )
