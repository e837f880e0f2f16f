"""Weighted lexicon matching with Aho-Corasick, on text normalized to undo common obfuscations."""

import re
import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.batches import list_array
from shoptrail.llm.words import split_on_whitespace

# Cyrillic, Greek and other homoglyphs, keyed by the Latin letter they resemble.
_HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβь",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еεє",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιıӏ",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пη",
    "o": "оοσ",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕ",
    "t": "тτ",
    "u": "υս",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}
# Leetspeak substitutions. Since 1 can mean either i or l, both letters are normalized to i.
_SUBSTITUTES = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "9",
    "i": "1!l",
    "o": "0",
    "s": "5$",
    "t": "7",
}
# The soft hyphen and the zero-width characters.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

_TO_LATIN = {
    ord(char): letter
    for table in (_HOMOGLYPHS, _SUBSTITUTES)
    for letter, chars in table.items()
    for char in chars
}
_STRIP_INVISIBLE = dict.fromkeys(map(ord, _INVISIBLE_CHARS))
# "!" counts as a letter only inside a word. Runs of three or more "$" or "@" are treated as punctuation.
_WORD = re.compile(r"(?:[^\W_]|(?<=\w)!(?=\w)|(?<![$@])[$@]{1,2}(?![$@]))+")
_LETTER = re.compile(r"[^\W\d_]")
_PLAIN_WORD_PATTERN = r"^[A-Za-zà-öø-ÿ]+[.,]?$"


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase words, mapping homoglyphs and leetspeak to Latin letters. Numbers are preserved."""
    normalized = unicodedata.normalize(
        "NFKC", text.translate(_STRIP_INVISIBLE)
    ).casefold()
    return [
        word.translate(_TO_LATIN) if _LETTER.search(word) else word
        for word in _WORD.findall(normalized)
    ]


def fold(texts: pa.Array) -> pa.Array:
    """Normalize the words of each text and join them with single spaces."""
    tokens = split_on_whitespace(texts)
    # Fast path: most tokens are plain words, for which Arrow gives the same result as ``normalize_words``.
    needs_fallback = pc.invert(
        pc.match_substring_regex(tokens.vocabulary, _PLAIN_WORD_PATTERN)
    )
    plain_words = pc.replace_substring(
        pc.ascii_lower(pc.ascii_rtrim(tokens.vocabulary, ".,")), "l", "i"
    )
    fallbacks = [
        " ".join(normalize_words(token))
        for token in tokens.vocabulary.filter(needs_fallback).to_pylist()
    ]
    normalized = pc.replace_with_mask(
        plain_words, needs_fallback, pa.array(fallbacks, pa.string())
    )
    words = tokens.replaced(pc.split_pattern(normalized, " "))
    return pc.binary_join(
        list_array(words.offsets, words.vocabulary.take(words.codes)), " "
    )


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus exception phrases that suppress any term matched inside them.

    A term is a word or phrase matched on word boundaries. A trailing ``*`` matches any suffix.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()

    def hits(self, normalized_text: str) -> list[str]:
        """Return the terms in a normalized text in order, skipping matches inside a longer term or an exception."""
        if not self.weights:
            return []
        matches = [
            (end - length, end, term)
            for end, (length, term) in self._automaton.iter(f" {normalized_text} ")
        ]
        matched_terms, max_end = [], -1
        for _, end, term in sorted(matches, key=lambda match: (match[0], -match[1])):
            if end > max_end and term is not None:
                matched_terms.append(term)
            max_end = max(max_end, end)
        return matched_terms

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrase, term in [
            *((term, term) for term in self.weights),
            *((phrase, None) for phrase in self.exceptions),
        ]:
            key = (
                " "
                + " ".join(normalize_words(phrase))
                + ("" if phrase.endswith("*") else " ")
            )
            if not key.strip():
                raise ValueError(f"the lexicon entry {phrase!r} has no word")
            automaton.add_word(key, (len(key), term))
        automaton.make_automaton()
        return automaton


# Common abusive terms in English, German, French and Spanish by severity, and benign phrases that contain them.
_MILD_TERMS = "clown, crap, damn, disgusting, dumb, fool, garbage, jerk, pathetic, trash, ugly, dumm, stupide, tonto"
_INSULT_TERMS = (
    "bastard*, cretin*, dumbass*, idiot*, imbecile*, loser, losers, moron*, scum, scumbag*, shut up, stupid, "
    "worthless, abschaum, dummkopf, trottel, vollidiot*, abruti*, crétin*, imbécile*, ordure, estúpido*, imbécil"
)
_SEVERE_TERMS = (
    "asshole*, bitch*, drop dead, fuck*, go to hell, i will kill you, kill yourself, motherfuck*, piece of shit, "
    "arschloch, hurensohn, wichser, connard*, salope, ta gueule, cabrón, gilipollas, hijo de puta, pendejo*"
)
_EXCEPTION_PHRASES = (
    "circus clown, clown fish, garbage collect*, garbage truck, trash bag*, trash bin*, trash can, trash cans, "
    "take out the trash, pond scum, soap scum, idiot proof, idiot savant, dumb terminal*, april fool, "
    "keep it simple stupid, losers bracket"
)
STARTER_LEXICON = Lexicon(
    {
        term: weight
        for terms, weight in (
            (_MILD_TERMS, 0.5),
            (_INSULT_TERMS, 1.0),
            (_SEVERE_TERMS, 2.0),
        )
        for term in terms.split(", ")
    },
    tuple(_EXCEPTION_PHRASES.split(", ")),
)
