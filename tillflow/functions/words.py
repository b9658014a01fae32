"""Tokenization of mixed Chinese and Latin text using built-in SQL expressions.

A run of ASCII letters and digits is one lowercase token. A run of Han characters is segmented with a
dictionary, and all other characters are delimiters. A small dictionary is compiled into a regular
expression and a large one is joined. Both produce the same tokens, and neither needs Python workers.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from itertools import groupby
from string import ascii_lowercase, ascii_uppercase

# The CJK Unified Ideographs block, U+4E00 to U+9FFF.
HAN_CHAR_PATTERN = "[一-鿿]"
LATIN_RUN_PATTERN = "[a-z0-9]+"

_NEVER_MATCH_PATTERN = "(?!)"
_MAX_BRANCHES = 8


def coarse_words_sql(text: str, dictionary: Collection[str]) -> str:
    """Build SQL that tokenizes ``text``, segmenting Han runs by forward maximum matching.

    If no dictionary entry matches at a position, that character becomes its own token.
    """
    return matches_sql(
        text,
        f"{LATIN_RUN_PATTERN}|{_build_longest_match_pattern(dictionary)}|{HAN_CHAR_PATTERN}",
    )


def fine_words_sql(text: str, dictionary: Collection[str]) -> str:
    """Build SQL that extracts all dictionary matches in ``text``, including nested and overlapping ones.

    Latin runs and Han characters not covered by any match are also emitted as tokens.
    """
    words_by_length = [
        list(words) for _, words in groupby(sorted(dictionary, key=len), key=len)
    ]
    matches = [
        matches_sql(text, f"(?=({_build_longest_match_pattern(words)}))", 1)
        for words in words_by_length
    ]

    # A character is covered if the longest match at its position, or an earlier one, includes it.
    max_word_length = max(map(len, dictionary), default=1)
    han_chars = matches_sql(text, HAN_CHAR_PATTERN)
    longest_matches = matches_sql(
        text, f"(?=({_build_longest_match_pattern(dictionary)}|)){HAN_CHAR_PATTERN}", 1
    )
    unmatched_chars = f"""
        flatten(transform(array({longest_matches}), longest -> filter({han_chars}, (letter, place) ->
            NOT exists(sequence(0, least(place, {max_word_length - 1})),
                       back -> length(longest[place - back]) > back))))
    """
    return f"concat({', '.join([matches_sql(text, LATIN_RUN_PATTERN), *matches, unmatched_chars])})"


def tokenize_by_join_sql(
    text: str, dictionary_view: str, max_word_length: int, coarse: bool
) -> str:
    """Build a lateral subquery for the coarse or fine tokens of ``text`` by joining ``dictionary_view``.

    Every substring of a Han run up to ``max_word_length`` is looked up. A Latin run is treated as
    one character. Spark evaluates the subquery once per distinct text.
    """
    if coarse:
        selected_spans = """aggregate(spans, array(spans[0]), (taken, span) ->
            if(span.start = element_at(taken, -1).stop, array_append(taken, span), taken))"""
    else:
        selected_spans = """filter(spans, span -> span.known OR NOT exists(spans,
            other -> other.known AND other.start <= span.start AND span.stop <= other.stop))"""
    substrings = f"""
        flatten(transform({runs_sql(text)}, (run, number) -> if(run NOT RLIKE '{HAN_CHAR_PATTERN}',
            array(named_struct('number', number, 'start', 1, 'size', 1, 'word', run)),
            flatten(transform(sequence(1, length(run)), start ->
                transform(sequence(1, least({max_word_length}, length(run) - start + 1)), size ->
                    named_struct('number', number, 'start', start, 'size', size,
                                 'word', substr(run, start, size))))))))
    """
    return f"""
        SELECT explode({selected_spans}.word) AS word
        FROM (SELECT sort_array(collect_list(struct(
                         start, -size AS longest_first, start + size AS stop, part.word,
                         entry.word IS NOT NULL AS known))) AS spans
              FROM (SELECT inline({substrings})) part
              LEFT JOIN {dictionary_view} entry ON part.word = entry.word
              WHERE entry.word IS NOT NULL OR size = 1
              GROUP BY number)
    """


def runs_sql(text: str) -> str:
    """Build SQL that extracts the unsegmented Latin and Han runs from ``text``."""
    return matches_sql(text, f"{LATIN_RUN_PATTERN}|{HAN_CHAR_PATTERN}+")


def matches_sql(text: str, pattern: str, group: int = 0) -> str:
    """Build SQL that lowercases ASCII letters in ``text`` and extracts all matches of ``pattern``.

    ``lower`` is avoided because it also maps characters such as the Kelvin sign to ASCII letters.
    """
    lowercased = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"regexp_extract_all({lowercased}, '{pattern}', {group})"


def _build_longest_match_pattern(words: Iterable[str]) -> str:
    """Build a trie regex for the longest match among ``words``, testing common prefixes once."""
    branches = []
    for first_char, group in groupby(sorted(words), key=lambda word: word[0]):
        suffixes = {word[1:] for word in group}
        if len(suffixes) == 1:
            branches.append(first_char + suffixes.pop())
        else:
            branches.append(
                first_char
                + _build_longest_match_pattern(suffixes - {""})
                + ("?" if "" in suffixes else "")
            )
    return _build_alternation(branches) if branches else _NEVER_MATCH_PATTERN


def _build_alternation(branches: list[str]) -> str:
    """Build an alternation that binary-searches sorted branches by first character, so few are tried."""
    if len(branches) <= _MAX_BRANCHES:
        return f"(?:{'|'.join(branches)})"
    middle = len(branches) // 2
    halves = [
        f"(?=[{half[0][0]}-{half[-1][0]}]){_build_alternation(half)}"
        for half in (branches[:middle], branches[middle:])
    ]
    return f"(?:{'|'.join(halves)})"
