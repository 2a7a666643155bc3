"""Text expressions: joining headline slots, case folding, word splitting, punctuation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 25 ranked headline slots of a daily news row.
HEADLINE_SLOTS = [f"top{i}" for i in range(1, 26)]

# Word text of a headline row: the first slot is counted twice, then every slot in rank order.
HEADLINE_TEXT_SLOTS = ["top1", *HEADLINE_SLOTS]

# Tokens dropped after splitting headlines: the stray "b" left by bytes-literal wrappers.
HEADLINE_DROP_TOKENS = ("b",)

# ASCII punctuation removed from forum comments; the first two (! and ") become spaces,
# all the others are deleted. The backtick is not in the list and is kept.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_{|}~"
PUNCTUATION_TO_SPACE = '!"'

# Keywords that mark a forum title as being about the broad index (matched ignoring case).
INDEX_KEYWORDS = ("SP500", "S&P500")

# Spark MLlib's default English stop-word list (StopWordsRemover, "english"), 181 words,
# in its own order.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his "
    "himself she her hers herself it its itself they them their theirs themselves what which "
    "who whom this that these those am is are was were be been being have has had having do "
    "does did doing a an the and but if or because as until while of at by for with about "
    "against between into through during before after above below to from up down in out on "
    "off over under again further then once here there when where why how all any both each "
    "few more most other some such no nor not only own same so than too very s t can will "
    "just don should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd "
    "they'd i'm you're he's she's it's we're they're i've we've you've they've isn't aren't "
    "wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't "
    "shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's "
    "what's when's where's who's why's would"
).split()


def combine_text(cols: Sequence[str], sep: str = " ") -> Column:
    """Join the given columns with ``sep``, skipping NULLs; empty strings keep their place."""
    return F.concat_ws(sep, *[F.col(c) for c in cols])


def headline_text() -> Column:
    """The words of a headline row: top1, top1 again, top2..top25, NULL slots skipped."""
    return combine_text(HEADLINE_TEXT_SLOTS)


def normalize_alnum(text: Column) -> Column:
    """Lowercase, then turn every character other than a-z and 0-9 into one space."""
    return F.regexp_replace(F.lower(text), "[^0-9a-z]", " ")


def alnum_words(text: Column, drop: Sequence[str] = HEADLINE_DROP_TOKENS) -> Column:
    """Array of the non-empty a-z/0-9 runs of the lowercased text, minus ``drop`` tokens.

    Equivalent to splitting ``normalize_alnum`` on single spaces and removing empty
    tokens, without building the intermediate strings.
    """
    words = F.regexp_extract_all(F.lower(text), F.lit("[0-9a-z]+"), 0)
    for token in drop:
        words = F.array_remove(words, token)
    return words


def word_tokens(text: Column) -> Column:
    """Lowercase and split on runs of characters other than ASCII letters, digits and _.

    This is what MLlib's RegexTokenizer does with the pattern ``\\W+``; empty tokens
    never appear, and order and repeats are kept.
    """
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9_]+"), 0)


def strip_punctuation(text: Column) -> Column:
    """Turn ! and " into spaces and delete the other ASCII punctuation except the backtick."""
    return F.translate(text, PUNCTUATION, " " * len(PUNCTUATION_TO_SPACE))


def mentions_any(text: Column, keywords: Sequence[str] = INDEX_KEYWORDS) -> Column:
    """True if the text contains any keyword as a literal substring, ignoring case.

    NULL text gives NULL, which filters treat as false.
    """
    lowered = F.lower(text)
    cond = None
    for keyword in keywords:
        hit = lowered.contains(keyword.lower())
        cond = hit if cond is None else (cond | hit)
    return cond
