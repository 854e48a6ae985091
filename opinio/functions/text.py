"""Text cleaning and the first two model stages as column expressions.

The producer deletes every character that is neither an ASCII letter nor
whitespace and then lowercases.  "Whitespace" follows Python's ``str``
rules, which count 29 characters; Java's ``\\s`` knows only six of them,
so the class is spelled out.  Tokenizing splits at each of the six Java
whitespace characters, exactly as MLlib's ``Tokenizer`` does.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 29 whitespace characters of Python's str: U+0009-U+000D, U+001C-U+001F,
# U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000 (as a Java regex character class body).
PY_WHITESPACE_CLASS = (r"\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A"
                       r"\u2028\u2029\u202F\u205F\u3000")
NON_LETTER_PATTERN = "[^A-Za-z" + PY_WHITESPACE_CLASS + "]"

# The six characters at which the tokenizer splits: space, tab, LF, VT, FF, CR.
TOKEN_SEPARATOR_CLASS = r"[ \t\n\x0B\f\r]"

# Locale of the stop-word comparison, as saved in the models.
STOP_WORDS_LOCALE = "en_US"

# Spark's default English stop-word list (181 words), which both saved models
# use.  Cleaning deletes apostrophes first, so the forms with an apostrophe can never
# match a cleaned token.
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by", "for",
    "with", "about", "against", "between", "into", "through", "during", "before", "after",
    "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over", "under",
    "again", "further", "then", "once", "here", "there", "when", "where", "why", "how", "all",
    "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor", "not",
    "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don",
    "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd",
    "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't", "weren't",
    "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't", "wouldn't", "shan't",
    "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could", "here's", "how's", "let's",
    "ought", "that's", "there's", "what's", "when's", "where's", "who's", "why's", "would",
]


def strip_non_letters(text: Column) -> Column:
    """Delete all but ASCII letters and whitespace; NULL text counts as ''."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), NON_LETTER_PATTERN, "")


def clean_text(text: Column) -> Column:
    """The cleaned text the models read: non-letters deleted, then lowercased."""
    return F.lower(strip_non_letters(text))


def tokenize(text: Column) -> Column:
    """Split like ``Tokenizer``: lowercase, split at each separator, drop trailing empties.

    'a  b' gives ['a', '', 'b'], ' a' gives ['', 'a'], '' gives [''] and
    separator-only text gives [].
    """
    low = F.lower(text)
    stripped = F.regexp_replace(low, TOKEN_SEPARATOR_CLASS + r"+\z", "")
    return (F.when(low == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, TOKEN_SEPARATOR_CLASS, -1)))


def tokenizer_stage(input_col: str, output_col: str = "words") -> Tokenizer:
    """MLlib's tokenizer stage, for pipelines that are saved and loaded as a whole."""
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def stop_words_stage(input_col: str = "words", output_col: str = "filtered_words",
                     stop_words: list[str] | None = None) -> StopWordsRemover:
    """Case-insensitive removal that keeps order, repeats and the empty token."""
    words = list(ENGLISH_STOP_WORDS if stop_words is None else stop_words)
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, stopWords=words,
                            caseSensitive=False, locale=STOP_WORDS_LOCALE)


def add_filtered_words(df: DataFrame, text_col: str, words_col: str = "words",
                       filtered_col: str = "filtered_words",
                       stop_words: list[str] | None = None) -> DataFrame:
    """Add tokens and stop-word-filtered tokens of a text column (NULL text gives [])."""
    words = F.coalesce(tokenize(F.col(f"`{text_col}`")), F.array().cast("array<string>"))
    with_words = df.withColumn(words_col, words)
    return stop_words_stage(words_col, filtered_col, stop_words).transform(with_words)
