"""Column expressions for word splitting, n-grams and BLEU tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    when,
)

# Unicode whitespace plus the four ASCII separators. Java matches the named property several times faster than
# the same characters listed as ranges.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1C-\x1F]"

# The standard "13a" BLEU tokenizer: apply the literal replacements, then the regex patterns, in order.
BLEU_REPLACEMENTS = (
    ("<skipped>", ""),
    ("-\n", ""),
    ("&quot;", '"'),
    ("&amp;", "&"),
    ("&lt;", "<"),
    ("&gt;", ">"),
)
BLEU_PATTERNS = (
    (r"""[!"#$%&()*+/:;<=>?@\[\\\]^_`{|}~]""", " $0 "),
    (r"([^0-9])([.,])", "$1 $2 "),
    (r"([.,])([^0-9])", " $1 $2"),
    (r"([0-9])(-)", "$1 $2 "),
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text on whitespace, preserving case and punctuation. Null yields an empty array."""
    return array_remove(split(null_to_empty(text), WHITE_SPACE), "")


def first_words(text: Column | str, max_words: int) -> Column:
    """Truncate text after ``max_words`` words, preserving whitespace. Shorter text is returned unchanged."""
    word_end = f"(?<!{WHITE_SPACE}|^)(?={WHITE_SPACE})"
    return array_join(
        F.slice(split(null_to_empty(text), word_end, max_words + 1), 1, max_words), ""
    )


def bleu_tokens(text: Column | str) -> Column:
    """Tokenize text for BLEU scoring, splitting off punctuation except inside numbers and words."""
    text = regexp_replace(
        null_to_empty(text),
        rf"{WHITE_SPACE}(?<!{WHITE_SPACE}{{2}}){WHITE_SPACE}*+\z",
        "",
    )
    for old, new in BLEU_REPLACEMENTS:
        text = replace(text, lit(old), lit(new))
    text = concat(lit(" "), text, lit(" "))
    for pattern, replacement in BLEU_PATTERNS:
        text = regexp_replace(text, pattern, replacement)
    return words(text)


def ngram_count(tokens: Column, n: int) -> Column:
    """Return the number of n-grams in a token array."""
    return greatest(size(tokens) - (n - 1), lit(0))


def ngram_starts(tokens: Column, n: int) -> Column:
    """Return the zero-based start index of each n-gram, or null if there are none."""
    return when(size(tokens) >= n, sequence(lit(0), size(tokens) - n))


def ngram_at(tokens: Column, start: Column, n: int) -> Column:
    """Return the n-gram at ``start`` joined by spaces, which is unambiguous because tokens contain no spaces."""
    return concat_ws(" ", *(get(tokens, start + offset) for offset in range(n)))


def is_informal_label(label: Column) -> Column:
    """Return whether a tone label contains 'informal' (ASCII case-insensitive), or null for a null label."""
    return label.rlike("(?i)informal")
