"""Column expressions for building and tokenizing task text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a run of two or more letters, numbers or underscores, in any script.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
# U+3000 is the highest Unicode whitespace code point. Spark's trim only removes ASCII spaces.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def full_text(
    title: Column | str = "title", description: Column | str = "description"
) -> Column:
    """Concatenate title and description with a space, treating nulls as empty strings."""
    return F.concat(
        F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(description, F.lit(""))
    )


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_content(text: Column) -> Column:
    """Return 1 if the text is non-empty (whitespace counts), else 0."""
    return F.when(text != "", 1).otherwise(0)


def terms(text: Column) -> Column:
    """Tokenize the lowercased text into terms, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)
