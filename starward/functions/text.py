"""String expressions for names, truncation, normalization, and e-mail and zip code validation."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    lit,
    lower,
    rlike,
    substring,
    translate,
    trim,
    when,
)

# The e-mail addresses that registration accepts; \w is any Unicode letter, number or underscore.
EMAIL_PATTERN = r"^([\w\.-]+)@((\[[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.)|(([\w-]+\.)+))([a-zA-Z]{2,4}|[0-9]{1,3})(\]?)$"

# Java's \w is ASCII only, and its greedy groups recurse once per repetition. The possessive form
# accepts the same addresses and can't overflow the stack on a domain with thousands of dots.
_JAVA_EMAIL_PATTERN = EMAIL_PATTERN.replace(r"\w", r"\p{L}\p{N}_").replace(
    r"\.)+)", r"\.)++)"
)


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether all of `text` matches. Unlike `$`, this doesn't ignore a trailing newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def is_email(text: Column | str) -> Column:
    """Check whether `text` is a valid e-mail address, returning false for null."""
    return coalesce(is_full_match(text, _JAVA_EMAIL_PATTERN), lit(False))


def zip_number(text: Column | str) -> Column:
    """Parse one to nine digits, optionally space-padded, as an integer; otherwise return null."""
    return when(is_full_match(text, " *[0-9]{1,9} *"), trim(text).try_cast("int"))


def full_name(
    first: Column | str = "first_name", last: Column | str = "last_name"
) -> Column:
    """Concatenate first and last name with a space, which is kept even if a name is null."""
    empty = lit("")
    return concat(coalesce(first, empty), lit(" "), coalesce(last, empty))


def truncate_text(text: Column | str, width: int) -> Column:
    """Truncate `text` to fit a warehouse column of `width` characters."""
    return substring(text, 1, width)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase user-entered text for comparison."""
    return lower(trim(text))


def normalize_match_key(text: Column | str) -> Column:
    """Apply `normalize_text`, but return null for blank text so that it never matches."""
    return when(trim(text) != "", normalize_text(text))


def all_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the order given."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the first name whose condition is true, or null if there is none."""
    return coalesce(*(when(cond, name) for name, cond in conditions.items()))
