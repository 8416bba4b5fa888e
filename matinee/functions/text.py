"""Column expressions for parsing titles and genres and for tokenizing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_GENRE = "Unknown"

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_YEAR_PATTERN = r"\(([0-9]{4})\)"
_TRAILING_YEAR_PATTERN = rf"{_YEAR_PATTERN}{_WHITESPACE_PATTERN}*\z"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}+|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def release_year(title: str) -> Column:
    """Extract the parenthesized four-digit year at the end of a title, or null if there is none."""
    return F.regexp_extract(title, _TRAILING_YEAR_PATTERN, 1).try_cast("int")


def match_title(title: str) -> Column:
    """Normalize a title for image service lookups by removing its year, backticks and surrounding whitespace."""
    return trim_whitespace(
        F.translate(F.regexp_replace(title, _TRAILING_YEAR_PATTERN, ""), "`", "")
    )


def fill_missing_genres(genres: str) -> Column:
    """Replace null genres with ``UNKNOWN_GENRE``."""
    return F.coalesce(genres, F.lit(UNKNOWN_GENRE))


def genre_list(genres: str) -> Column:
    """Split pipe-delimited genres into an array without normalizing the labels."""
    return F.split(fill_missing_genres(genres), r"\|")


def search_text(title: str, genres: str) -> Column:
    """Build the lowercase title and genre text that search queries are matched against."""
    return F.lower(F.concat_ws(" ", title, fill_missing_genres(genres)))


def normalize_query(query: str) -> Column:
    """Trim and lowercase a search query, treating null as an empty string."""
    return F.lower(trim_whitespace(F.coalesce(query, F.lit(""))))


def build_similarity_text(title: str, genres: str) -> Column:
    """Concatenate title and genres, dropping the year so it does not inflate similarity between same-year movies."""
    return F.concat_ws(
        " ",
        F.regexp_replace(title, rf"{_YEAR_PATTERN}\z", ""),
        fill_missing_genres(genres),
    )


def tokenize_ascii(text: Column | str) -> Column:
    """Split text into lowercase tokens of ASCII letters, digits and underscores."""
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9_]+"), 0)


def tokenize_unicode(text: Column | str) -> Column:
    """Split text into lowercase tokens of two or more Unicode letters, digits and underscores."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}_]{2,}"), 0)


def encode_url_param(text: Column) -> Column:
    """Encode text as a URL parameter value. Unlike ``url_encode``, this keeps ``~`` and escapes ``*`` (RFC 3986)."""
    encoded = F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))
