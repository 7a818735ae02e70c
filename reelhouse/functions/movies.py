"""SQL expressions on the columns of the movies table, shared by all analyses."""

_DATE_TEXT = "trim(release_date)"

RELEASE_DATE = (
    f"IF(length({_DATE_TEXT}) = 10"
    f" AND {_DATE_TEXT} RLIKE '^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}',"
    f" try_cast({_DATE_TEXT} AS date), NULL)"
)
"""The parsed release date, or null unless the trimmed text is a valid yyyy-MM-dd date."""

VALID_POPULARITY = "IF(popularity >= 0, popularity, NULL)"
VALID_RATING = "IF(vote_average >= 0 AND vote_average <= 10, vote_average, NULL)"
VALID_VOTES = "IF(vote_count >= 0, vote_count, NULL)"


def decade(date: str) -> str:
    """Return the year of a date, rounded down to a multiple of ten."""
    return f"int(year({date}) DIV 10 * 10)"
