"""Spark SQL expression builders for splitting text into words and lines."""

_WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"


def words(text: str) -> str:
    """Return SQL that splits ``text`` into words on ASCII whitespace. Null text gives an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {_WORD_PATTERN}, 0)"


def first_words(text: str, count: str) -> str:
    """Return SQL that truncates ``text`` after its first ``count`` words."""
    word_with_leading_space = r"r'\G[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++'"
    return f"array_join(slice(regexp_extract_all({text}, {word_with_leading_space}, 0), 1, int({count})), '')"


def has_word(text: str) -> str:
    """Return SQL that checks whether ``text`` contains a non-whitespace character."""
    return f"{text} RLIKE {_WORD_PATTERN}"


def split_lines(text: str) -> str:
    """Return SQL that splits ``text`` on line feeds, keeping empty lines."""
    return rf"split(coalesce({text}, ''), '\n')"


def index_range(count: str) -> str:
    """Return SQL for the array of integers 0 to ``count - 1``, which is empty if ``count`` is not positive."""
    return f"IF({count} > 0, sequence(0, {count} - 1), array())"


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in SQL let-bindings that are each evaluated once. Later bindings may reference earlier ones.

    Inside a lambda, Spark would otherwise recompute an entire array for each of its elements.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
