"""Tokenize free text and alert fields for similarity comparison and model training."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    upper,
)

from tacticmap.functions.techniques import TOKEN_MARKER, alert_tokens

# Patterns for values that vary between alerts about the same behaviour, with their placeholders.
_PLACEHOLDER_PATTERNS = (
    (r"(?<!\S)[^\s\\/]*+[\\/]\S*", "<path>"),
    (r"\b[0-9a-f]{16,}\b", "<hash>"),
    (r"[0-9][0-9.:]*", "<number>"),
)


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of letters, keeping duplicates; empty for null text."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\p{L}+"), 0)


def template_words(text: Column | str) -> Column:
    """Tokenize text, replacing paths, hashes, addresses and numbers with placeholders."""
    masked = lower(coalesce(text, lit("")))
    for pattern, placeholder in _PLACEHOLDER_PATTERNS:
        masked = regexp_replace(masked, pattern, placeholder)
    return regexp_extract_all(masked, lit(r"<\p{L}+>|\p{L}+"), 0)


def alert_terms(with_techniques: bool) -> Column:
    """Build an array of terms from an alert's process name, severity, action, reason and tokens.

    Tokens that may contain a technique id are excluded unless ``with_techniques`` is set.
    """
    tokens = array_compact(coalesce(alert_tokens(), array()))
    if not with_techniques:
        tokens = F.filter(tokens, lambda token: ~upper(token).contains(TOKEN_MARKER))
    field_terms = expr("""array(concat_ws('=', '<program>', lower(process_name)),
                 concat_ws('=', '<severity>', severity),
                 concat_ws('=', '<action>', upper(sensor_action)))""")
    return concat(field_terms, words("reason"), tokens)
