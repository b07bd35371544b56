"""Extract technique ids from alert tokens and report tags."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    flatten,
    lit,
    nullif,
    regexp_extract,
    regexp_substr,
    sort_array,
    transform,
    translate,
    upper,
)

# Ids appear as `MITRE_T1059_CMD_LINE` or `MITRE_T1059_001_SHELL` in alert tokens,
# and as `t1059` anywhere in a report tag.
TOKEN_MARKER = "MITRE_"
TOKEN_PATTERN = "MITRE_([^_]*)_"
SUBTECHNIQUE_PATTERN = "MITRE_(T[0-9]{4}[._][0-9]{3}(?=_))?"
TAG_PATTERN = "[tT][0-9]{4}"


def extract_ttp_technique(token: Column | str) -> Column:
    """Extract the text between a token's first ``MITRE_`` and the next underscore; null if none."""
    return nullif(regexp_extract(token, TOKEN_PATTERN, 1), lit(""))


def extract_subtechnique(token: Column | str) -> Column:
    """Extract the sub-technique right after the first ``MITRE_`` as ``T1059.001``; null if none."""
    raw_id = regexp_extract(token, SUBTECHNIQUE_PATTERN, 1)
    return nullif(translate(raw_id, "_", "."), lit(""))


def extract_tag_technique(tag: Column | str) -> Column:
    """Extract the first ``t`` or ``T`` plus four digits, or null. Also matches in ``port8443``."""
    return regexp_substr(tag, lit(TAG_PATTERN))


def normalize_technique_id(technique_id: Column | str) -> Column:
    """Uppercase a technique id to match the catalog format."""
    return upper(technique_id)


def tag_techniques(tags: Column | str) -> Column:
    """Return the sorted, distinct technique ids in an array of tags; empty for a null array."""
    technique_ids = transform(
        tags, lambda t: normalize_technique_id(extract_tag_technique(t))
    )
    return coalesce(sort_array(array_distinct(array_compact(technique_ids))), array())


def alert_tokens(indicators: str = "threat_indicators") -> Column:
    """Flatten the tokens of an alert's indicators into one array, keeping duplicates and nulls."""
    return flatten(array_compact(f"{indicators}.ttps"))


def extract_technique_ids(tokens: Column | str) -> Column:
    """Extract technique ids from a token array, including duplicates and ids not in the catalog."""
    mitre = F.filter(tokens, lambda token: token.contains(TOKEN_MARKER))
    return array_remove(
        transform(mitre, lambda t: regexp_extract(t, TOKEN_PATTERN, 1)), ""
    )


def distinct_technique_ids(tokens: Column | str) -> Column:
    """Return the deduplicated result of ``extract_technique_ids``."""
    return array_distinct(extract_technique_ids(tokens))
