"""Group alerts that describe the same threat on different devices."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, expr

from tacticmap.functions.text import template_words
from tacticmap.operators.graphs import connected_components
from tacticmap.operators.joins import (
    block_salted_join,
    join_salting_hot_keys,
    join_to_aggregate,
    split_duplicate_candidates,
)
from tacticmap.operators.versions import current_alerts
from tacticmap.workspace import materialize

MIN_SIMILARITY = Fraction(7, 10)

# Minimum fraction of a program's alerts that a file must appear in to count as the program's own.
OWN_FILE_MIN_FRACTION = 0.1

TEXTS_PER_BLOCK = 1_000


def similar_alert_groups(
    alerts: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Cluster the current alerts that describe the same threat across devices.

    A *behaviour* is a combination of organisation, alert type, program and reason template (the
    reason with paths and numbers masked). Two behaviours of one program share an edge if their
    template similarity is at least ``threshold`` or they involve the same file, excluding the
    program's own. Groups are the connected components. Returns each alert with its ``group_id``
    (the id of the group's latest alert) and the group's size, device count, maximum severity and
    time range.
    """
    columns = (
        "org_key",
        "type",
        "device_id",
        "severity",
        "first_event_time",
        expr("lower(trim(process_name)) AS program"),
        array_join(template_words("reason"), " ").alias("wording"),
        expr(
            "array_distinct(transform(threat_indicators.sha256, f -> lower(f))) AS files"
        ),
    )
    duplicate_candidates, unique_alerts = split_duplicate_candidates(
        alerts.filter("last_update_time IS NOT NULL"), ["id"]
    )
    current = current_alerts(duplicate_candidates, *columns).union(
        unique_alerts.select("id", *columns)
    )
    # Alerts without a reason have no text to compare, so each gets a unique behaviour key.
    alert_features = materialize(
        current.selectExpr(
            "*",
            "unhex(md5(to_json(struct(org_key, type, program)))) AS scope",
            "unhex(md5(hex(scope) || if(wording = '', concat('#', id), wording))) AS behaviour",
        ),
        compression="zstd",
    )
    templates = (
        alert_features.filter("wording != ''")
        .select("scope", "behaviour", "wording")
        .distinct()
    )
    edges = _build_shared_file_edges(alert_features).union(
        _build_text_similarity_edges(templates, threshold)
    )
    components = connected_components(edges)

    members = alert_features.drop("type", "wording", "files", "scope")
    labels = components.withColumnRenamed("node", "behaviour")
    labelled_alerts = materialize(
        join_salting_hot_keys(members, labels, "behaviour", "left").selectExpr(
            "* EXCEPT (behaviour, component)",
            "coalesce(component, behaviour) AS component",
        ),
        compression="zstd",
    )
    group_stats = labelled_alerts.groupBy("component").agg(
        expr("max(struct(first_event_time, id)).id AS group_id"),
        expr("count(*) AS group_size"),
        expr("count(DISTINCT device_id) AS n_devices"),
        expr("max(severity) AS max_severity"),
        expr("min(first_event_time) AS first_seen"),
        expr("max(first_event_time) AS last_seen"),
    )
    projected = labelled_alerts.select("id", "org_key", "program", "component")
    return join_salting_hot_keys(projected, group_stats, "component").drop("component")


def _build_shared_file_edges(alert_features: DataFrame) -> DataFrame:
    """Build edges from each behaviour to the lowest-keyed one with the same scope and file.

    A program's own files do not indicate a threat and are excluded. These appear in at least
    ``OWN_FILE_MIN_FRACTION`` of its alerts with files, and are either its most frequent file or
    seen in several organisations (such as other versions of the program). All other files produce
    edges, regardless of prevalence.
    """
    with_files = alert_features.filter("size(files) > 0")
    files = with_files.selectExpr("*", "explode(files) AS file").filter("file != ''")
    file_counts = materialize(
        files.groupBy("program", "file").agg(
            expr("count(*) AS n"), expr("min(org_key) < max(org_key) AS is_widespread")
        )
    )
    program_stats = (
        file_counts.unionByName(
            with_files.groupBy("program").count(), allowMissingColumns=True
        )
        .groupBy("program")
        .agg(expr("max(count) AS n_alerts"), expr("max(n) AS n_commonest"))
    )
    is_own_file = f"n >= {OWN_FILE_MIN_FRACTION} * n_alerts AND (n = n_commonest OR is_widespread)"
    external_files = join_to_aggregate(file_counts, program_stats, ["program"]).filter(
        f"n > 1 AND NOT ({is_own_file})"
    )
    behaviour_files = files.select("program", "file", "scope", "behaviour").distinct()
    shared_files = materialize(
        join_to_aggregate(behaviour_files, external_files, ["program", "file"])
    )
    representatives = shared_files.groupBy("scope", "file").agg(
        expr("min(behaviour) AS dst")
    )
    return join_to_aggregate(
        shared_files, representatives, ["scope", "file"]
    ).selectExpr("behaviour src", "dst")


def _build_text_similarity_edges(
    templates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build edges between behaviours in the same scope with template similarity >= ``threshold``.

    Uses Jaccard similarity over word bigrams. With bigrams sorted by ascending frequency,
    qualifying templates share a bigram in their prefixes (Bayardo, Ma and Srikant, "Scaling Up All
    Pairs Similarity Search", 2007). Only those candidates are compared, with no false negatives.
    """
    shingled = materialize(
        templates.selectExpr(
            "scope", "behaviour", "split(wording, ' ') AS words"
        ).selectExpr(
            "monotonically_increasing_id() AS number",
            "scope",
            "behaviour",
            "array_distinct(transform(words, (w, i) -> xxhash64(get(words, i - 1), w))) AS set",
        )
    )
    sources, targets = (
        shingled.selectExpr(
            f"number AS number_{alias}", f"struct(scope, behaviour, set) AS {alias}"
        )
        for alias in "ab"
    )
    return (
        _find_candidate_pairs(shingled, threshold)
        .join(sources, "number_a")
        .join(targets, "number_b")
        .filter(
            "if(a.scope = b.scope, size(array_intersect(a.set, b.set)), 0)"
            f" * {threshold.denominator}L"
            f" >= size(array_union(a.set, b.set)) * {threshold.numerator}L"
        )
        .selectExpr("a.behaviour AS src", "b.behaviour AS dst")
    )


def _find_candidate_pairs(shingled: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a superset of the template pairs (``number_a``, ``number_b``) that meet ``threshold``.

    Exploding yields one row per bigram, so rows hold only numeric columns, with the scope hashed
    into the bigram. Each bigram also flips one bit in its template's 64-bit signature, ``bits``.
    The Hamming distance between signatures is a lower bound on the number of differing bigrams,
    which prunes most false positives before the shuffle.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    bigrams = shingled.selectExpr(
        "number", "size(set) AS size", "scope", "explode(set) AS words"
    ).selectExpr("number", "size", "xxhash64(scope, words) AS pair")
    shared_bigram_counts = bigrams.groupBy("pair").count().filter("count > 1")
    window_spec = "PARTITION BY number ORDER BY count NULLS FIRST, pair"
    full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    prefixes = materialize(
        join_to_aggregate(bigrams, shared_bigram_counts, ["pair"], "left")
        .selectExpr(
            "*",
            f"size + 1 - row_number() OVER ({window_spec}) AS n_from_here",
            f"bit_xor(shiftleft(1L, int(pair & 63))) OVER ({window_spec} {full_frame}) AS bits",
        )
        .filter(f"count > 1 AND n_from_here * {denominator}L >= size * {numerator}L")
        .drop("count")
    )
    sources, targets = (
        prefixes.selectExpr(
            "pair", f"struct(number, size, n_from_here, bits) AS {alias}"
        )
        for alias in "ab"
    )
    # Positional filter: the overlap is limited to the rarest shared bigram and those after it.
    max_overlap = (
        "least(a.n_from_here, b.n_from_here, (a.size + b.size - n_flipped) div 2)"
    )
    return (
        block_salted_join(sources, targets, ["pair"], "b.number", TEXTS_PER_BLOCK)
        .filter("a.number < b.number")
        .selectExpr("*", "bit_count(a.bits ^ b.bits) AS n_flipped")
        .filter(
            f"{max_overlap} * {denominator}L >= (a.size + b.size - {max_overlap}) * {numerator}L"
        )
        .selectExpr("a.number AS number_a", "b.number AS number_b")
        .distinct()
    )
