"""Entity resolution for visitor names.

Names are normalised for case and surrounding whitespace. Two names form a candidate pair if their last and first names
are within edit distance 1 and their middle names do not conflict. Each pair is scored on spelling and shared evidence,
and a name is merged into its highest-scoring, better-supported candidate if the score reaches the match threshold.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.graph.propagation import find_chain_roots
from tallyline.operators.graph.walks import Walks
from tallyline.operators.joins import join_lookup, add_column_suffix
from tallyline.operators.names import find_single_edit_pairs
from tallyline.operators.ranking import top_per_group
from tallyline.storage.scratch import materialize

VISIT_FIELDS = (
    "visitor",
    "last_name",
    "first_name",
    "mid_name",
    "booking",
    "host",
    "appointment_ts",
)

# Weight of each signal that name a is a variant of name b; the total score must reach MIN_MATCH_SCORE. A name's core is
# its last and first name.
MATCH_WEIGHTS = {
    "core_a = core_b": 4,
    "core_a != core_b AND length(core_b) >= 10": 2,
    "core_a != core_b AND length(core_b) < 10": 1,
    "middle_a = middle_b AND middle_a != ''": 2,
    "middle_a = middle_b AND middle_a = ''": 1,
    "lines_a = 1 OR 4 * lines_a <= lines_b": 1,
    "core_a != core_b AND lines_a > 2 AND 2 * lines_a > lines_b": -2,
    "shared_booking AND 4 * lines_a > lines_b": -3,
}

# Maximum score contributions of shared hosts and shared companions. Every link contributes; rarer links weigh more.
HOST_WEIGHT = 1
COMPANION_WEIGHT = 3

MIN_MATCH_SCORE = 3.5

# Minimum score gap between the best match and the runner-up.
MIN_SCORE_MARGIN = 0.5

# A host gets full weight if visited by at most this fraction of all names; above that, its weight decays logarithmically.
RARE_HOST_SHARE = 0.01

# A shared companion contributes 1 / (others in a's booking * others in b's booking * the companion's other bookings).
# A total of this value earns half of COMPANION_WEIGHT, and corresponds to one companion in two bookings of 100 people.
COMPANION_HALF_SATURATION = 1e-4


def person_histories(visits: DataFrame) -> DataFrame:
    """Return (person, spellings, first_ts, last_ts, visits), where ``person`` is the person's most frequent spelling.

    As in the per-name history, ``visits`` counts the records with a valid appointment.
    """
    normalised_name = "lower(concat_ws(',', trim(last_name), trim(first_name), trim(mid_name))) AS name"
    records = materialize(
        visits.selectExpr(
            "visitor", "booking", "host", "appointment_ts", normalised_name
        )
    )
    spellings = materialize(
        records.groupBy("name", "visitor").agg(
            F.count("*").alias("lines"),
            F.count("appointment_ts").alias("visits"),
            F.min("appointment_ts").alias("first_ts"),
            F.max("appointment_ts").alias("last_ts"),
        )
    )
    pairs = materialize(_find_candidate_pairs(spellings))
    matches = _select_best_matches(
        _add_shared_evidence(
            pairs, records, spellings.select("name").distinct().count()
        )
    )
    canonical_names = find_chain_roots(matches.toDF("page", "head")).selectExpr(
        "page AS name", "head AS joins"
    )
    return (
        spellings.join(canonical_names, "name", "left")
        .groupBy(F.coalesce("joins", "name"))
        .agg(
            F.expr("min(struct(-lines, joins IS NOT NULL, visitor)).visitor AS person"),
            F.sort_array(F.collect_set("visitor")).alias("spellings"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("visits").alias("visits"),
        )
        .select("person", "spellings", "first_ts", "last_ts", "visits")
    )


def _find_candidate_pairs(spellings: DataFrame) -> DataFrame:
    """Return name pairs in which b is better supported: it has a middle name that a lacks, or else more records."""
    names = materialize(
        spellings.groupBy("name").agg(
            F.sum("lines").alias("lines"),
            F.expr("substring_index(name, ',', 2) AS core"),
            F.expr("substring_index(name, ',', -1) AS middle"),
        )
    )
    cores = names.select("core").distinct()
    symmetric_pairs_expr = "inline(array(struct(core_a, core_b), struct(core_b AS core_a, core_a AS core_b)))"
    similar_cores = (
        find_single_edit_pairs(cores, "core")
        .selectExpr(symmetric_pairs_expr)
        .union(cores.select("core", "core"))
    )
    # A missing middle name is compatible with any other, so b is also emitted with an empty middle name as its join key.
    keyed_names = add_column_suffix(names, "b").selectExpr(
        "*", "explode(array_distinct(array(middle_b, ''))) AS middle_a"
    )
    return (
        similar_cores.join(add_column_suffix(names, "a"), "core_a")
        .join(keyed_names, ["core_b", "middle_a"])
        .filter(
            "middle_a != middle_b OR lines_a < lines_b OR lines_a = lines_b AND name_a > name_b"
        )
    )


def _add_shared_evidence(
    pairs: DataFrame, records: DataFrame, num_names: int
) -> DataFrame:
    """Add the ``shared_booking`` flag and scores in [0, 1] for shared ``hosts`` and shared companions (``company``).

    Edges are traversed only from the given pairs, which avoids a self-join of each booking's visitors. ``company``
    is 0 where it cannot affect which match is selected.
    """
    pair_keys = ["name_a", "name_b"]
    candidate_names = materialize(
        pairs.selectExpr("explode(array(name_a, name_b)) AS name").distinct()
    )

    def build_edges(column: str) -> DataFrame:
        edges = records.filter(f"trim({column}) != ''").select(
            "name", F.concat(F.lit(f"{column} "), column).alias("tie")
        )
        return materialize(edges.distinct())

    def filter_to_candidates(df: DataFrame) -> DataFrame:
        return join_lookup(df, candidate_names, ["name"], "left_semi")

    def add_walk_weights(
        df: DataFrame,
        output_col: str,
        walks: Walks,
        length: int,
        query_pairs: DataFrame,
    ) -> DataFrame:
        return df.join(
            walks.between(query_pairs.select(pair_keys), length).toDF(
                *pair_keys, output_col
            ),
            pair_keys,
            "left",
        )

    host_edges = build_edges("host")
    booking_edges = build_edges("booking")
    host_walks = Walks(
        host_edges,
        F.expr(f"log({RARE_HOST_SHARE}, degree / {max(num_names, 1)})"),
        filter_to_candidates(host_edges),
    )
    candidate_booking_edges = join_lookup(
        booking_edges,
        filter_to_candidates(booking_edges).select("tie").distinct(),
        ["tie"],
        "left_semi",
    )
    booking_walks = Walks(
        booking_edges, F.expr("1 / greatest(degree - 1, 1)"), candidate_booking_edges
    )
    enriched = add_walk_weights(
        add_walk_weights(pairs, "hosts", host_walks, 2, pairs),
        "bookings",
        booking_walks,
        2,
        pairs,
    )
    evidence = {
        "shared_booking": F.expr("bookings IS NOT NULL"),
        "hosts": F.expr("least(nvl(hosts, 0), 1)"),
    }
    enriched = materialize(enriched.withColumns(evidence))
    # Skip pairs that share a booking, since they trivially share its other visitors as companions.
    enriched = add_walk_weights(
        enriched,
        "company",
        booking_walks,
        4,
        _filter_ambiguous_pairs(enriched).filter("NOT shared_booking"),
    )
    return enriched.withColumn(
        "company", F.expr(f"nvl(company / (company + {COMPANION_HALF_SATURATION}), 0)")
    )


def _match_score(companion_expr: str) -> Column:
    weighted_sum = " + ".join(
        f"IF({condition}, {weight}, 0)" for condition, weight in MATCH_WEIGHTS.items()
    )
    return F.expr(
        f"round({weighted_sum} + {HOST_WEIGHT} * hosts + {COMPANION_WEIGHT} * {companion_expr}, 6)"
    )


def _filter_ambiguous_pairs(pairs: DataFrame) -> DataFrame:
    """Keep pairs that could reach the threshold with companion evidence, unless the name's best match is already certain."""
    viable = pairs.withColumns(
        {"fewest": _match_score("0"), "most": _match_score("1")}
    ).filter(f"most >= {MIN_MATCH_SCORE}")
    name_window = Window.partitionBy("name_a")
    candidates = viable.withColumn("best", F.max("fewest").over(name_window)).filter(
        f"best < most + {MIN_SCORE_MARGIN}"
    )
    return candidates.withColumn("rivals", F.count("*").over(name_window)).filter(
        f"rivals > 1 OR best < {MIN_MATCH_SCORE}"
    )


def _select_best_matches(pairs: DataFrame) -> DataFrame:
    """Return each name's best match as (name, joins). A name whose top two matches are too close stays unmatched."""
    scored = pairs.select("name_a", "name_b", _match_score("company")).toDF(
        "name", "joins", "points"
    )
    top_two = top_per_group(
        scored.filter(f"points >= {MIN_MATCH_SCORE}"),
        ["name"],
        2,
        F.desc("points"),
        "joins",
    )
    runner_up = F.lead("points", default=0).over(
        Window.partitionBy("name").orderBy("position")
    )
    unambiguous = top_two.withColumn("runner_up", runner_up).filter(
        f"position = 1 AND points >= runner_up + {MIN_SCORE_MARGIN}"
    )
    return unambiguous.select("name", "joins")
