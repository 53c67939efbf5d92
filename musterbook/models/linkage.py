"""Record linkage from leaders to the org sheet by name, title and supervisor when the account link fails.

Uses the Fellegi-Sunter model (1969): every field on which two records agree multiplies the odds
that they are the same person. A pair's score then depends only on the subset of fields that agree,
so it is enough to count the people who match a leader on each of the 16 subsets. This ranks the
whole sheet exactly without generating record pairs, however common a name is.
"""

from dataclasses import dataclass
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    getbit,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    when,
    xxhash64,
)

from musterbook.functions.text import normalize_name
from musterbook.operators.joins import last_per_key, skew_join
from musterbook.plans.org.people import map_employees_to_accounts, extract_people
from musterbook.plans.roster.listings import filter_employee_rows
from musterbook.sources.tables import read_tables
from musterbook.workspace import materialize

LINKAGE_COLUMNS = ["full_name", "job_title", "direct_supervisor"]
MATCH_FIELDS = ["surname", "given", "title", "supervisor"]
# Prior odds that a leader without a valid account link is not on the org sheet at all.
NO_MATCH_PRIOR_ODDS = 0.25


@dataclass(frozen=True)
class AgreementRates:
    """A field's agreement rates: for true matches (``own``, m-probability) and at random (``chance``, u-probability)."""

    own: float
    chance: float

    @property
    def if_different(self) -> float:
        """Likelihood ratio applied to the match odds when this field disagrees."""
        return (1 - self.own) / (1 - self.chance)

    @property
    def gain(self) -> float:
        """Factor by which the match odds increase when this field agrees rather than disagrees."""
        return max(1.0, self.own / self.chance / self.if_different)


def count_candidate_matches(leaders: DataFrame, staff: DataFrame) -> DataFrame:
    """Return the candidate count (``bearers``) and lowest ``row_ord`` per leader and field ``subset``."""
    grouped = _hash_field_subsets(staff, "row_ord").groupBy("subset", "values")
    candidate_counts = grouped.agg(
        count("*").alias("bearers"), F.min("row_ord").alias("row_ord")
    )
    return skew_join(
        _hash_field_subsets(leaders, "employee_id"),
        candidate_counts.hint("merge"),
        ["subset", "values"],
        "inner",
    )


def estimate_agreement_rates(
    leaders: DataFrame, staff: DataFrame, candidates: DataFrame
) -> list[AgreementRates]:
    """Estimate each field's m-probability from linked leaders and its u-probability from candidate counts."""
    linked_staff = staff.select(
        col("user_key").alias("linked_key"), col("traits").alias("own")
    )
    not_null_checks = [isnotnull(f"traits.{field}") for field in MATCH_FIELDS]
    count_exprs = [
        array(
            count_if(col(f"traits.{field}") == col(f"own.{field}")),
            count_if(is_not_null & isnotnull("own")),
            count_if(is_not_null),
        )
        for field, is_not_null in zip(MATCH_FIELDS, not_null_checks)
    ]
    pairs_by_subset = dict(
        candidates.groupBy("subset").agg(F.sum(col("bearers").cast("double"))).collect()
    )
    staff_count = staff.count()
    counts = skew_join(leaders, linked_staff, ["linked_key"]).agg(*count_exprs).first()
    # Smooth with one pseudo-observation to keep both rates between 0 and 1, even without training data.
    return [
        AgreementRates(
            (n_agree + 0.9) / (n_linked + 1),
            (pairs_by_subset.get(1 << bit, 0) + 0.1) / (n_non_null * staff_count + 1),
        )
        for bit, (n_agree, n_linked, n_non_null) in enumerate(counts)
    ]


def select_best_matches(
    leaders: DataFrame, candidates: DataFrame, field_rates: list[AgreementRates]
) -> DataFrame:
    """Add each leader's most likely ``row_ord``, its ``probability``, and the no-match probability ``absent``."""
    gains = [
        [rates.gain for bit, rates in enumerate(field_rates) if mask >> bit & 1]
        for mask in _subset_masks()
    ]
    score = get(lit([prod(factors, start=1.0) for factors in gains]), "subset")
    # A candidate is counted under every subset of its matching fields; these weights sum to its score.
    weight = get(
        lit([prod((gain - 1 for gain in factors), start=1.0) for factors in gains]),
        "subset",
    )
    scored = candidates.groupBy("employee_id").agg(
        max_by("row_ord", score).alias("row_ord"),
        F.max(score).alias("best"),
        F.sum(col("bearers") * weight).alias("everyone"),
        F.max("bearers").alias("sheet_size"),
    )
    disagreement_ratio = prod(
        when(isnotnull(f"traits.{field}"), rates.if_different).otherwise(1.0)
        for field, rates in zip(MATCH_FIELDS, field_rates)
    )
    no_match_score = NO_MATCH_PRIOR_ODDS * col("sheet_size") / disagreement_ratio
    total = col("everyone") + no_match_score
    probabilities = {
        "probability": col("best") / total,
        "absent": coalesce(no_match_score / total, lit(1.0)),
    }
    return leaders.join(scored, "employee_id", "left").withColumns(probabilities)


def person_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an org sheet row for every roster leader whose accounts match no one on the sheet.

    ``status`` is ``matched`` if one row's probability exceeds 0.5, ``no_match`` if the no-match
    probability does, and ``ambiguous`` otherwise. The org columns are populated only for matches.
    """
    roster, links, sheet = read_tables(
        spark, data_dir, "leader_roster", "org_link", "org_flat"
    )
    supervisors = (
        extract_people(sheet)
        .select("user_key", "full_name")
        .toDF("supervisor_key", "direct_supervisor")
    )
    people = skew_join(extract_people(sheet), supervisors, ["supervisor_key"])
    staff = materialize(
        people.select(
            "row_ord",
            "user_key",
            col("full_name").alias("org_full_name"),
            _normalize_match_fields(),
        )
    )
    listings = filter_employee_rows(roster).select(
        "employee_id", "week_start", *LINKAGE_COLUMNS
    )
    leaders = materialize(
        last_per_key(listings, ["employee_id"], struct("week_start", *LINKAGE_COLUMNS))
        .select("employee_id", *LINKAGE_COLUMNS, _normalize_match_fields())
        .join(
            map_employees_to_accounts(links, staff).withColumnRenamed(
                "user_key", "linked_key"
            ),
            "employee_id",
            "left",
        )
    )
    candidates = materialize(count_candidate_matches(leaders, staff))
    best_matches = select_best_matches(
        leaders.filter(isnull("linked_key")),
        candidates,
        estimate_agreement_rates(leaders, staff, candidates),
    )
    is_match = col("probability") > 0.5
    status = (
        when(is_match, "matched")
        .when(col("absent") > 0.5, "no_match")
        .otherwise("ambiguous")
    )
    suggestions = best_matches.withColumns(
        {"status": status, "row_ord": when(is_match, col("row_ord"))}
    )
    return skew_join(suggestions, staff.drop("traits"), ["row_ord"]).select(
        "employee_id",
        *LINKAGE_COLUMNS,
        "status",
        "probability",
        "user_key",
        "row_ord",
        "org_full_name",
    )


def _normalize_match_fields() -> Column:
    """Build the ``traits`` struct, ignoring case, whitespace and punctuation. Names are ``surname, given name``."""
    raw_fields = [
        substring_index("full_name", ",", 1),
        regexp_extract("full_name", r"(?s),(.*)", 1),
        col("job_title"),
        col("direct_supervisor"),
    ]
    normalized = [
        regexp_replace(normalize_name(raw), r"[^\p{L}\p{N}]+", "") for raw in raw_fields
    ]
    return struct(
        *[
            nullif(value, lit("")).alias(field)
            for field, value in zip(MATCH_FIELDS, normalized)
        ]
    ).alias("traits")


def _subset_masks() -> range:
    """Return a bitmask for every subset of the match fields, with one bit per field."""
    return range(1 << len(MATCH_FIELDS))


def _hash_field_subsets(df: DataFrame, key_col: str) -> DataFrame:
    """Explode each row into one row per ``subset`` of its non-null match fields, with their hash in ``values``."""
    in_subset = {
        field: getbit("subset", lit(bit)) == 1 for bit, field in enumerate(MATCH_FIELDS)
    }
    df = df.withColumn("subset", explode(lit(list(_subset_masks()))))
    for field, is_selected in in_subset.items():
        df = df.filter(~is_selected | isnotnull(f"traits.{field}"))
    values_hash = xxhash64(
        *[
            when(is_selected, col(f"traits.{field}"))
            for field, is_selected in in_subset.items()
        ]
    )
    return df.select(key_col, "subset", values_hash.alias("values"))
