"""Licence text detection by diagonal voting, using only built-in Spark functions.

Every word n-gram of a text is hashed and joined to the template n-grams. Each hit votes for its
diagonal: its position in the text minus its position in the template. An exact copy of a template puts
all its votes on one diagonal, and each inserted or deleted word shifts later votes to an adjacent one,
so nearby diagonals are merged into spans. Each span is then verified against the actual words.

Texts are scanned once and never shuffled; only the votes are shuffled, after aggregation by diagonal.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    floor,
    get,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from musterbook.llm.frames import DOCUMENT_KEY, select_keyed_texts
from musterbook.llm.license_templates import NOTICE_COVERAGE, NOTICES, PHRASES

# The maximum number of template n-grams to broadcast; larger sets use a shuffle join.
BROADCAST_GRAMS = 500_000

_WORD_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_DOCUMENT_COLUMNS = [*DOCUMENT_KEY, "n_words"]


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates with columns ``name``, ``label``, ``text`` and ``min_coverage``."""
    rows = [(phrase, label, phrase, 1.0) for phrase, label in PHRASES.items()]
    rows += [
        (f"{label} notice", label, text, NOTICE_COVERAGE)
        for label, text in NOTICES.items()
    ]
    template_array = array(*[struct(*map(lit, row)) for row in rows])
    return (
        spark.range(0, 1, 1, 1)
        .select(inline(template_array))
        .toDF("name", "label", "text", "min_coverage")
    )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    ngram_size: int = 3,
    max_shift: int = 8,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and licence ``matches``, with matches sorted by position.

    A match has zero-based ``first_word`` and ``last_word``, the template's ``name`` and ``label``, and
    ``coverage``: the fraction of template words matched in order, which is at least ``min_coverage``.
    Templates that require full coverage match only consecutive words; others tolerate up to
    ``max_shift`` inserted or deleted words per gap. Words are runs of digits, letters and
    non-ASCII characters, with A-Z lowercased.

    Null and empty texts have no words and no matches. Rows with the same id and text are deduplicated,
    and a null id is treated like any other id. Other columns are ignored.
    """
    templates = (
        standard_templates(docs.sparkSession) if templates is None else templates
    )
    votes = _match_ngrams(
        select_keyed_texts(docs),
        _build_template_ngrams(templates, ngram_size, max_shift),
    )
    diagonals = votes.groupBy(*_DOCUMENT_COLUMNS, "template", "diagonal").agg(
        collect_set("vote").alias("votes")
    )
    spans = _merge_adjacent_diagonals(diagonals).withColumn(
        "match", _verify_match(col("votes"), col("template"))
    )
    valid_match = when(
        col("match.coverage") >= col("template.min_coverage"), col("match")
    )
    return (
        spans.groupBy(*_DOCUMENT_COLUMNS)
        .agg(sort_array(collect_list(valid_match)).alias("matches"))
        .drop("checksum")
    )


def _tokenize(text: str) -> Column:
    lowercased = translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.filter(split(lowercased, _WORD_SEPARATOR), lambda word: word != "")


def _build_template_ngrams(
    templates: DataFrame, ngram_size: int, max_shift: int
) -> DataFrame:
    """Explode templates into n-grams. A template with fewer than ``ngram_size`` words yields one shorter n-gram."""
    size = F.size("words")
    # Back-to-back copies are one template length apart; cap the shift so they are not merged into one match.
    shift = when(
        col("min_coverage") < 1, least(lit(max_shift), floor(size / 3))
    ).otherwise(0)
    width = least(size, lit(ngram_size))
    template = struct(
        "name",
        "label",
        "min_coverage",
        size.alias("size"),
        width.alias("width"),
        shift.alias("shift"),
    )
    return (
        templates.withColumn("words", _tokenize("text"))
        .filter(size > 0)
        .withColumn("template", template)
        .select(
            "template", "words", explode(sequence(lit(0), size - width)).alias("place")
        )
        .select(
            "template",
            "place",
            F.slice("words", col("place") + 1, col("template.width")).alias("gram"),
        )
        .withColumn("gram_hash", xxhash64("template.width", "gram"))
    )


def _match_ngrams(texts: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    """Return one row per n-gram hit. Each text's first position is always kept to preserve unmatched texts."""
    width_counts = dict(template_ngrams.groupBy("template.width").count().collect())
    position = col("position")
    ngram_words = [
        get("words", position + offset)
        for offset in range(max(width_counts, default=1))
    ]
    hashes = [
        xxhash64(lit(width), *ngram_words[:width]) for width in width_counts or [1]
    ]
    text_ngrams = (
        texts.select(*DOCUMENT_KEY, _tokenize("text").alias("words"))
        .select("*", posexplode_outer("words").alias("position", "word"))
        .select("*", explode(array(*hashes)).alias("gram_hash"))
        .select(
            *DOCUMENT_KEY,
            F.size("words").alias("n_words"),
            position,
            "gram_hash",
            array(*ngram_words).alias("seen"),
        )
    )
    hits = text_ngrams.join(
        (
            broadcast(template_ngrams)
            if sum(width_counts.values()) <= BROADCAST_GRAMS
            else template_ngrams
        ),
        "gram_hash",
        "left",
    )
    is_exact_match = F.slice("seen", 1, col("template.width")) == col("gram")
    return hits.filter(
        isnotnull("template") | (coalesce(position, lit(0)) == 0)
    ).select(
        *_DOCUMENT_COLUMNS,
        "template",
        (position - col("place")).alias("diagonal"),
        struct(position, "place", is_exact_match.alias("genuine")).alias("vote"),
    )


def _merge_adjacent_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge diagonals within the template's shift of each other into spans, with votes sorted by text position."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("template", "diagonal")
    is_new_span = col("diagonal") - lag("diagonal").over(window_spec) > col(
        "template.shift"
    )
    return (
        diagonals.withColumn("apart", is_new_span)
        .withColumn("span", count_if("apart").over(window_spec))
        .groupBy(*_DOCUMENT_COLUMNS, "template", "span")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
    )


def _verify_match(votes: Column, template: Column) -> Column:
    """Build a span's match, skipping hash collisions and votes that do not advance in both text and template."""

    def build_state(*values: Column) -> Column:
        return struct(
            *[
                value.alias(name)
                for value, name in zip(
                    values, ["first", "position", "place", "covered"]
                )
            ]
        )

    def merge_vote(acc: Column, vote: Column) -> Column:
        n_new_words = least(
            template.width, vote.position - acc.position, vote.place - acc.place
        )
        updated = build_state(
            coalesce(acc.first, vote.position),
            vote.position,
            vote.place,
            acc.covered + n_new_words,
        )
        return when(vote.genuine & (n_new_words > 0), updated).otherwise(acc)

    def build_match(acc: Column) -> Column:
        return struct(
            acc.first.cast("bigint").alias("first_word"),
            (acc.position + template.width - 1).cast("bigint").alias("last_word"),
            template["name"].alias("name"),
            template.label.alias("label"),
            (acc.covered / template.size).alias("coverage"),
        )

    null_int = lit(None).cast("int")
    return aggregate(
        votes,
        build_state(null_int, null_int, null_int, lit(0)),
        merge_vote,
        build_match,
    )
