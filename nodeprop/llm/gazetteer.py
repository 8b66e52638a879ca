"""Build a gazetteer of given names from built-in, user-supplied and corpus-learned names.

A gazetteer is a DataFrame of any size with a `name` column. Only built-in SQL functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_overlap,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    initcap,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
    xxhash64,
)

from nodeprop.llm.frames import materialize, wrap_row
from nodeprop.llm.labelers import (
    CAPITALIZED_WORD,
    GIVEN_NAMES,
    NAME_DETECTOR,
    TITLES,
    NamePredicate,
    given_name_candidates,
)
from nodeprop.operators.skew import skew_join

# Gazetteers up to this size are inlined in the query plan as a hash set. Larger ones are joined.
INLINE_BYTES = 2**17

_TITLE_PATTERN = rf"(?<!\p{{L}})(?:{TITLES})\.? "


@dataclass(frozen=True)
class NameThresholds:
    """Thresholds for classifying a word as a given name.

    The word must start at least `min_people` distinct full names that appear after a title, and
    these must account for at least `min_share` of its occurrences in the `given_name_candidates` of
    all distinct capitalized phrases. This filters out both frequently repeated boilerplate ("Dear
    Valued Customer") and one-off false positives ("Dear The Editors").
    """

    min_people: int = 2
    min_share: float = 0.1


def learn_given_names(
    docs: DataFrame, thresholds: NameThresholds = NameThresholds()
) -> DataFrame:
    """Infer given names from the full text of all `docs` and return them in a `name` column."""
    pattern = rf"(?=\p{{Lu}})(?:{_TITLE_PATTERN})?{NAME_DETECTOR.pattern}"
    mentions = docs.select(
        explode(regexp_extract_all("text", lit(pattern), 0)).alias("said")
    )
    phrase = regexp_replace("said", f"^(?:{_TITLE_PATTERN})++", "").alias("run")
    phrases = mentions.groupBy(phrase).agg(
        bool_or(col("said").rlike(f"^{_TITLE_PATTERN}")).alias("titled")
    )
    is_person = (col("titled") & ~col("run").rlike(NAME_DETECTOR.unlisted)).alias(
        "is_person"
    )
    labeled = phrases.select(
        is_person, given_name_candidates(col("run")).alias("words")
    )
    words = labeled.select("is_person", posexplode("words").alias("place", "name"))
    n_people = count_if(col("is_person") & (col("place") == 0)).alias("n_people")
    name_counts = words.groupBy("name").agg(n_people, count("*").alias("n_runs"))
    min_count = greatest(
        lit(thresholds.min_people), thresholds.min_share * col("n_runs")
    )
    return name_counts.filter(col("n_people") >= min_count).select("name")


def build_gazetteer(
    docs: DataFrame,
    listed: DataFrame | None = None,
    thresholds: NameThresholds = NameThresholds(),
) -> DataFrame:
    """Union the built-in names, the names learned from `docs` and the `name` column of `listed`.

    Names in `listed` may be in any case. Nulls and entries that are not a single word never match.
    """
    built_in = docs.sparkSession.range(1).select(
        explode(split(lit(GIVEN_NAMES), r"\|"))
    )
    names = learn_given_names(docs, thresholds).union(built_in)
    return (
        names if listed is None else names.union(listed.select(initcap(trim("name"))))
    )


def with_name_predicate(
    docs: DataFrame, names: DataFrame
) -> tuple[DataFrame, NamePredicate]:
    """Return `docs` as a `row` struct plus `text`, and a gazetteer lookup predicate.

    The predicate checks whether any word of a name span is in `names`. A small gazetteer is inlined
    to avoid shuffling `docs`. For a large one, each row is joined with the names that occur in its
    text. Both strategies give the same results.
    """
    rows = wrap_row(docs, text=col("text"))
    valid_names = names.select("name").filter(
        col("name").rlike(rf"\A{CAPITALIZED_WORD}\z")
    )
    valid_names = materialize(valid_names.distinct())
    (n_bytes,) = valid_names.agg(F.sum(octet_length("name"))).first()
    if (n_bytes or 0) <= INLINE_BYTES:
        # Names contain only letters, so they need no escaping. Words are never empty, so the
        # IN ('') produced by an empty gazetteer matches nothing.
        in_list = "', '".join(sorted(name for (name,) in valid_names.collect()))
        is_known_name = expr(f"word -> word IN ('{in_list}')")
        return rows, lambda words: call_function("exists", words, is_known_name)

    # Texts with colliding hashes share their matches. This is harmless: all are in the gazetteer.
    keyed = rows.withColumn("key", xxhash64("text"))
    phrases = regexp_extract_all("text", lit(NAME_DETECTOR.pattern), 0)
    candidate_name = explode(
        array_distinct(split(array_join(phrases, " "), " "))
    ).alias("name")
    mentions = materialize(
        keyed.select("key", candidate_name).filter(col("name") != "").distinct()
    )
    matched = skew_join(mentions, valid_names, ["name"], "left_semi", profile=mentions)
    names_by_key = materialize(
        matched.groupBy("key").agg(collect_set("name").alias("known"))
    )
    joined = skew_join(
        keyed, names_by_key, ["key"], "left", profile=keyed.select("key")
    )
    return joined, lambda words: coalesce(arrays_overlap(words, "known"), lit(False))
