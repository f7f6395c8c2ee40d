"""Detect credentials and distinguish leaks from examples by their corpus-wide owner count.

An example key from documentation appears under many owners. A leaked key appears under only one,
even if it is repeated across that owner's repositories. The scan uses only DataFrame functions,
and candidate values are hashed before they leave the task that extracted them.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tidemark.llm.frames import salted_join, sha256, materialise, select_texts


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret. Capture `group` is the value and must end the match.

    Matches are leftmost and non-overlapping; values shorter than `min_length` are filtered out
    after matching. Candidates from a `base` rule are always reported. Candidates from other rules
    are reported only if their verdict is `live`.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0
    base: bool = True


_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+_-]"

RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=12,
        group=2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", "[0-9a-f]{16,}", min_length=16),
    # Any long word that mixes digits, lowercase and uppercase, as most providers' tokens do.
    SecretRule(
        "opaque",
        f"(?<!{_TOKEN_CHAR_PATTERN})(?={_TOKEN_CHAR_PATTERN}{{20}})"
        f"(?={_TOKEN_CHAR_PATTERN}*?[0-9])(?={_TOKEN_CHAR_PATTERN}*?[a-z])(?={_TOKEN_CHAR_PATTERN}*?[A-Z]){_TOKEN_CHAR_PATTERN}+",
        min_length=20,
        base=False,
    ),
)

# Common placeholders used instead of real credentials.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|x{6}|12345678"
)
_MIN_DISTINCT_CHARACTERS = 6


def find_secrets(
    docs: DataFrame,
    *,
    repository: Column | str = "repository",
    owner: Column | str = "owner",
    example_owners: int = 3,
    rules: tuple[SecretRule, ...] = RULES,
) -> DataFrame:
    """Return each document's `doc_id` and `findings`, sorted by start offset and then rule order.

    A finding contains the value's `start` and `end` (zero-based code points, end exclusive), the
    `match_start` of the full match (including any label such as `token=`), `kind`, `base`, the
    value's `digest`, the counts of distinct `repositories` and `owners` that contain the value
    anywhere in `docs`, and the first `verdict` that applies:

    - `example`: the value appears under at least `example_owners` owners;
    - `placeholder`: it does not look like a real credential;
    - `shared`: it appears under more than one owner;
    - `live`: it is unique to one owner.

    A non-`base` finding is dropped if an earlier rule matched the same span. Null counts as one
    owner, and as one repository within its owner. Null and empty texts have no findings. Rows with
    a null ID are dropped, rows are deduplicated by ID, other columns are ignored, and empty input
    yields empty output.
    """
    texts = select_texts(docs, repository=repository, owner=owner)
    candidates = materialise(_extract_candidates(texts, rules))
    verdict = (
        when(col("owners") >= example_owners, "example")
        .when(~col("looks_real"), "placeholder")
        .when(col("owners") > 1, "shared")
        .otherwise("live")
    )
    finding = struct(
        "start",
        "end",
        "kind",
        "base",
        "digest",
        "repositories",
        "owners",
        "verdict",
        "match_start",
    )
    sorted_findings = sort_array(
        collect_list(struct("start", "rule", finding.alias("finding")))
    )
    findings = (
        salted_join(
            candidates, materialise(_count_owners(candidates)), "digest", ["doc_id"]
        )
        .withColumn("verdict", verdict)
        .repartition("doc_id")
        .withColumn(
            "first_rule",
            F.min("rule").over(Window.partitionBy("doc_id", "start", "end")),
        )
        .filter("base OR (verdict = 'live' AND rule = first_rule)")
        .groupBy("doc_id")
        .agg(sorted_findings["finding"].alias("findings"))
    )
    return (
        texts.select("doc_id")
        .join(findings, "doc_id", "left")
        .withColumn("findings", coalesce("findings", array()))
    )


def _extract_candidates(texts: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """Return one row per match, with `end` computed as a running sum of match and gap lengths."""
    id_cols = ("doc_id", "repository", "owner")
    value_cols = [
        regexp_extract_all("text", lit(rule.pattern), rule.group).alias(
            f"values_{rule_index}"
        )
        for rule_index, rule in enumerate(rules)
    ]
    rule_structs = [
        struct(
            lit(rule_index).alias("rule"),
            lit(rule.kind).alias("kind"),
            lit(rule.base).alias("base"),
            lit(rule.min_length).alias("min_length"),
            _matches(col("text"), col(f"values_{rule_index}"), rule).alias("matches"),
        )
        for rule_index, rule in enumerate(rules)
    ]
    value = col("match.value")
    unused_chars = call_function("translate", lit(string.printable), value, lit(""))
    has_diverse_chars = (
        len(string.printable) - length(unused_chars) >= _MIN_DISTINCT_CHARACTERS
    )
    running_window = Window.partitionBy("doc_id", "rule").orderBy("number")
    return (
        texts.select(*id_cols, "text", *value_cols)
        .select(*id_cols, inline(array(*rule_structs)))
        .select("*", posexplode("matches").alias("number", "match"))
        .withColumns(
            {
                "advance": col("match.gap") + col("match.width"),
                "width": col("match.width"),
                "length": length(value),
                "digest": sha256(value),
                "looks_real": has_diverse_chars & ~value.rlike(_PLACEHOLDER_PATTERN),
            }
        )
        .drop("matches", "match")
        .withColumn("end", F.sum("advance").over(running_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") - col("width"))
        .filter("length >= min_length")
        .select(
            *id_cols,
            "rule",
            "kind",
            "base",
            "match_start",
            "start",
            "end",
            "digest",
            "looks_real",
        )
    )


def _matches(text: Column, values: Column, rule: SecretRule) -> Column:
    """Return each match's `value`, preceding `gap` and full `width`, or null if nothing matches."""
    full_matches = (
        regexp_extract_all(text, lit(rule.pattern), 0) if rule.group else values
    )
    gaps = F.slice(split(text, rule.pattern), 1, size(values))
    zipped = arrays_zip(
        values, transform(gaps, length), transform(full_matches, length)
    )
    matches = zipped.cast("array<struct<value: string, gap: int, width: int>>")
    return when(size(values) > 0, matches)


def _count_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per digest.

    Each step aggregates before it shuffles, so frequent values do not become hot keys.
    """
    return (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(F.sum("count").alias("repositories"), count("*").alias("owners"))
    )
