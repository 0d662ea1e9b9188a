"""Detect leaked credentials: high-recall regexes find candidates and a random forest filters them.

The forest is trained on reviewed findings. Its trees are then compiled to SQL, so scanning uses
only built-in expressions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlink.llm.documents import count_labels, sample_by_label
from kithlink.staging import stage, temporary

FINDING_SCHEMA = "path string, before string, value string, after string"

_KEY_CHARS = "A-Za-z0-9+/_\\-"
_CANDIDATE = f"(?<![{_KEY_CHARS}.])(?=\\S{{6}})(?:%s)" % "|".join(
    [
        # A quoted value after = or :.
        r"""(?<=["'])(?<=[=:] {0,3}.)[^\s"']{6,}+(?=["'])""",
        # The password in user:password@host.
        r"(?<=\w:)[^\s@/:]{6,}+(?=@\w)",
        # An unquoted value after = or :.
        f"(?<=[=:] ?)(?!/)[{_KEY_CHARS}.!#$%^*]{{7,}}[{_KEY_CHARS}!#$%^*]={{0,2}}",
        # A long token with a digit or uppercase letter after its first character.
        f"(?=.[a-z+/_.-]*+[0-9A-Z])[{_KEY_CHARS}.]{{15,}}[{_KEY_CHARS}]={{0,2}}",
    ]
)
_CONTEXT_CHARS = 60
# Target encoding of path and key-name words: maximum vocabulary size, minimum findings per word.
_RATED_WORDS, _LEAST_FINDINGS = 500, 20

# Keywords that indicate credentials, non-secret values and placeholders, respectively.
_SECRET_WORDS = "api_?key|auth|bearer|credential|key|pass|private|pwd|secret|token"
_HARMLESS_WORDS = (
    "checksum|commit|digest|etag|hash|integrity|md5|revision|sha|uuid|version|[^a-z]id"
)
PLACEHOLDER_WORDS = tuple(
    "access api change changeme default dummy example fake goes here insert key password "
    "placeholder redacted replace sample secret test todo token value xxx your".split()
)
# Key prefixes used by popular services.
_KEY_PREFIXES = "AIza|AKIA|ASIA|eyJ|gh[opsu]_|glpat-|[rs]k_live_|xox[abp]-"
# Path patterns for examples, config files and generated hash lists such as lockfiles.
_EXAMPLE_PATHS = (
    r"(^|[/_.-])(docs?|examples?|fixtures?|mocks?|samples?|specs?|tests?)([/_.-]|$)"
)
_CONFIG_PATHS = (
    r"config|credential|secret|settings|\.(cfg|conf|env|ini|properties|toml|ya?ml)$"
)
_LOCK_PATHS = r"[.-]lock|\.sum$|manifest"


def find_candidates(docs: DataFrame, path: Column | None = None) -> DataFrame:
    """Return one row per candidate credential, with ``doc_id``, ``start`` and the finding fields.

    ``start`` is a zero-based code point offset. ``before`` and ``after`` hold the context around
    the value. Null and empty texts have no candidates, a null path is treated as empty, and
    duplicate rows produce duplicate candidates. Empty input produces empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.lit("") if path is None else path, F.lit("")).alias("path"),
        "text",
    )
    texts = _with_columns_once(
        texts, values=F.regexp_extract_all("text", F.lit(_CANDIDATE), 0)
    )
    texts = _with_columns_once(
        texts.filter(F.size("values") > 0), gaps=F.split("text", _CANDIDATE)
    )
    span_lengths = F.zip_with(
        "gaps", "values", lambda gap, value: F.length(gap) + F.length(value)
    )
    texts = _with_columns_once(texts.drop("text"), stops=_prefix_sums(span_lengths))
    return texts.select("*", F.posexplode("values").alias("i", "value")).selectExpr(
        "doc_id",
        "bigint(stops[i] - length(value)) as start",
        "path",
        f"right(concat_ws('', get(values, i - 1), gaps[i]), {_CONTEXT_CHARS}) as before",
        "value",
        f"left(gaps[i + 1], {_CONTEXT_CHARS}) as after",
    )


def find_common_words(docs: DataFrame, n_words: int = 2000) -> list[str]:
    """Build a dictionary of the most frequent runs of 3 to 12 lowercase letters in the corpus."""
    matches = F.regexp_extract_all("text", F.lit("[a-z]{3,}"), 0)
    words = docs.select(F.explode(matches).alias("word"))
    counts = words.filter(F.octet_length("word") <= 12).groupBy("word").count()
    return [
        row.word
        for row in counts.orderBy(F.desc("count"), "word").limit(n_words).collect()
    ]


@dataclass(frozen=True)
class SecretForest:
    """A random forest whose ``trees`` are SQL expressions over the features, voting 1 for a secret.

    ``word_rates`` target-encodes common path and key-name words from the training data: each value
    is the secret rate among findings with that word, minus the overall base rate.
    """

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]
    word_rates: tuple[tuple[str, float], ...] = ()

    def scan(self, docs: DataFrame, path: Column | None = None) -> DataFrame:
        """Run :func:`find_candidates` on full texts and add ``score`` and ``is_secret``."""
        return self.judge(find_candidates(docs, path))

    def judge(self, findings: DataFrame) -> DataFrame:
        """Set each finding's ``score`` (fraction of tree votes) and ``is_secret`` (true on a tie)."""
        features = _build_features(self.dictionary, self.word_rates)
        features_df = _with_columns_once(
            findings.select(F.struct("*").alias("row"), *features)
        )
        score = F.expr(" + ".join(self.trees)) / len(self.trees)
        row = F.col("row").withField("score", F.col("share"))
        row = row.withField("is_secret", F.col("share") >= 0.5)
        return (
            _with_columns_once(features_df, share=score)
            .select(row.alias("row"))
            .select("row.*")
        )


def fit_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = (),
    rows_per_label: int = 10_000,
    n_trees: int = 21,
    max_depth: int = 8,
    seed: int = 0,
    bytes_per_label: int = 32 << 20,
) -> SecretForest:
    """Fit a forest on findings (``path``, ``before``, ``value``, ``after``) with a 0/1 ``label``.

    The training sample is limited to ``rows_per_label`` distinct findings and ``bytes_per_label``
    bytes per label. ``dictionary`` extends the placeholder words. If either class is missing, no
    candidate can be ruled out, so all are classified as secrets.
    """
    words = tuple(
        sorted({*PLACEHOLDER_WORDS, *filter(str.isalpha, map(str.lower, dictionary))})
    )
    examples = findings.filter("value is not null and label in (0, 1)").select(
        "label", F.to_json(F.struct("path", "before", "value", "after")).alias("text")
    )
    label_counts = count_labels(examples)
    if len(label_counts) < 2:
        return SecretForest(("1",), words)
    sample = sample_by_label(examples, label_counts, rows_per_label, bytes_per_label)
    sample = sample.select(
        "label", "rank", F.inline(F.array(F.from_json("text", FINDING_SCHEMA)))
    )
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.4", seed=seed
    )
    with temporary(findings.sparkSession):
        sample = stage(sample)
        rates = _compute_word_rates(sample)
        features_df = stage(
            sample.select("label", "rank", *_build_features(words, rates))
        )
        feature_names = features_df.columns[2:]
        # Bootstrap sampling depends on row order, so make the order deterministic.
        ordered = features_df.repartition(4, "rank").sortWithinPartitions(
            "rank", "label"
        )
        vector = array_to_vector(F.array(feature_names)).alias("features")
        model = classifier.fit(ordered.select("label", vector))
    dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees)
    return SecretForest(
        tuple(_tree_to_sql(dump, feature_names) for dump in dumps), words, rates
    )


def _extract_key_name() -> Column:
    """Extract the lowercased identifier that precedes the value."""
    return F.regexp_extract(
        F.lower(F.coalesce("before", F.lit(""))), r"([\w.-]+)\W*$", 1
    )


def _tagged_words(kind: str) -> Column:
    """Return the distinct words in a finding's path or key name, prefixed with ``<kind>:``."""
    text = (
        _extract_key_name()
        if kind == "name"
        else F.lower(F.coalesce("path", F.lit("")))
    )
    words = F.array_distinct(F.regexp_extract_all(text, F.lit("[a-z]{2,}"), 0))
    return F.transform(words, lambda word: F.concat(F.lit(f"{kind}:"), word))


def _compute_word_rates(sample: DataFrame) -> tuple[tuple[str, float], ...]:
    base_rate = sample.agg(F.avg("label")).first()[0]
    words = F.explode(F.concat(_tagged_words("path"), _tagged_words("name"))).alias(
        "word"
    )
    agg_exprs = F.round(F.avg("label") - base_rate, 3).alias("rate"), F.count(
        "*"
    ).alias("n")
    word_stats = sample.select("label", words).groupBy("word").agg(*agg_exprs)
    frequent_words = word_stats.filter(F.col("n") >= _LEAST_FINDINGS).orderBy(
        F.desc("n"), "word"
    )
    return tuple(row[:2] for row in frequent_words.limit(_RATED_WORDS).collect())


def _build_features(
    dictionary: Sequence[str], word_rates: Sequence[tuple[str, float]]
) -> list[Column]:
    value, path, before, after = (
        F.coalesce(name, F.lit("")) for name in ("value", "path", "before", "after")
    )
    length = F.greatest(F.length(value), F.lit(1))
    context = F.lower(F.concat_ws(" ", before, after))
    key_name = F.concat(F.lit(" "), _extract_key_name())
    rates = F.from_json(F.lit(json.dumps(dict(word_rates))), "map<string, double>")

    def strongest_word_rate(kind: str) -> Column:
        matched_rates = F.transform(
            _tagged_words(kind), lambda word: F.try_element_at(rates, word)
        )
        min_rate = F.array_min(matched_rates)
        max_rate = F.array_max(matched_rates)
        return F.coalesce(
            F.when(-min_rate > max_rate, min_rate).otherwise(max_rate), F.lit(0)
        )

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def coverage(words: Sequence[str]) -> Column:
        return (
            1
            - F.length(F.regexp_replace(F.lower(value), _build_word_pattern(words), ""))
            / length
        )

    features = {
        "n_chars": length,
        "class_changes": match_ratio("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "case_changes": match_ratio("[a-z](?=[A-Z])"),
        "digit_changes": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "repeats": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "separators": match_ratio("[-_./]"),
        "key_prefix": value.rlike(f"^({_KEY_PREFIXES})"),
        "in_dictionary": coverage(dictionary),
        "in_placeholders": coverage(PLACEHOLDER_WORDS),
        "example_path": F.lower(path).rlike(_EXAMPLE_PATHS),
        "config_path": F.lower(path).rlike(_CONFIG_PATHS),
        "lock_path": F.lower(path).rlike(_LOCK_PATHS),
        "path_rate": strongest_word_rate("path"),
        "name_rate": strongest_word_rate("name"),
        "assigned": before.rlike(r"""[=:] *["']?$"""),
        "in_address": before.rlike(r"://[^\s/]*:$") & after.startswith("@"),
        "secret_name": key_name.rlike(_SECRET_WORDS),
        "harmless_name": key_name.rlike(_HARMLESS_WORDS),
        "secret_nearby": context.rlike(_SECRET_WORDS),
        "example_nearby": context.rlike("dummy|example|fake|placeholder|sample"),
    }
    return [column.cast("double").alias(name) for name, column in features.items()]


def _build_word_pattern(words: Sequence[str]) -> str:
    """Build a longest-match regex for ``words``, grouped by first letter to limit backtracking."""
    ordered = sorted(words, key=lambda word: (word[0], -len(word)))
    groups = groupby(ordered, lambda word: word[0])
    return "|".join(
        f"{initial}(?:{'|'.join(w[1:] for w in group)})" for initial, group in groups
    )


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert a tree's ``If (feature i <= x)``, ``Else (...)`` and ``Predict: y`` lines to SQL."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(int(float(line.split()[-1])))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _tree_to_sql(lines, feature_names)
    _ = next(lines)
    right = _tree_to_sql(lines, feature_names)
    return f"if({feature_names[int(feature)]} <= {threshold}D, {left}, {right})"


def _prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums with a Hillis-Steele scan (shifts of 1, 2, 4 and so on)."""

    def add_shifted(sums: Column, power: Column) -> Column:
        shift = F.pow(F.lit(2), power).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - shift), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.floor(F.log2(F.size(numbers)))), numbers, add_shifted
    )


def _with_columns_once(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Add columns through a generator so the optimizer does not duplicate expensive expressions."""
    columns = [
        *df.columns,
        *(column.alias(name) for name, column in new_columns.items()),
    ]
    return df.select(F.inline(F.array(F.struct(*columns))))
