"""URL filtering with allow/block rules, falling back to logistic regression on hashed character n-grams.

Only DataFrame functions are used. Classification is a single projection with no shuffle, because the rules and the
model's fixed-size weight vector are embedded in the query plan as literals.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_union,
    coalesce,
    col,
    concat,
    exp,
    explode,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    sqrt,
    transform,
    translate,
    when,
    xxhash64,
)

from starmart.llm.columns import temp_column_name
from starmart.storage.scratch import stashed

ALLOW, BLOCK = "allow", "block"

_GRAM_LENGTHS = (3, 4, 5)
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_LEARNING_RATE = 0.5
_REGULARISATION = 1e-5


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or set(self.host) & set(ascii_uppercase):
            raise ValueError(
                f"a rule needs a lower-case host and the verdict {ALLOW} or {BLOCK}: {self}"
            )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket and a ``bias``. Positive logits predict blocking."""

    weights: tuple[float, ...]
    bias: float

    def block_chance(self, features: Column) -> Column:
        """Return the block probability, treating the buckets in ``features`` as an L2-normalized binary vector."""
        weights = split(
            lit(",".join(f"{weight:.4g}" for weight in self.weights)), ","
        ).cast("array<double>")
        weight_sum = aggregate(
            features, lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )
        margin = weight_sum / sqrt(greatest(size(features), lit(1)))
        return 1 / (1 + exp(-margin - self.bias))


def url_host() -> Column:
    """Extract the host from ``url`` and lowercase its ASCII letters.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, and is empty if there is no ``://``.
    """
    return translate(_url_part(1), ascii_uppercase, ascii_lowercase)


def url_path() -> Column:
    """Extract the path from ``url``, from the end of the host to ``?`` or ``#``; empty if there is no ``://``."""
    return _url_part(2)


def hash_ngrams(host: Column, path: Column, n_buckets: int) -> Column:
    """Return the distinct hash buckets of all character n-grams.

    Host and path are each wrapped in boundary markers and hashed in separate namespaces.
    """

    def hash_component(namespace: str, text: Column) -> Column:
        padded = concat(lit("^"), lower(text), lit("$"))
        ngrams = concat(
            *(
                regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))"))
                for n in _GRAM_LENGTHS
            )
        )
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(namespace), ngram), lit(n_buckets))
        )

    return array_union(hash_component("host", host), hash_component("path", path))


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 2_000,
    n_buckets: int = 16_384,
    n_steps: int = 25,
) -> UrlModel:
    """Train a logistic regression model with AdaGrad to predict the boolean ``blocked`` from ``url``.

    At most ``max_examples`` distinct URLs per class are sampled by hash, and both classes are weighted equally. Rows
    with a null URL or label are ignored. With no examples the model predicts 0.5, which allows every URL by default.
    """
    urls = (
        labelled_urls.select("url", col("blocked").cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    allowed, blocked = (
        urls.filter(f"label = {n}").orderBy(xxhash64("url")).limit(max_examples)
        for n in (0, 1)
    )
    examples = allowed.union(blocked).select(
        "label", hash_ngrams(url_host(), url_path(), n_buckets).alias("features")
    )

    # The bias is the last parameter.
    parameters = [0.0] * (n_buckets + 1)
    squared_gradient_sums = [1e-5] * (n_buckets + 1)
    with stashed(examples) as materialized:
        # The sample size is bounded, so coalesce to one partition to avoid a shuffle at each step.
        sample = materialized.coalesce(1)
        class_counts = dict(sample.groupBy("label").count().collect())
        sample_weight = when(col("label") == 1, 0.5 / class_counts.get(1, 1)).otherwise(
            0.5 / class_counts.get(0, 1)
        )
        for _ in range(n_steps if class_counts else 0):
            for index, gradient in _compute_gradient(
                sample, UrlModel(tuple(parameters[:-1]), parameters[-1]), sample_weight
            ).collect():
                gradient += _REGULARISATION * parameters[index]
                squared_gradient_sums[index] += gradient**2
                parameters[index] -= (
                    _LEARNING_RATE * gradient / math.sqrt(squared_gradient_sums[index])
                )
    return UrlModel(tuple(parameters[:-1]), parameters[-1])


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_chance`` and ``verdict``, replacing any columns with those names.

    The longest matching rule applies; ties prefer the longer host and then block rules. If no rule matches, ``rule`` is
    null and the URL is blocked when its probability exceeds ``threshold``. A ``url`` that is null or has no ``://``
    gets an empty host and path and falls back to the model. Each row is classified independently by its full URL, so
    duplicate rows and empty input need no special handling.
    """
    host, path = col("host"), col("path")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    )
    rule_name = verdict = when(lit(False), "")
    for rule in sorted_rules:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_name = rule_name.when(is_match, rule.host + rule.path)
        verdict = verdict.when(is_match, rule.verdict)
    features_col = temp_column_name(pages)
    return (
        pages.withColumns({"host": url_host(), "path": url_path()})
        .withColumns(
            {
                "rule": rule_name,
                features_col: hash_ngrams(host, path, len(model.weights)),
            }
        )
        .withColumn("block_chance", model.block_chance(col(features_col)))
        .drop(features_col)
        .withColumn(
            "verdict",
            verdict.when(col("block_chance") > threshold, BLOCK).otherwise(ALLOW),
        )
    )


def _compute_gradient(
    examples: DataFrame, model: UrlModel, sample_weight: Column
) -> DataFrame:
    """Compute the log loss gradient for each active bucket, and for the bias at index ``len(model.weights)``."""
    weighted_error = (
        model.block_chance(col("features")) - col("label")
    ) * sample_weight
    errors = examples.select(
        "features", weighted_error.alias("error"), size("features").alias("size")
    )
    terms = errors.withColumn(
        "index", explode(array_append("features", len(model.weights)))
    )
    feature_value = when(col("index") < len(model.weights), 1 / sqrt("size")).otherwise(
        1
    )
    return terms.groupBy("index").agg(F.sum(col("error") * feature_value))


def _url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
