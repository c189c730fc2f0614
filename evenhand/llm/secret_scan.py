"""Secret scanning: regexes extract candidates, and a random forest filters out false positives.

A scan runs entirely as SQL expressions. The forest is trained with MLlib and compiled to SQL.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    xxhash64,
)

from evenhand.cluster import materialize, new_scratch_path
from evenhand.defaults import SEED
from evenhand.functions.sql_text import number
from evenhand.llm.batches import named
from evenhand.llm.samples import bounded_sample

# A candidate is the password of a URL, an assigned value, or any long run of key characters.
_CANDIDATE_PATTERN = (
    r"(://[^\s:/@]{1,64}+:)([^\s:/@]{4,}+)(?=@)"
    r"|([=:](?!//)[ \t]{0,2}+[\"']?+)([!#-&*+\--9<-~]{8,}+)"
    r"|(?<![\w+/-])([\w+/-]{16,}+)"
)
_MATCH_DELIMITER = "\x01"
_CONTEXT_CHARS = 48

# Common words in source code identifiers and placeholders.
CODE_WORDS = tuple(
    "access account admin api application auth bucket cache change class client code config "
    "connection content context data default description dummy enter environment error example "
    "factory fake field file format get handler here host index insert key length list local "
    "manager message name none null number object password path placeholder private provider "
    "public read redacted replace request required resource response sample secret server "
    "service session set settings string test the this time todo token type update url user "
    "value version with write your".split()
)
# Feature patterns: context keywords, file path categories and provider key prefixes.
_SECRET_WORD = (
    r"pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|auth\w*|bearer"
)
_PUBLIC_WORD = (
    r"commit|rev(?:ision)?|sha\d*|md5|checksum|digest|hash|etag|uuid|id|integrity"
)
_EXAMPLE_WORD = r"example|sample|dummy|fake|placeholder|mock"
_PATH_KINDS = {
    "path_is_example": r"test|spec|fixture|example|sample|mock|docs?/|readme",
    "path_is_settings": r"\.env|config|settings|secret|credential|deploy|\.(?:ya?ml|ini|pem)$",
    "path_is_generated": r"lock|\.sum$|vendor|node_modules|\.min\.|changelog",
}
_PROVIDER_PREFIX = (
    r"^(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|sk[-_]|xox[abprs]-|eyJ)"
)


def find_candidates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None
) -> DataFrame:
    """Extract candidate secrets from the full text of each document, ready for labelling.

    Null or empty texts and empty input produce no rows. Duplicate rows are dropped, other columns
    are ignored, and null keys and paths are preserved. Only candidates are shuffled.

    Returns:
        ``key``, ``path``, ``start`` (zero-based code point offset), the ``value``, and the context
        ``before`` and ``after`` it.
    """
    delimited_text = regexp_replace(
        replace(named(text), lit(_MATCH_DELIMITER), lit(" ")),
        _CANDIDATE_PATTERN,
        f"$1$3{_MATCH_DELIMITER}$2$4$5{_MATCH_DELIMITER}",
    )
    path_col = (named(path) if path else lit(None)).cast("string").alias("path")
    # After the split, odd indices hold candidates and even indices hold the text between them.
    candidates_expr = f"""transform(sequence(1, size(pieces) - 1, 2), i -> named_struct(
        'i', i,
        'reach', length(pieces[i - 1]) + length(pieces[i]),
        'value', pieces[i],
        'before', right(concat_ws('', get(pieces, i - 2), pieces[i - 1]), {_CONTEXT_CHARS}),
        'after', left(pieces[i + 1], {_CONTEXT_CHARS}))) AS found"""
    offset_window = Window.partitionBy("doc", "version", "path").orderBy("i")
    return (
        docs.select(
            named(key).alias("doc"),
            xxhash64(named(text)).alias("version"),
            path_col,
            # Wrap the split in a generator so it is evaluated once rather than once per reference.
            explode(array(split(delimited_text, _MATCH_DELIMITER))).alias("pieces"),
        )
        .filter("size(pieces) > 1")
        .selectExpr("doc", "version", "path", candidates_expr)
        .dropDuplicates(["doc", "version", "path"])
        .select("doc", "version", "path", inline("found"))
        .withColumn("start", F.sum("reach").over(offset_window) - F.length("value"))
        .select(col("doc").alias(key), "path", "start", "value", "before", "after")
    )


def _build_dictionary_pattern(dictionary: Sequence[str]) -> str:
    """Build a longest-match regex for the dictionary, grouped by first letter for speed."""
    lowercase_words = {word.lower() for word in dictionary if word}
    sorted_words = sorted(lowercase_words, key=lambda word: (word[0], -len(word), word))
    branches = [
        f"{re.escape(initial)}(?:{'|'.join(re.escape(word[1:]) for word in words)})"
        for initial, words in groupby(sorted_words, lambda word: word[0])
    ]
    return "|".join(branches) or "(?!)"


def candidate_features(dictionary: Sequence[str]) -> dict[str, Column]:
    """Build the model's feature columns from ``value``, ``before``, ``after`` and ``path``."""
    value, before, after, path = (
        coalesce(name, lit("")) for name in ("value", "before", "after", "path")
    )
    length = greatest(F.length(value), lit(1))
    before, context = lower(before), lower(concat_ws(" ", before, after))

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def whole_word(pattern: str) -> str:
        return f"(?<![a-z])(?:{pattern})(?![a-z])"

    unmatched_length = F.length(
        regexp_replace(lower(value), _build_dictionary_pattern(dictionary), "")
    )
    features = {
        "length": length,
        "digit_transitions": match_ratio(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        "case_transitions": match_ratio(r"[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "symbol_transitions": match_ratio(
            r"\p{Alnum}(?=\P{Alnum})|\P{Alnum}(?=\p{Alnum})"
        ),
        "vowel_transitions": match_ratio(r"(?i)[aeiou](?=[a-z&&[^aeiou]])"),
        "repeat_transitions": match_ratio(r"(.)(?=\1)"),
        "digit_share": match_ratio(r"\d"),
        "capital_share": match_ratio(r"[A-Z]"),
        "provider_prefix": value.rlike(_PROVIDER_PREFIX),
        "dictionary_coverage": 1 - unmatched_length / length,
        **{name: lower(path).rlike(pattern) for name, pattern in _PATH_KINDS.items()},
        "assigned": before.rlike(r"[=:]\s*[\"']?$"),
        "in_url": before.rlike(r"://[^\s/]*:$"),
        "follows_secret_word": before.rlike(rf"(?:{_SECRET_WORD})\W*$"),
        "follows_public_word": before.rlike(rf"{whole_word(_PUBLIC_WORD)}\W*$"),
        "near_secret_word": context.rlike(whole_word(_SECRET_WORD)),
        "near_example_word": context.rlike(rf"{whole_word(_EXAMPLE_WORD)}(?!\.[a-z])"),
    }
    return {name: column.cast("double") for name, column in features.items()}


@dataclass(frozen=True)
class SecretForest:
    """A forest of SQL expressions over :func:`candidate_features`, with its feature dictionary."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the candidate is a secret, averaged across trees."""
        features = candidate_features(self.dictionary)
        feature_struct = struct(
            *[column.alias(name) for name, column in features.items()]
        )
        sum_expr = " + ".join(self.trees)
        # Generators stop filter pushdown from inlining the features into every split of every tree.
        return (
            candidates.drop("score")
            .select(struct("*").alias("candidate"), inline(array(feature_struct)))
            .selectExpr(
                "candidate",
                f"explode(array(({sum_expr}) / {len(self.trees)})) AS score",
            )
            .select("candidate.*", "score")
        )


def _trees_to_sql(
    spark: SparkSession,
    forest: RandomForestClassificationModel,
    feature_names: Sequence[str],
) -> tuple[str, ...]:
    model_path = new_scratch_path(spark, "secret-forest")
    forest.save(model_path)
    # Safe to collect: one row per node, so the size is bounded by tree count and depth.
    rows = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    nodes = {(row.treeID, row.id): row for row in rows}

    def node_to_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return number(1 - node.impurityStats[0] / (sum(node.impurityStats) or 1))
        [threshold] = node.split.leftCategoriesOrThreshold
        condition = f"{feature_names[node.split.featureIndex]} <= {number(threshold)}"
        return f"if({condition}, {node_to_sql(tree_id, node.leftChild)}, {node_to_sql(tree_id, node.rightChild)})"

    return tuple(node_to_sql(tree_id, 0) for tree_id in range(forest.getNumTrees))


def fit_secret_forest(
    findings: DataFrame,
    label: str = "is_secret",
    n_trees: int = 24,
    max_depth: int = 7,
    max_findings: int = 20_000,
    n_context_words: int = 300,
    seed: int = SEED,
) -> SecretForest:
    """Train a random forest on candidates ``(value, before, after, path)`` with boolean labels.

    At most ``max_findings`` rows are sampled by hash. The dictionary is :data:`CODE_WORDS` plus the
    ``n_context_words`` most frequent context words. Rows with a null label are ignored, and other
    nulls are treated as empty strings. With no labelled rows, the model accepts every candidate.
    """
    columns = ["value", "before", "after", "path"]
    labelled = findings.select(
        *columns, named(label).cast("boolean").cast("double").alias("label")
    )
    sample = bounded_sample(labelled.filter("label IS NOT NULL"), max_findings, seed)
    if sample.isEmpty():
        return SecretForest((number(1),), CODE_WORDS)

    context = lower(concat_ws(" ", "before", "after"))
    words = regexp_extract_all(context, lit("[a-z]{3,}"), 0)
    word_counts = sample.select(explode(words).alias("word")).groupBy("word").count()
    top_words = word_counts.orderBy(desc("count"), "word").take(n_context_words)
    dictionary = tuple(sorted({*CODE_WORDS, *(row.word for row in top_words)}))

    features = candidate_features(dictionary)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    training_df = assembler.transform(sample.withColumns(features)).select(
        "features", "label"
    )
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, minInstancesPerNode=3, seed=seed
    )
    forest = classifier.fit(materialize(training_df))
    return SecretForest(
        _trees_to_sql(sample.sparkSession, forest, list(features)), dictionary
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    key: str = "doc_id",
    text: str = "text",
    path: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return candidates scoring at least ``min_score``. See :func:`find_candidates` for edge cases.

    Returns:
        ``key``, ``path``, ``start`` (zero-based code point offset), ``length``, ``score`` and a
        ``preview`` of at most a quarter of the value. Full secrets are excluded from the output.
    """
    candidates = find_candidates(docs, key, text, path).withColumnRenamed(key, "doc")
    preview = expr(
        "concat(left(value, least(4, int(length(value) / 4))), '...') AS preview"
    )
    return (
        forest.score(candidates)
        .filter(col("score") >= min_score)
        .withColumn("length", F.length("value").cast("long"))
        .select(col("doc").alias(key), "path", "start", "length", "score", preview)
    )
